"""Structured Streaming forms of ingestion and of the four fraud rules."""
