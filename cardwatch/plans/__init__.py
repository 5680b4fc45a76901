"""Rules, reports and batch jobs built from the operators."""
