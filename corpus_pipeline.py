"""Prepare a text corpus for training: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result as Parquet under the shared checkpoint folder and reads it
back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm.bpe import decode, encode
from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.ngram_join import first_of_each_group
from cardwatch.llm.quality import clean_documents
from cardwatch.llm.surrogates import replace_entities, session_key
from cardwatch.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_entities(docs, session_key(spark)).select(docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents to meet the target shares of the domains."""
    return mixed_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (decode(encode(docs.select("doc_id", "source", "text"), tokenizer), tokenizer)
            .select("doc_id", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
