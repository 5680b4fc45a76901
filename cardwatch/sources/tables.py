"""Reading the landing tables (one Parquet dataset per table) with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of a table's Parquet dataset under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    Parquet keeps column pruning and filter pushdown: only the columns a job
    selects are read, and its filters reach the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Inputs:
    """Lazily read inputs of one run, all under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def holders(self) -> DataFrame:
        return self.table("card_holders")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")

    @property
    def transactions(self) -> DataFrame:
        return self.table("card_transactions")

    @property
    def blacklist(self) -> DataFrame:
        return self.table("passport_blacklist")

    @property
    def terminals(self) -> DataFrame:
        return self.table("terminals")

    @property
    def labels(self) -> DataFrame:
        return self.table("fraud_labels")

    @property
    def inbox(self) -> DataFrame:
        return self.table("inbox_files")

    @property
    def ledger(self) -> DataFrame:
        return self.table("batch_ledger")
