"""The Parquet warehouse: batch-partitioned tables made visible by commit rows.

Writes never change what is stored. A job writes its
output under a fresh ``run_id`` sub-partition and then appends one commit
row per partition it wrote to the table's commit log. Readers take, per
partition, the rows of the latest committed run. So:

* loading a batch again replaces it (also when the new result is empty);
* a crash before the commit leaves an uncommitted run that readers ignore,
  and the rerun writes a new one: no duplicate rows;
* the commit is the last write, so it marks the batch as complete.

What a replaced run left behind takes up space until ``remove_replaced`` deletes
it. It deletes only folders that the same ``Warehouse`` object wrote, and only
once another run is committed in their place; a run without a commit may still
be being written and stays. Replaced folders of other processes are listed by
``left_behind``, for whoever looks after the storage.

The commit log of the fraud report is the batch ledger
(``batch_date, finished_at, run_id``). Commit logs are tiny (one row per
batch and run) and are broadcast to prune the data read to committed runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.columns import ntz_literal

COMMIT_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])

REPORT = "rep_fraud"


def new_run_id() -> str:
    """A unique, time-ordered id for one write."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Tables under one root folder (a shared file system or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders written through this object, by (table, partition value, run).
        self._written: dict[tuple[str, str, str], str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --- generic versioned tables ----------------------------------------

    def _commits_path(self, name: str) -> str:
        return self.path(f"_commits/{name}")

    def exists(self, path: str) -> bool:
        """Whether a path exists on the warehouse file system."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def write_parts(self, name: str, df: DataFrame, part_col: str, run_id: str) -> None:
        """Write ``df`` partitioned by ``part_col`` under a new run (not yet visible)."""
        (df.withColumn("run_id", F.lit(run_id))
           .write.mode("append").partitionBy(part_col, "run_id").parquet(self.path(name)))
        self._remember(name, run_id)

    def _remember(self, name: str, run_id: str) -> None:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/run_id={run_id}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for found in fs.globStatus(pattern) or []:
            folder = found.getPath()
            self._written[name, folder.getParent().getName().split("=", 1)[1], run_id] = folder.toString()

    def write_part(self, name: str, df: DataFrame, part_col: str, value: str, run_id: str) -> None:
        """Write one partition's rows under a new run, in a folder of its own.

        Each write owns its leaf folder, so concurrent writers (one per
        streaming query) never share the output committer's staging folder.
        """
        folder = self.path(f"{name}/{part_col}={value}/run_id={run_id}")
        df.write.mode("errorifexists").parquet(folder)
        self._written[name, value, run_id] = folder

    def _append_small(self, df: DataFrame, folder: str) -> None:
        # Small log tables: one leaf folder per append, read back recursively.
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{uuid.uuid4().hex}")

    def _read_small(self, schema: T.StructType, folder: str) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)

    def commit(self, name: str, parts: DataFrame, run_id: str, at: dt.datetime | None = None) -> None:
        """Make ``run_id`` the current content of the given partitions (one column ``part``)."""
        at = at or dt.datetime.now()
        rows = parts.select(F.col(parts.columns[0]).cast("string").alias("part"),
                            ntz_literal(at).alias("committed_at"),
                            F.lit(run_id).alias("run_id"))
        self._append_small(rows, self._commits_path(name))

    def current_runs(self, name: str) -> DataFrame:
        """Latest committed run per partition: ``part, run_id``."""
        path = self._commits_path(name)
        if not self.exists(path):
            return self.spark.createDataFrame([], "part string, run_id string")
        c = self._read_small(COMMIT_SCHEMA, path)
        w = Window.partitionBy("part").orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
        return c.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("part", "run_id")

    def read_current(self, name: str, schema: T.StructType, part_col: str,
                     part_type: T.DataType = T.DateType()) -> DataFrame:
        """Rows of the latest committed run of every partition."""
        path = self.path(name)
        runs = self.current_runs(name)
        full = T.StructType(list(schema.fields)
                            + [T.StructField(part_col, part_type),
                               T.StructField("run_id", T.StringType())])
        if not self.exists(path):
            return self.spark.createDataFrame([], full)
        data = self.spark.read.schema(full).parquet(path)
        keep = runs.select(F.col("part").cast(part_type).alias(part_col), "run_id")
        return data.join(F.broadcast(keep), [part_col, "run_id"], "left_semi")

    # --- clean-up ---------------------------------------------------------

    def replaced_runs(self, name: str) -> list[tuple[str, str]]:
        """(partition value, run) of each committed run that a later commit replaced.

        The commit log has a row for each batch and run, so it is small.
        """
        if name == REPORT:
            log = self.ledger().select(F.col("batch_date").cast("string").alias("part"), F.col("finished_at").alias("at"), "run_id")
        elif self.exists(self._commits_path(name)):
            log = self._read_small(COMMIT_SCHEMA, self._commits_path(name)).select("part", F.col("committed_at").alias("at"), "run_id")
        else:
            return []
        runs = log.groupBy("part", "run_id").agg(F.max("at").alias("at"))
        w = Window.partitionBy("part").orderBy(F.col("at").desc(), F.col("run_id").desc())
        old = runs.withColumn("_r", F.row_number().over(w)).where("_r > 1").select("part", "run_id").collect()
        return [(r["part"], r["run_id"]) for r in old]

    def remove_replaced(self, name: str) -> int:
        """Delete the folders of replaced runs that this object wrote; returns their number.

        Call it when nobody still reads the replaced content. Later calls find
        nothing more to delete.
        """
        jvm = self.spark.sparkContext._jvm
        removed = 0
        for part, run_id in self.replaced_runs(name):
            folder = self._written.pop((name, part, run_id), None)
            if folder is not None:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                removed += 1
        return removed

    def left_behind(self, name: str, part_col: str) -> list[str]:
        """Stored folders of replaced runs."""
        folders = [self.path(f"{name}/{part_col}={part}/run_id={run_id}") for part, run_id in self.replaced_runs(name)]
        return [f for f in folders if self.exists(f)]

    def stored_rows(self, name: str, part_col: str, part_type: T.DataType = T.DateType()) -> DataFrame:
        """``part_col, stored_rows``: rows in all files of the table, visible or not."""
        schema = T.StructType([T.StructField(part_col, part_type), T.StructField("run_id", T.StringType())])
        if not self.exists(self.path(name)):
            return self.spark.createDataFrame([], f"{part_col} {part_type.simpleString()}, stored_rows bigint")
        return (self.spark.read.schema(schema).parquet(self.path(name))
                .groupBy(part_col).agg(F.count(F.lit(1)).alias("stored_rows")))

    # --- the fraud report and its batch ledger ---------------------------

    @property
    def report_path(self) -> str:
        return self.path(REPORT)

    @property
    def ledger_path(self) -> str:
        return self.path("batch_ledger")

    def ledger(self) -> DataFrame:
        if not self.exists(self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self._read_small(LEDGER_SCHEMA, self.ledger_path)

    def append_ledger(self, batches: DataFrame, run_id: str, at: dt.datetime | None = None) -> None:
        """Record batches (column ``batch_date``) as finished by ``run_id``; the report's commit."""
        at = at or dt.datetime.now()
        self._append_small(batches.select("batch_date", ntz_literal(at).alias("finished_at"),
                                          F.lit(run_id).alias("run_id")), self.ledger_path)

    def seed_ledger(self, ledger: DataFrame) -> None:
        """Start the ledger from an existing list of finished days."""
        self._append_small(ledger.select("batch_date", "finished_at", "run_id"), self.ledger_path)

    def write_report(self, report: DataFrame, run_id: str) -> None:
        """Write report rows (with ``batch_date``) as a new, uncommitted run.

        Rows are dealt out by day first, large days over several tasks, as all
        hits of a busy card may come from one task.
        """
        (report.withColumn("run_id", F.lit(run_id)).hint("rebalance", F.col("batch_date"))
               .write.mode("append").partitionBy("batch_date", "run_id").parquet(self.report_path))
        self._remember(REPORT, run_id)

    def report(self) -> DataFrame:
        """The lasting report: per batch, the rows of the latest run recorded in the ledger."""
        from cardwatch.schemas import FRAUD_REPORT

        schema = T.StructType(FRAUD_REPORT.fields + [T.StructField("batch_date", T.DateType()),
                                                     T.StructField("run_id", T.StringType())])
        if not self.exists(self.report_path):
            return self.spark.createDataFrame([], schema).drop("run_id")
        w = Window.partitionBy("batch_date").orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
        latest = (self.ledger().withColumn("_r", F.row_number().over(w)).where("_r = 1")
                  .select("batch_date", "run_id"))
        data = self.spark.read.schema(schema).parquet(self.report_path)
        kept = data.join(F.broadcast(latest), ["batch_date", "run_id"], "left_semi")
        return kept.select(*[f.name for f in FRAUD_REPORT.fields], "batch_date")
