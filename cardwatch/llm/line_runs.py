"""Remove lines that many documents share, keeping each in one document.

``LineRuns`` remembers the lines of all documents seen so far. A run is a table
of line hashes, bucketed and sorted by hash, with the number of documents that
hold each line. Every new batch is anti-joined with the runs, which tells the
lines that no earlier batch had, and then adds a run of its own. FAN_IN runs of
one level are merged into one of the next, so few runs are ever open and each
entry is rewritten once a level. All runs are cut into the same buckets, so an
anti-join moves no run between executors.

A line's key is the line without blanks at both ends and with A-Z in lower
case; keys shorter than MIN_CHARS are never removed. A line found in at least
MIN_DOCUMENTS documents stays where it came first: in the largest id of the
first batch that had it. ``without_shared_lines`` takes a whole table in batches
of falling id, so the largest id of all keeps the line.

Null texts count as one empty line and stay null. Rows that share an id are one
document and lose the same lines; rows without an id are not counted and keep
all lines. An empty table gives an empty result. All columns are returned, with
``n_lines`` and ``n_dropped`` added; columns of these names are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cardwatch.session import run_dir, ship_package

BLANK_CHARS = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Runs of one level that are merged into the next.
FAN_IN = 3
#: Batches that a whole table is taken in.
BATCHES = 6

ENTRY = "key binary, documents long, keeper long"


def line_key(line: str) -> bytes | None:
    """First half of the SHA-256 of a long line's key, None for a short line."""
    key = line.strip(BLANK_CHARS)
    return sha256(key.encode().lower()).digest()[:16] if len(key) >= MIN_CHARS else None


class LineRuns:
    """Levelled sorted runs of line hashes under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, entries: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (entries.write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FAN_IN:
            merged = self._merged(self.levels[level])
            full, self.levels[level] = self.levels[level], []
            self._write(merged, level + 1)
            self._forget(full)

    def _merged(self, names: list[str]) -> DataFrame:
        """One entry for each key of the runs; only one of them has its keeper.

        The files are read without their buckets: Spark 4.1 takes a union of
        bucketed tables for grouped by key, which it is not.
        """
        rows = self.spark.read.schema(ENTRY).parquet(*[f"{self.folder}/{name}" for name in names])
        return rows.repartition(self.buckets, "key").groupBy("key").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``key, doc_id``; only lines that no run has yet get a keeper."""
        own = (lines.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
               .repartition(self.buckets, "key").persist())
        new = own
        for name in (n for level in self.levels for n in level):
            new = new.join(self.spark.table(name).select("key"), "key", "left_anti")
        keeper = new.select("key", F.col("keeper").alias("new_keeper"))
        self._write(own.join(keeper, "key", "left").select("key", "documents", F.col("new_keeper").alias("keeper")), 0)
        own.unpersist()

    def frequent(self, least: int = MIN_DOCUMENTS) -> DataFrame:
        """``key, keeper`` of the lines that at least ``least`` documents hold."""
        names = [n for level in self.levels for n in level]
        if not names:
            return self.spark.createDataFrame([], "key binary, keeper long")
        return self._merged(names).filter(F.col("documents") >= least).select("key", "keeper")

    def close(self) -> None:
        self._forget([n for level in self.levels for n in level])
        self.levels = []


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(batch, doc_id, key) of every long line; a line repeated in a text counts once."""
    for batch in batches:
        numbers, ids, keys = [], [], []
        for number, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = {line_key(line) for line in text.split("\n")} - {None}
            keys += found
            ids += [doc_id] * len(found)
            numbers += [number] * len(found)
        yield pa.record_batch([pa.array(numbers, pa.int32()), pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                              ["batch", "doc_id", "key"])


def _strip(place: int, gone: int):
    """Batches with the text at column ``place`` cut and the counts for the keys at ``gone``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column(place).to_pylist(), batch.column(gone).to_pylist()):
                lines = (text or "").split("\n")
                drop = set(keys or ())
                kept = [line for line in lines if line_key(line) not in drop] if drop else lines
                texts.append("\n".join(kept) if drop else text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = batch.columns[:gone]
            columns[place] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                  [*batch.schema.names[:gone], "n_lines", "n_dropped"])
    return run


def drop_lines(docs: DataFrame, dropped: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines of ``dropped`` (``doc_id, key``), with the line counts."""
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    gone = dropped.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("key").alias("_gone"))
    joined = docs.select(*columns).join(gone, F.col(doc_id) == F.col("_of"), "left").select(*columns, "_gone")
    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    schema = T.StructType([*docs.select(*columns).schema.fields, *counts])
    return joined.mapInArrow(_strip(columns.index(text), len(columns)), schema)


def without_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without shared lines but in the largest id that holds each."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "line-runs")
    held = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).dropna()
    cuts = held.agg(F.percentile_approx("doc_id", [k / BATCHES for k in range(1, BATCHES)], 1000)).first()[0] or []
    number = sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    (held.select(number.alias("batch"), "doc_id", "text").mapInArrow(_line_keys, "batch int, doc_id long, key binary")
     .write.partitionBy("batch").parquet(f"{folder}/lines"))
    lines = spark.read.schema("doc_id long, key binary, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for batch in range(len(cuts) + 1):
        runs.add(lines.filter(F.col("batch") == batch).select("key", "doc_id"))
    dropped = (lines.join(runs.frequent(), "key").filter(F.col("doc_id") != F.col("keeper"))
               .select("doc_id", "key").checkpoint())
    runs.close()
    return drop_lines(docs, dropped, text, doc_id)


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document, and the digest of what is left of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
