"""Compare all members of large groups without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def block_pairs(members: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """``members`` repeated for each pair of blocks of their group: ``i``, ``j``, ``block``.

    A group whose weights sum to more than ``limit`` is cut into blocks by the
    hash of the member, and each pair i <= j of blocks gets the rows of both,
    marked with their own ``block``. So every pair of members meets in a group
    (group, i, j) of bounded size. Groups of one member are left out.
    """
    sizes = (members.groupBy(group).agg(F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select(F.col(group).alias("of"), F.ceil(F.col("w") / limit).cast("int").alias("blocks")))
    placed = members.join(sizes, F.col(group) == F.col("of")).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(7), member), "blocks").cast("int"))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("of", "blocks", "other")
            .repartition(group, "i", "j").sortWithinPartitions(group, "i", "j"))


def consecutive_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a stream of rows that is sorted by ``keys``."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns))
        start = 0
        for i, row in enumerate(rows):
            if row != last:
                if i > start:
                    rest.append(batch.slice(start, i - start))
                if rest:
                    yield pa.Table.from_batches(rest)
                rest, start, last = [], i, row
        if start < len(rows):
            rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)
