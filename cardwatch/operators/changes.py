"""What changed between two full extracts of a table, and bringing a stored copy up to date.

Both extracts are cut into buckets by key, and each bucket gets a checksum that
does not depend on the order of its rows. Only buckets with different checksums
are compared row by row, so the work after the first pass grows with the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16_384


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def _checksums(table: DataFrame, key: str) -> DataFrame:
    # A null leaves the hash as it was, so which columns are null is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in table.columns])
    row = [F.xxhash64(F.lit(seed), *table.columns, nulls) for seed in (1, 2)]
    return table.groupBy(_bucket(key).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.pmod(h, F.lit(1 << 40))).alias(f"_sum{i}") for i, h in enumerate(row)])


def differing_buckets(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``_bucket`` of the buckets whose rows differ, BUCKETS at most."""
    a, b = _checksums(earlier, key), _checksums(later, key)
    sums = [c for c in a.columns if c != "_bucket"]
    b = b.select("_bucket", *[F.col(c).alias(f"{c}_b") for c in sums])
    same = F.lit(True)
    for c in sums:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_b"))
    return a.join(b, "_bucket", "full").where(~same).select("_bucket")


def extract_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``key_value, change, changed_columns`` of every key that differs.

    ``change`` is ``added``, ``deleted`` or ``changed``; ``changed_columns``
    names the differing columns in table order, and is NULL unless ``changed``.
    NULL equals NULL and text is compared exactly. Keys must be present and
    unique in both extracts, which must have the same columns.
    """
    buckets = F.broadcast(differing_buckets(earlier, later, key).checkpoint())

    def side(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumn("_bucket", _bucket(key)).join(buckets, "_bucket", "left_semi")
        return rows.select(F.col(key).alias("key_value"), F.struct(*table.columns).alias(name))

    both = side(earlier, "a").join(side(later, "b"), "key_value", "full")
    change = (F.when(F.col("a").isNull(), F.lit("added")).when(F.col("b").isNull(), F.lit("deleted"))
              .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed")))
    names = F.concat_ws(",", *[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in earlier.columns])
    return (both.withColumn("change", change).where("change is not null")
            .select("key_value", "change", F.when(F.col("change") == "changed", names).alias("changed_columns")))


def apply_changes(stored: DataFrame, later: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``stored`` brought up to date: rows of changed keys come from ``later``, all others stay."""
    keys = changes.select(F.col("key_value").alias(key))
    return stored.join(keys, key, "left_anti").unionByName(later.join(keys, key, "left_semi")).select(stored.columns)
