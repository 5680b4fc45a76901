"""Propose existing keys for references that point at none because of one typing error.

Keys meet through an index of what is left of each when one character is left
out, so no reference is compared with all keys. The few orphans are joined with
the index by equality, and Spark broadcasts them where they are measured small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _without(key: str, i: Column) -> Column:
    """``key`` without its character number ``i``, from 1."""
    return F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))


def _swapped(key: str, i: Column) -> Column:
    """``key`` with characters ``i`` and ``i + 1`` in each other's place."""
    return F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.lit(1)), F.substring(key, i, F.lit(1)),
                    F.substring(key, i + 2, F.length(key)))


def _each(key: str, less: int, make) -> Column:
    """``make`` of every position but the last ``less``; nothing for shorter keys."""
    n = F.length(key) - less
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), make)).otherwise(F.array())


def _entry(place: Column, form: Column, error: str) -> Column:
    return F.struct(place.cast("string").alias("place"), form.alias("form"), F.lit(error).alias("error"))


def near_keys(orphans: DataFrame, parents: DataFrame) -> DataFrame:
    """Parents that one typing error turns into an orphan: ``relation, key_value, parent_value, error, candidates``.

    ``orphans`` has ``relation, key_value`` and ``parents`` ``relation,
    parent_value``; nulls match nothing and repeated rows change nothing. The
    orphan has one character too many (``added``), one missing (``left_out``),
    one different (``replaced``) or two neighbours swapped (``swapped``).
    """
    whole, less = F.lit("whole"), F.lit("less")
    o = orphans.select("relation", "key_value").dropna().distinct()
    sought = F.concat(
        _each("key_value", 0, lambda i: _entry(whole, _without("key_value", i), "added")),
        _each("key_value", 1, lambda i: _entry(whole, _swapped("key_value", i), "swapped")),
        F.array(_entry(less, F.col("key_value"), "left_out")),
        _each("key_value", 0, lambda i: _entry(i, _without("key_value", i), "replaced")))
    p = parents.select("relation", "parent_value").dropna().distinct()
    index = F.concat(F.array(_entry(whole, F.col("parent_value"), "")),
                     _each("parent_value", 0, lambda i: _entry(less, _without("parent_value", i), "")),
                     _each("parent_value", 0, lambda i: _entry(i, _without("parent_value", i), "")))
    o = o.select("relation", "key_value", F.explode(F.array_distinct(sought)).alias("_o")).select("relation", "key_value", "_o.*")
    p = p.select("relation", "parent_value", F.explode(F.array_distinct(index)).alias("_p")).select(
        "relation", "parent_value", "_p.place", "_p.form")
    found = (o.join(p.hint("merge"), ["relation", "place", "form"]).where(F.col("key_value") != F.col("parent_value"))
             .select("relation", "key_value", "parent_value", "error").distinct())
    proposals = Window.partitionBy("relation", "key_value")
    return found.withColumn("candidates", F.count(F.lit(1)).over(proposals))
