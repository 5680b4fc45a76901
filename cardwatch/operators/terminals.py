"""Terminal cities, the versioned terminal history and locating transactions.

Terminal snapshots arrive once a day, each a full list of terminals. The
tables here are terminal-sized (a dimension), never transaction-sized; the
joins that attach them to transactions are planned by Spark, which
broadcasts them when their measured size is small and otherwise shuffles
with skew splitting for the busy internet terminals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRS = ["terminal_type", "terminal_city", "terminal_address"]


def latest_terminal_cities(terminals: DataFrame) -> DataFrame:
    """Distinct ``(terminal_id, terminal_city)`` from the latest snapshot listing each terminal."""
    # distinct first (merged per task): a window then holds at most
    # snapshots x cities of one terminal, however often rows repeat
    t = terminals.select("terminal_id", "terminal_city", "file_date").distinct()
    w = Window.partitionBy("terminal_id")
    return (t.withColumn("_last", F.max("file_date").over(w))
             .where(F.col("file_date") == F.col("_last"))
             .select("terminal_id", "terminal_city")
             .distinct())


def snapshot_cities(terminals: DataFrame) -> DataFrame:
    """Distinct ``(terminal_id, terminal_city)`` of one snapshot (a daily batch)."""
    return terminals.select("terminal_id", "terminal_city").distinct()


def locate(transactions: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach ``terminal_city`` by ``terminal = terminal_id``.

    NULL or unlisted terminals drop out; a terminal with two cities gives two
    rows. The city itself may be NULL.
    """
    c = cities.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    return transactions.join(c, "terminal", "inner")


def located_transactions(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Every transaction row with its terminal's city from the latest snapshot listing the terminal."""
    t = transactions.select("trans_id", "trans_date", "card_num", "terminal", "file_date")
    return locate(t, latest_terminal_cities(terminals)).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_city", "file_date")


def snapshot_dates(terminals: DataFrame) -> DataFrame:
    """Snapshot dates numbered in calendar order, with the next snapshot date.

    One row per day with a snapshot: a tiny table, so its global order is cheap.
    """
    d = terminals.select("file_date").distinct()
    w = Window.orderBy("file_date")
    return (d.withColumn("snap_idx", F.row_number().over(w))
             .withColumn("next_date", F.lead("file_date").over(w)))


def terminal_history(terminals: DataFrame) -> DataFrame:
    """Merge daily snapshots into versions ``(terminal_id, valid_from, valid_to, attributes)``.

    Per snapshot a terminal keeps one row: identical repeats count once and
    among differing rows the smallest ``(type, city, address)``, NULL first,
    is used. A version is a maximal run of consecutive snapshots listing the
    terminal with the same attributes (NULL equal to NULL); ``valid_to`` is
    the first snapshot date after the run, NULL when the run reaches the
    last snapshot.
    """
    dates = snapshot_dates(terminals)
    one = _smallest_attrs(terminals, ["terminal_id", "file_date"])
    one = one.join(F.broadcast(dates.select("file_date", "snap_idx")), "file_date")
    w = Window.partitionBy("terminal_id").orderBy("snap_idx")
    same = F.lit(True)
    for a in ATTRS:
        same = same & F.lag(a).over(w).eqNullSafe(F.col(a))
    starts = ~(F.coalesce(F.lag("snap_idx").over(w) == F.col("snap_idx") - 1, F.lit(False)) & F.coalesce(same, F.lit(False)))
    versions = (one.withColumn("_start", starts.cast("int"))
                   .withColumn("_v", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                   .groupBy("terminal_id", "_v")
                   .agg(F.min("file_date").alias("valid_from"),
                        F.max("snap_idx").alias("_last_idx"),
                        *[F.first(a).alias(a) for a in ATTRS]))
    nxt = dates.select(F.col("snap_idx").alias("_last_idx"), F.col("next_date").alias("valid_to"))
    return (versions.join(F.broadcast(nxt), "_last_idx", "left")
                    .select("terminal_id", "valid_from", "valid_to", *ATTRS))


def _smallest_attrs(df: DataFrame, keys: list[str]) -> DataFrame:
    # min over a struct compares field by field with NULL first; as an
    # aggregate it merges partially per task, so a key repeated many times
    # is never gathered in one place.
    m = F.min(F.struct(*[F.col(a) for a in ATTRS])).alias("_m")
    return df.groupBy(*keys).agg(m).select(*keys, *[F.col(f"_m.{a}").alias(a) for a in ATTRS])


def one_row_per_terminal(snapshot: DataFrame) -> DataFrame:
    """A snapshot with one row per terminal: the smallest (type, city, address), NULL first."""
    return _smallest_attrs(snapshot, ["terminal_id"])


def advance_history(history: DataFrame, snapshot: DataFrame, snap_date) -> DataFrame:
    """Upsert one day's snapshot into the version history (snapshots applied in date order).

    Open versions (``valid_to`` NULL) whose terminal is listed with the same
    attributes stay open; changed or missing ones are closed at
    ``snap_date``; changed and new terminals open a version from
    ``snap_date``. Applying the latest snapshot again changes nothing.
    """
    day = F.lit(snap_date).cast("date")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    snap = one_row_per_terminal(snapshot).select("terminal_id", *[F.col(a).alias(f"_n_{a}") for a in ATTRS])
    j = open_.join(snap.withColumn("_in_snap", F.lit(True)), "terminal_id", "full_outer")
    listed = F.coalesce(F.col("_in_snap"), F.lit(False))
    had = F.col("valid_from").isNotNull()
    same = F.lit(True)
    for a in ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"_n_{a}"))
    keep = j.where(had & listed & same).select("terminal_id", "valid_from", "valid_to", *ATTRS)
    close = j.where(had & ~(listed & same)).select("terminal_id", "valid_from", day.alias("valid_to"), *ATTRS)
    opened = j.where(listed & ~(had & same)).select(
        "terminal_id", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        *[F.col(f"_n_{a}").alias(a) for a in ATTRS])
    return closed.unionByName(keep).unionByName(close).unionByName(opened)


def empty_history(spark) -> DataFrame:
    """A version history with no versions, to start upserting snapshots into."""
    return spark.createDataFrame([], "terminal_id string, valid_from date, valid_to date, terminal_type string, "
                                     "terminal_city string, terminal_address string")


def cities_by_day(history: DataFrame, days: DataFrame) -> DataFrame:
    """The city valid for each ``(terminal, day)``; days without a valid version drop out.

    Versions and days are merged in one order per terminal, and each day takes
    the version last passed. Both sides hold a terminal's days at most, however
    busy it is.
    """
    version = F.struct("valid_to", "terminal_city")
    versions = history.select(F.col("terminal_id").alias("terminal"), F.col("valid_from").alias("day"), version.alias("_v"))
    merged = versions.unionByName(days.withColumn("_v", F.lit(None)), allowMissingColumns=True)
    # A version that starts on a day comes before the day itself.
    w = Window.partitionBy("terminal").orderBy("day", F.col("_v").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = merged.withColumn("_last", F.last("_v", ignorenulls=True).over(w)).where(F.col("_v").isNull() & F.col("_last").isNotNull())
    return (last.where(F.col("_last.valid_to").isNull() | (F.col("day") < F.col("_last.valid_to")))
            .select("terminal", "day", F.col("_last.terminal_city").alias("terminal_city")))


def located_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the city of the terminal version valid on the transaction's day.

    The city is found once for each terminal and day that occur, and joined back
    by equality; rows without a valid version drop out.
    """
    t = transactions.where(F.col("trans_date").isNotNull() & F.col("terminal").isNotNull()).withColumn("day", F.to_date("trans_date"))
    return t.join(cities_by_day(history, t.select("terminal", "day").distinct()), ["terminal", "day"]).select(*transactions.columns, "terminal_city")


def terminal_relocations(history: DataFrame) -> DataFrame:
    """Consecutive versions of a terminal where the city changed (NULL differs from a value)."""
    w = Window.partitionBy("terminal_id").orderBy("valid_from")
    h = (history.withColumn("_prev_to", F.lag("valid_to").over(w))
                .withColumn("from_city", F.lag("terminal_city").over(w)))
    return (h.where((F.col("_prev_to") == F.col("valid_from"))
                    & ~F.col("from_city").eqNullSafe(F.col("terminal_city")))
             .select("terminal_id", F.col("valid_from").alias("moved_on"), "from_city",
                     F.col("terminal_city").alias("to_city")))
