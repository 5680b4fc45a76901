"""Per-key event sequences that stay balanced when one key is very hot.

A plain ``Window.partitionBy(card)`` sends every row of a card to one task.
One corporate card can carry a large share of all transactions, so that task
would hold a large share of the data. The operators here split hot keys into
time segments instead:

1. A statistics pass counts rows per key (partial aggregation, so the hot
   key costs nothing extra in the shuffle). Keys with more than
   ``hot_key_rows`` rows are *hot*. There are at most ``rows / hot_key_rows``
   of them, so the table of hot keys has a proven size bound and is
   broadcast. When there is none, a plain window by key is used.
2. Rows of a hot key get a segment number. Segments are cut by the number of
   rows, not by equal spans of time, so each holds about ``hot_key_rows`` rows
   even if one date lies far off. Cold keys form a single segment 0.
3. The window runs over ``(key, segment)``: each task holds one cold card or
   one slice of a hot card.
4. Only the first ``depth`` rows of each hot segment can see a wrong
   (missing) predecessor. Those rows, together with the last ``depth`` rows
   of every hot segment, form a small boundary table (at most
   ``2 * depth`` rows per segment) on which a second window over the key
   alone computes the right values. They replace the head rows.

The order must put ``time_col`` first, ascending, and should be total up to
rows that are identical in every column (such rows are interchangeable).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is split into time segments of about this
# many rows. At most total_rows / HOT_KEY_ROWS keys can be hot. A session
# can set its own value with the setting below.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_ROWS_SETTING = "spark.cardwatch.hotKeyRows"


def resolve_hot_key_rows(df: DataFrame, hot_key_rows: int | None) -> int:
    """The explicit value, else the session setting, else :data:`HOT_KEY_ROWS`."""
    if hot_key_rows is not None:
        return int(hot_key_rows)
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))

# Time steps of :func:`with_recent` are so many times as long as the time looked back on.
STEP_LENGTH = 12

_HELPERS = ["_seg", "_rn", "_hot", "_cuts"]
_FIRST_SEGMENT = -(2 ** 62)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def busy_keys(df: DataFrame, key: str | Sequence[str], hot_key_rows: int | None = None) -> DataFrame:
    """Keys with more than ``hot_key_rows`` rows, cached: at most ``total_rows / hot_key_rows``."""
    return (df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > F.lit(resolve_hot_key_rows(df, hot_key_rows))).select(*_keys(key)).persist())


def hot_keys(df: DataFrame, key: str | Sequence[str], time_col: str,
             hot_key_rows: int | None = None) -> DataFrame:
    """Keys with more than ``hot_key_rows`` rows and the times that cut them into segments.

    The rows of a hot key are counted per time, and a new segment begins each
    time that another ``hot_key_rows`` rows are complete, however the times
    are spread. At most ``total_rows / hot_key_rows`` keys; the result is cached
    because both the plan choice and the broadcast join use it.
    """
    keys = _keys(key)
    hot_key_rows = resolve_hot_key_rows(df, hot_key_rows)
    hot = busy_keys(df, keys, hot_key_rows)
    if hot.isEmpty():
        return hot.withColumn("_cuts", F.array(F.lit(None).cast(df.schema[time_col].dataType)))
    times = (df.join(F.broadcast(hot), on=keys).where(F.col(time_col).isNotNull())
             .groupBy(*keys, F.col(time_col).alias("_t")).agg(F.count(F.lit(1)).alias("_n")))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_t")) - F.col("_n")
    cuts = (times.withColumn("_s", F.floor(before / F.lit(hot_key_rows)))
            .groupBy(*keys, "_s").agg(F.min("_t").alias("_t"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_t")).alias("_cuts")))
    # A hot key without any time still forms a segment of its own.
    none = F.array().cast(cuts.schema["_cuts"].dataType)
    return hot.join(cuts, on=keys, how="left").withColumn("_cuts", F.coalesce("_cuts", none)).persist()


def segment(df: DataFrame, key: str | Sequence[str], time_col: str,
            hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add ``_seg`` (0 for cold keys, the number of cuts passed for hot keys) and ``_hot``."""
    keys = _keys(key)
    hot_key_rows = resolve_hot_key_rows(df, hot_key_rows)
    hot = hot if hot is not None else hot_keys(df, keys, time_col, hot_key_rows)
    # At most total_rows / hot_key_rows rows: safe to broadcast at any scale.
    x = df.join(F.broadcast(hot), on=keys, how="left")

    def further(passed: Column, step: Column) -> Column:
        there = (passed + step <= F.size("_cuts")) & (F.get("_cuts", passed + step - 1) <= F.col(time_col))
        return F.when(there, passed + step).otherwise(passed)

    # Binary search for the number of cuts at or before the row's time.
    steps = F.array(*[F.lit(1 << k) for k in range(20, -1, -1)])
    passed = F.aggregate(steps, F.lit(0), further)
    return (x.withColumn("_hot", F.col("_cuts").isNotNull())
             .withColumn("_seg", F.when(~F.col("_hot"), F.lit(0))
                         .when(F.col(time_col).isNull(), F.lit(_FIRST_SEGMENT)).otherwise(passed).cast("long")))


def with_previous(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                  lags: Sequence[tuple[str, int, str]], *, time_col: str,
                  hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add ``lag(source, offset)`` columns over each key's ordered sequence.

    ``lags`` holds ``(source column, offset >= 1, output name)`` triples. The
    result has the input's rows and columns plus the outputs, exactly as a
    window partitioned by ``key`` would give, without putting a hot key in
    one task. ``hot`` may pass a table from :func:`hot_keys` computed once
    for several sequences over the same keys; any such table gives the same
    result, it only decides how the work is split.
    """
    keys = _keys(key)
    hot_key_rows = resolve_hot_key_rows(df, hot_key_rows)
    depth = max(k for _, k, _ in lags)
    ordered = _order_cols(order)

    def add_lags(frame: DataFrame, w: Window) -> DataFrame:
        return frame.withColumns({out: F.lag(src, k).over(w) for src, k, out in lags})

    hot = hot if hot is not None else hot_keys(df, keys, time_col, hot_key_rows)
    if hot.limit(1).count() == 0:
        # No hot key: one window partitioned by the key is balanced.
        return add_lags(df, Window.partitionBy(*keys).orderBy(*ordered))
    x = segment(df, keys, time_col, hot_key_rows, hot)
    w_seg = Window.partitionBy(*keys, "_seg").orderBy(*ordered)

    main = add_lags(x.withColumn("_rn", F.row_number().over(w_seg)), w_seg)
    main = main.where(~(F.col("_hot") & (F.col("_rn") <= depth)))

    edge = x.where(F.col("_hot"))
    edge = (edge.withColumn("_rn", F.row_number().over(w_seg))
                .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_seg"))))
    edge = edge.where((F.col("_rn") <= depth) | (F.col("_rn") > F.col("_cnt") - depth)).drop("_cnt")
    w_key = Window.partitionBy(*keys).orderBy("_seg", "_rn")
    fixed = add_lags(edge, w_key).where(F.col("_rn") <= depth)

    return main.unionByName(fixed).drop(*_HELPERS)


def with_recent(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                lags: Sequence[tuple[str, int, str]], *, time_col: str, within_s: int,
                hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """:func:`with_previous` for callers that look back less than ``within_s`` seconds.

    A lag that reaches a row further back may be NULL. Sequences of busy keys are
    cut into steps of time, and the rows near the end of a step are repeated in
    the next one, so one pass over the rows is enough. ``hot`` may pass a table
    from :func:`busy_keys`; it only decides how the work is split.
    """
    keys = _keys(key)
    ordered = _order_cols(order)
    hot = hot if hot is not None else busy_keys(df, keys, hot_key_rows)

    def add_lags(frame: DataFrame, *by: str) -> DataFrame:
        # Keys often begin alike; sorting by their hash first compares most rows by one number.
        w = Window.partitionBy(F.xxhash64(*by), *by).orderBy(*ordered)
        return frame.withColumns({out: F.lag(src, k).over(w) for src, k, out in lags})

    if hot.isEmpty():
        return add_lags(df, *keys)
    length = STEP_LENGTH * within_s
    # Seconds as the clock shows them, in any session time zone.
    at = F.unix_date(F.to_date(time_col)) * F.lit(86_400).cast("long") + F.hour(time_col) * 3600 + F.minute(time_col) * 60 + F.second(time_col)

    def slice_of(seconds: Column) -> Column:
        return F.coalesce(F.when(F.col("_busy"), F.floor(seconds / length)), F.lit(0)).cast("long")

    # At most total_rows / hot_key_rows rows: safe to broadcast at any scale.
    x = df.join(F.broadcast(hot.select(*keys, F.lit(True).alias("_busy"))), on=keys, how="left")
    x = x.withColumn("_own_slice", slice_of(at)).withColumn("_slice", F.explode(F.sequence("_own_slice", slice_of(at + within_s))))
    return add_lags(x, *keys, "_slice").where(F.col("_slice") == F.col("_own_slice")).drop("_busy", "_own_slice", "_slice")


def with_count_before(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                      flag: Column, out: str, *, time_col: str, last: str | None = None,
                      hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = number of earlier rows of the same key where ``flag`` is true.

    ``last`` names a further column: whether ``flag`` is true for the row just
    before. It is NULL for a key's first row and for the first of each segment.

    A running count that stays balanced for hot keys: each segment counts
    locally, and a small per-segment table (hot keys only) adds the totals
    of the key's earlier segments.
    """
    keys = _keys(key)
    hot_key_rows = resolve_hot_key_rows(df, hot_key_rows)
    hot = hot if hot is not None else hot_keys(df, keys, time_col, hot_key_rows)
    if hot.limit(1).count() == 0:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
        f = F.coalesce(flag.cast("long"), F.lit(0))
        before = {last: F.lag(f == 1).over(Window.partitionBy(*keys).orderBy(*_order_cols(order)))} if last else {}
        return df.withColumns({out: F.coalesce(F.sum(f).over(w), F.lit(0)).cast("long"), **before})
    x = segment(df, keys, time_col, hot_key_rows, hot).withColumn("_f", F.coalesce(flag.cast("long"), F.lit(0)))
    w_seg = Window.partitionBy(*keys, "_seg").orderBy(*_order_cols(order))
    before = {last: F.lag(F.col("_f") == 1).over(w_seg)} if last else {}
    local = x.withColumns({"_local": F.coalesce(
        F.sum("_f").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)), **before})
    totals = x.where(F.col("_hot")).groupBy(*keys, "_seg").agg(F.sum("_f").alias("_tot"))
    w_tot = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    # One row per hot segment: bounded by about 2 * total_rows / hot_key_rows.
    offsets = totals.select(*keys, "_seg", F.coalesce(F.sum("_tot").over(w_tot), F.lit(0)).alias("_off"))
    res = local.join(F.broadcast(offsets), on=[*keys, "_seg"], how="left")
    return (res.withColumn(out, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("long"))
               .drop("_f", "_local", "_off", *_HELPERS))
