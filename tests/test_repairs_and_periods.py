"""Key proposals, daily summaries and extract changes on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cardwatch.operators import periods
from cardwatch.operators.changes import apply_changes, extract_changes
from cardwatch.operators.key_repair import near_keys
from cardwatch.sources.warehouse import Warehouse


def _errors(parent: str, alphabet: str):
    """Every typing error of a key, by what it is."""
    out = {}
    for i in range(len(parent) + 1):
        for c in alphabet:
            out[parent[:i] + c + parent[i:]] = "added"
            if i < len(parent):
                out[parent[:i] + c + parent[i + 1:]] = "replaced"
        if i < len(parent):
            out[parent[:i] + parent[i + 1:]] = "left_out"
        if i + 1 < len(parent):
            out[parent[:i] + parent[i + 1] + parent[i] + parent[i + 2:]] = "swapped"
    out.pop(parent, None)
    return out


def test_proposals_equal_all_typing_errors(spark):
    rnd = random.Random(2)
    keys = sorted({"".join(rnd.choices("ab é", k=rnd.randint(1, 6))) for _ in range(300)})
    parents, orphans = keys[::2], keys[1::2]
    want = {("r", o, p, _errors(p, "ab é")[o]) for p in parents for o in orphans if o in _errors(p, "ab é")}
    o = spark.createDataFrame([("r", k) for k in [*orphans, *orphans, None]] + [("other", orphans[0])], "relation string, key_value string")
    p = spark.createDataFrame([("r", k) for k in [*parents, parents[0], None]], "relation string, parent_value string")
    out = near_keys(o, p).collect()
    assert len(out) == len(want) > 50 and {tuple(r)[:4] for r in out} == want
    assert all(r.candidates == sum(w[1] == r.key_value for w in want) for r in out)


def test_typing_errors_are_never_broadcast(spark):
    keys = spark.range(100).select(F.lit("r").alias("relation"), F.col("id").cast("string").alias("key_value"))
    plan = near_keys(keys, keys.withColumnRenamed("key_value", "parent_value"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_periods_come_from_daily_summaries(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rnd = random.Random(1)
    days = [dt.date(2021, 1, 25) + dt.timedelta(d) for d in range(40) if d != 3]
    uses = [(d, f"c{rnd.randrange(4000)}") for d in days for _ in range(300)]
    rows = [(dt.datetime.combine(d, dt.time(12)), c) for d, c in uses]
    schema = "trans_date timestamp_ntz, card_num string"
    # Late rows and repeated ones come with a second load.
    periods.add_to_summaries(wh, spark.createDataFrame([*rows[: len(rows) * 2 // 3], (None, "x"), (rows[0][0], None)], schema))
    periods.add_to_summaries(wh, spark.createDataFrame(rows[len(rows) // 3:] , schema))
    assert periods.summaries(wh).count() == len(days)
    out = periods.active_cards(periods.summaries(wh)).collect()
    assert sorted(r.day for r in out) == days
    for r in out:
        for got, first in ((r.cards_7d_est, r.day - dt.timedelta(6)), (r.cards_28d_est, r.day - dt.timedelta(27)), (r.cards_month_est, r.day.replace(day=1))):
            true = len({c for d, c in uses if first <= d <= r.day})
            assert abs(got - true) <= 0.02 * true


def test_changes_equal_a_full_comparison(spark):
    schema = "k string, a string, b int"
    earlier = [(f"k{i}", "x", i) for i in range(500)] + [("null a", None, 1), ("null b", "1", None), ("gone", "x", 0)]
    later = [(k, "y" if k == "k7" else a, None if k in ("k7", "k9") else b) for k, a, b in earlier[:-3]]
    later += [("null a", "1", None), ("null b", "1", None), ("new ", "x", 0)]
    a, b = spark.createDataFrame(earlier, schema), spark.createDataFrame(later[::-1], schema)
    changes = extract_changes(a, b, "k")
    assert {tuple(r) for r in changes.collect()} == {("k7", "changed", "a,b"), ("k9", "changed", "b"), ("null a", "changed", "a,b"),
                                                    ("gone", "deleted", None), ("new ", "added", None)}
    assert sorted(map(str, apply_changes(a, b, changes, "k").collect())) == sorted(map(str, b.collect()))
    back = {r.key_value: r.change for r in extract_changes(b, a, "k").collect()}
    assert back == {"k7": "changed", "k9": "changed", "null a": "changed", "gone": "added", "new ": "deleted"}
    assert extract_changes(a, a, "k").isEmpty()
