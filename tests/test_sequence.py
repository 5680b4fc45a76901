"""The skew-split sequence operators equal a plain per-key loop, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.operators.sequence import segment, with_count_before, with_previous

BASE = dt.datetime(2023, 6, 1)


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        card = "hot" if rnd.random() < 0.6 else f"c{rnd.randint(0, 15)}"
        ts = None if rnd.random() < 0.03 else BASE + dt.timedelta(seconds=rnd.randint(0, 40_000))
        res = rnd.choice(["REJECT", "SUCCESS", "reject", None])
        rows.append((f"{i:06d}", card, ts, res))
    # identical repeated rows and equal timestamps
    rows += rows[:15]
    rows.append(("999999", "hot", BASE + dt.timedelta(seconds=5), "REJECT"))
    rows.append(("999998", "hot", BASE + dt.timedelta(seconds=5), "SUCCESS"))
    return rows


def _brute(rows, depth):
    out = {}
    by_card = {}
    for r in rows:
        by_card.setdefault(r[1], []).append(r)
    for card, rs in by_card.items():
        rs.sort(key=lambda r: (r[2] is not None, r[2] or BASE, r[0]))
        for i, r in enumerate(rs):
            prev = tuple((rs[i - k][3], rs[i - k][2]) if i - k >= 0 else (None, None) for k in range(1, depth + 1))
            out.setdefault(r, []).append(prev)
    return sorted(((r, tuple(p)) for r, ps in out.items() for p in ps), key=repr)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "trans_id string, card_num string, trans_date timestamp_ntz, res string")


def test_with_previous_matches_loop_with_hot_keys(spark):
    rows = _rows(1)
    df = _frame(spark, rows)
    lags = [("res", k, f"r{k}") for k in (1, 2, 3)] + [("trans_date", k, f"d{k}") for k in (1, 2, 3)]
    for hot in (20, 10_000):
        got = with_previous(df, "card_num", ["trans_date", "trans_id"], lags,
                            time_col="trans_date", hot_key_rows=hot).collect()
        got = sorted((((r.trans_id, r.card_num, r.trans_date, r.res),
                      ((r.r1, r.d1), (r.r2, r.d2), (r.r3, r.d3))) for r in got), key=repr)
        assert got == _brute(rows, 3)


def test_count_before_matches_loop_with_hot_keys(spark):
    rows = _rows(2)
    df = _frame(spark, rows)
    want = []
    by_card = {}
    for r in rows:
        by_card.setdefault(r[1], []).append(r)
    for rs in by_card.values():
        rs.sort(key=lambda r: (r[2] is not None, r[2] or BASE, r[0]))
        n = 0
        for r in rs:
            want.append((r, n))
            n += r[3] == "SUCCESS"
    for hot in (25, 10_000):
        got = with_count_before(df, "card_num", ["trans_date", "trans_id"], F.col("res") == "SUCCESS", "n",
                                time_col="trans_date", hot_key_rows=hot).collect()
        got = sorted((((r.trans_id, r.card_num, r.trans_date, r.res), r.n) for r in got), key=repr)
        assert got == sorted(want, key=repr)


def test_hot_split_leaves_no_single_key_window(spark):
    df = _frame(spark, _rows(3))
    out = with_previous(df, "card_num", ["trans_date", "trans_id"], [("res", 1, "r1")],
                        time_col="trans_date", hot_key_rows=20)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_seg" in plan
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan


def test_segments_follow_row_counts_despite_one_old_date(spark):
    rows = spark.range(20_000).selectExpr(
        "'K' AS card", "timestamp_ntz'2023-06-01 00:00:00' + make_dt_interval(0, 0, 0, id % 3600) AS t")
    old = spark.sql("SELECT 'K' AS card, timestamp_ntz'1970-01-01 00:00:00' AS t")
    parts = segment(rows.union(old), "card", "t", 1000).groupBy("_seg").count().collect()
    assert len(parts) >= 18
    assert max(r["count"] for r in parts) <= 1100


def test_components_join_chains_and_stars(spark):
    chain, star = [(i, i + 1) for i in range(60)], [(1000, k) for k in range(1001, 1040)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(1000, 1040), 1000)}
