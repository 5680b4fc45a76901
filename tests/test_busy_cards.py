"""A busy card must not fill one task's memory when its holder is looked up or its hits are written."""

from __future__ import annotations

import datetime as dt
import glob
import random

from pyspark.sql import functions as F
from cardwatch.operators.profile import join_profile
from cardwatch.operators.sequence import with_recent
from cardwatch.sources.warehouse import Warehouse


def test_the_profile_join_does_not_sort_transactions(spark):
    profile = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "card_num string, fio string")
    transactions = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None), ("4", "c")], "trans_id string, card_num string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_profile(transactions, profile)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = {(r.trans_id, r.fio) for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Sort" not in plan
    assert rows == {("1", "x"), ("1", "y"), ("2", "z")}


def test_hits_are_dealt_out_by_day_before_they_are_written(spark, tmp_path):
    report = spark.range(0, 40, 1, 4).select(
        F.lit(None).cast("timestamp_ntz").alias("event_dt"), F.col("id").cast("string").alias("passport"),
        F.expr("date'2023-06-01' + cast(id % 2 as int)").alias("batch_date"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write_report(report, "run")
    files = glob.glob(f"{warehouse.report_path}/*/*/*.parquet")
    assert len(files) == 2
    assert spark.read.parquet(warehouse.report_path).count() == 40


def test_busy_cards_are_judged_by_time_steps(spark):
    rng = random.Random(5)
    start = dt.datetime(2023, 6, 1)
    rows = [(rng.choice("ab"), start + dt.timedelta(seconds=rng.randrange(40_000)), i, rng.choice("xyz")) for i in range(400)]
    want = set()
    for card in "ab":
        own = sorted(r for r in rows if r[0] == card)
        want |= {b[2] for a, b in zip(own, own[1:]) if a[3] != b[3] and b[1] - a[1] < dt.timedelta(seconds=300)}
    df = spark.createDataFrame(rows, "card string, at timestamp_ntz, id int, city string")
    seq = with_recent(df, "card", ["at", "id"], [("city", 1, "before"), ("at", 1, "since")], time_col="at", within_s=300, hot_key_rows=3)
    assert seq.count() == len(rows)
    assert {r.id for r in seq.where("before != city and at < since + interval 300 seconds").collect()} == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in seq.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(per_task) < 180
