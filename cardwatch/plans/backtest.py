"""Replay the sequence rules with other limits and score them against confirmed fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import labels as L
from cardwatch.functions.columns import within_seconds
from cardwatch.operators.activity import latest_labels
from cardwatch.operators.profile import card_profile
from cardwatch.operators.sequence import busy_keys
from cardwatch.operators.terminals import latest_terminal_cities, locate
from cardwatch.plans.rules import SEQUENCE_ORDER, changed_within, run_then, timed
from cardwatch.sources.tables import Inputs

LIMIT_MINUTES = (5, 10, 20, 30, 60, 120, 240)


def smallest_limits(transactions: DataFrame, cities: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``event_type, trans_id, card_num, limit_minutes``: the smallest limit at which a rule flags a row.

    Each rule runs once, with the largest limit, and keeps the time that its
    bound is measured from. A row flagged at one limit is flagged at all larger ones.
    """
    t = timed(transactions).select("trans_id", "card_num", "trans_date", "terminal", "oper_result", "file_date")
    hot = busy_keys(t, "card_num")
    most = 60 * max(limits)
    city = changed_within(locate(t, cities), "card_num", [*SEQUENCE_ORDER, F.col("terminal_city").asc_nulls_first()],
                          "terminal_city", most, extra=[("trans_date", 1, "_since")], hot=hot)
    guess = run_then(t, "card_num", SEQUENCE_ORDER, step=F.col("oper_result") == F.lit(L.RESULT_REJECT),
                     final=F.col("oper_result") == F.lit(L.RESULT_SUCCESS), n=L.AMOUNT_GUESSING_REJECTS, within_s=most,
                     extra=[("trans_date", L.AMOUNT_GUESSING_REJECTS, "_since")], hot=hot)
    limit = F.coalesce(*[F.when(within_seconds("_since", "trans_date", 60 * m), F.lit(m)) for m in sorted(limits)])
    return city.select(F.lit(L.LABELS[L.CITY_CHANGE]).alias("event_type"), "trans_id", "card_num", limit.alias("limit_minutes")).unionByName(
        guess.select(F.lit(L.LABELS[L.AMOUNT_GUESSING]).alias("event_type"), "trans_id", "card_num", limit.alias("limit_minutes")))


def limit_backtest(transactions: DataFrame, profile: DataFrame, cities: DataFrame, labels: DataFrame,
                   limits: Sequence[int] = LIMIT_MINUTES) -> DataFrame:
    """Flagged, labelled and confirmed transactions of each sequence rule at each limit.

    A transaction counts at its smallest limit; running sums over the limits,
    a few rows per rule, give the totals of all of them.
    """
    spark = transactions.sparkSession
    known = profile.select("card_num").distinct()
    flagged = (smallest_limits(transactions, cities, limits).join(known, "card_num", "left_semi")
               .groupBy("event_type", "trans_id").agg(F.min("limit_minutes").alias("limit_minutes")))
    label = latest_labels(labels).persist()
    counts = (flagged.join(label, "trans_id", "left").groupBy("event_type", "limit_minutes")
              .agg(F.count(F.lit(1)).alias("flagged"), F.count("is_fraud").alias("labeled"),
                   F.count(F.when(F.col("is_fraud") == 1, 1)).alias("confirmed")))
    kinds = [L.LABELS[L.CITY_CHANGE], L.LABELS[L.AMOUNT_GUESSING]]
    grid = spark.createDataFrame([(k, m) for k in kinds for m in limits], "event_type string, limit_minutes int")
    upto = Window.partitionBy("event_type").orderBy("limit_minutes")
    totals = (grid.join(counts, ["event_type", "limit_minutes"], "left")
              .select("event_type", "limit_minutes",
                      *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long").alias(c) for c in ("flagged", "labeled", "confirmed")]))
    fraud = (transactions.join(label.where("is_fraud = 1"), "trans_id", "left_semi")
             .agg(F.count_distinct("trans_id").alias("_fraud")))
    # The number of confirmed frauds is a single row.
    confirmed = F.col("confirmed").cast("double")
    return (totals.crossJoin(F.broadcast(fraud))
            .select("event_type", "limit_minutes", "flagged", "labeled", "confirmed",
                    F.when(F.col("labeled") > 0, confirmed / F.col("labeled")).alias("precision"),
                    F.when(F.col("_fraud") > 0, confirmed / F.col("_fraud")).alias("recall")))


def rule_limit_backtest(spark: SparkSession, root: str) -> DataFrame:
    """City change and amount guessing at limits from five minutes to four hours, against confirmed fraud."""
    i = Inputs(spark, root)
    return limit_backtest(i.transactions, card_profile(i.holders, i.accounts, i.cards), latest_terminal_cities(i.terminals), i.labels)
