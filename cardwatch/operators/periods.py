"""Distinct cards over any period, from one small stored summary per day.

A day's summary is a HyperLogLog sketch of its cards. Sketches merge without
counting a card twice, so a week or a month is answered from its days' summaries
and no transaction is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.warehouse import Warehouse, new_run_id

TABLE = "card_summaries"
SUMMARY = T.StructType([T.StructField("cards", T.BinaryType())])
#: Relative standard error about 1.04 / sqrt(2**16), or 0.4 %; a summary takes 64 KB at most.
LG_K = 16


def summaries(warehouse: Warehouse) -> DataFrame:
    """``day, cards``: the current summary of every day."""
    return warehouse.read_current(TABLE, SUMMARY, "day").select("day", "cards")


def add_to_summaries(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Take new transactions into the summaries of the days they happened on.

    Late rows change the summary of their own day only, and rows taken in before
    change nothing. Rows without a time or card are left out.
    """
    new = (transactions.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
           .groupBy(F.to_date("trans_date").alias("day")).agg(F.hll_sketch_agg("card_num", LG_K).alias("cards"))).persist()
    # One row for each day.
    touched = [r["day"] for r in new.select("day").collect()]
    if touched:
        old = summaries(warehouse).where(F.col("day").isin(touched))
        merged = old.unionByName(new).groupBy("day").agg(F.hll_union_agg("cards").alias("cards"))
        run_id = new_run_id()
        warehouse.write_parts(TABLE, merged, "day", run_id)
        warehouse.commit(TABLE, new.select("day"), run_id)
    new.unpersist()


def active_cards(daily: DataFrame) -> DataFrame:
    """Estimated distinct cards in the 7 and 28 days and the month up to each day.

    Every summary goes to the days whose periods hold it, 31 at most.
    """
    ends = daily.select(F.col("day").alias("end"))
    reached = daily.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(30)))).withColumn("end", F.date_add("day", F.col("back")))

    def over(held: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(held, F.col("cards")))), F.lit(0))

    return (reached.join(ends, "end").groupBy(F.col("end").alias("day"))
            .agg(over(F.col("back") < 7).alias("cards_7d_est"), over(F.col("back") < 28).alias("cards_28d_est"),
                 over(F.col("back") < F.dayofmonth("end")).alias("cards_month_est")))
