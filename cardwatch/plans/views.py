"""Intermediate views of the fraud rules, each runnable on its own over the tables.

They expose what the rules see: the card profile, transactions with their
holder or terminal city, multi-city cards and each card's previous rows.
Every function takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import seconds_between
from cardwatch.operators import profile as prof
from cardwatch.operators import terminals as term
from cardwatch.operators.sequence import with_previous
from cardwatch.plans.rules import SEQUENCE_ORDER, timed
from cardwatch.sources.tables import Inputs


def _profile(i: Inputs) -> DataFrame:
    return prof.card_profile(i.holders, i.accounts, i.cards)


def client_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Holders joined to their accounts, with the full name."""
    i = Inputs(spark, root)
    return prof.client_accounts(i.holders, i.accounts)


def card_profile(spark: SparkSession, root: str) -> DataFrame:
    """The card profile: one row per stored card with its account and holder."""
    return _profile(Inputs(spark, root))


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction on a known card with its profile columns."""
    i = Inputs(spark, root)
    return prof.enriched_transactions(i.transactions, _profile(i))


def blacklisted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Profiled transactions flagged when the holder's passport is listed, never multiplied."""
    i = Inputs(spark, root)
    return prof.blacklisted_transactions(i.transactions, _profile(i), i.blacklist)


def located_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its terminal's city from the latest snapshot."""
    i = Inputs(spark, root)
    return term.located_transactions(i.transactions, i.terminals)


def card_city_counts(located: DataFrame) -> DataFrame:
    """Distinct non-NULL cities per card (exact text).

    Spark plans the distinct count as a dedupe on ``(card, city)`` with
    map-side combining, so a busy card shuffles one row per city per task.
    """
    return located.groupBy("card_num").agg(F.count_distinct("terminal_city").alias("n_cities"))


def multi_city_holders(located: DataFrame, profile: DataFrame) -> DataFrame:
    """Known cards used in more than one city, one row per (card, fio, passport, phone)."""
    multi = card_city_counts(located).where(F.col("n_cities") > 1)
    holders = profile.select("card_num", "fio", F.col("passport_num").alias("passport"), "phone").distinct()
    return multi.join(holders, "card_num", "inner").select("card_num", "fio", "passport", "phone", "n_cities")


def multi_city_cards(spark: SparkSession, root: str) -> DataFrame:
    """Known cards used in more than one city, per holder group."""
    i = Inputs(spark, root)
    return multi_city_holders(term.located_transactions(i.transactions, i.terminals), _profile(i))


def multi_city_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The located transactions of multi-city cards with holder details."""
    i = Inputs(spark, root)
    located = term.located_transactions(i.transactions, i.terminals)
    groups = multi_city_holders(located, _profile(i)).drop("n_cities")
    return located.join(groups, "card_num", "inner").select(
        "trans_id", "trans_date", "card_num", "terminal_city", "fio", "passport", "phone")


def previous_locations(located: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Each located row with the city and time of the card's previous located row."""
    seq = timed(located).select("trans_id", "card_num", "trans_date", "terminal_city", "file_date")
    order = [*SEQUENCE_ORDER, F.col("terminal_city").asc_nulls_first()]
    out = with_previous(seq, "card_num", order,
                        [("terminal_city", 1, "prev_city"), ("trans_date", 1, "prev_date")],
                        time_col="trans_date", hot_key_rows=hot_key_rows)
    return out.select("trans_id", "card_num", "trans_date", "terminal_city", "prev_city", "prev_date",
                      seconds_between("prev_date", "trans_date").alias("gap_seconds"))


def previous_location(spark: SparkSession, root: str) -> DataFrame:
    """Each located transaction with the card's previous located city, time and gap."""
    i = Inputs(spark, root)
    return previous_locations(term.located_transactions(i.transactions, i.terminals))


def result_histories(transactions: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Each timed transaction with the card's three previous results and the time three rows back."""
    seq = timed(transactions).select("trans_id", "card_num", "trans_date", "oper_result", "file_date")
    out = with_previous(seq, "card_num", SEQUENCE_ORDER,
                        [("oper_result", 1, "result_1"), ("oper_result", 2, "result_2"),
                         ("oper_result", 3, "result_3"), ("trans_date", 3, "date_3")],
                        time_col="trans_date", hot_key_rows=hot_key_rows)
    return out.select("trans_id", "card_num", "trans_date", "oper_result",
                      "result_1", "result_2", "result_3", "date_3")


def result_history(spark: SparkSession, root: str) -> DataFrame:
    """Each timed transaction with the card's three previous results and the time three rows back."""
    return result_histories(Inputs(spark, root).transactions)


def terminal_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each terminal over the daily snapshots, with validity ranges."""
    return term.terminal_history(Inputs(spark, root).terminals)


def terminal_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Terminals whose city changed between consecutive versions."""
    return term.terminal_relocations(term.terminal_history(Inputs(spark, root).terminals))


def located_transactions_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with the terminal city valid on their day, from the version history."""
    i = Inputs(spark, root)
    t = i.transactions.select("trans_id", "trans_date", "card_num", "terminal")
    return term.located_as_of(t, term.terminal_history(i.terminals)).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_city")
