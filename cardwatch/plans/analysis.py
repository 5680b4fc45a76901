"""Data-quality checks, landing-folder status and fraud analytics over the tables.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per input table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import card_key
from cardwatch.operators import activity as act
from cardwatch.operators import inbox, periods
from cardwatch.operators import quality as qa
from cardwatch.operators.profile import card_profile
from cardwatch.operators.identity import shared_identity_groups as _identity_groups
from cardwatch.operators.key_repair import near_keys
from cardwatch.operators.sampling import sample_per_group
from cardwatch.operators.terminals import located_transactions
from cardwatch.plans import rules
from cardwatch.plans.views import previous_locations
from cardwatch.session import run_dir
from cardwatch.sources.tables import Inputs
from cardwatch.sources.warehouse import Warehouse


# --- data quality -----------------------------------------------------------

def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values on more than one row in the bank dimensions and within a terminal snapshot."""
    i = Inputs(spark, root)
    return qa.key_violations(i.holders, i.accounts, i.cards, i.terminals)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """References with no parent row, counted per value."""
    i = Inputs(spark, root)
    return qa.orphan_keys(i.holders, i.accounts, i.cards, i.transactions, i.terminals)


def orphan_key_matches(spark: SparkSession, root: str) -> DataFrame:
    """Existing keys one typing error away from references that point at no parent row.

    Blacklisted passports that belong to no holder are looked up as well.
    """
    i = Inputs(spark, root)
    listed = qa.orphans(i.blacklist, F.col("passport_num"), i.holders, F.col("passport_num"), "blacklist_holder")
    orphans = qa.orphan_keys(i.holders, i.accounts, i.cards, i.transactions, i.terminals).unionByName(listed)
    keys = [("account_client", i.holders, F.col("client_id")), ("card_account", i.accounts, F.col("account_num")),
            ("transaction_card", i.cards, card_key("card_num")), ("transaction_terminal", i.terminals, F.col("terminal_id")),
            ("blacklist_holder", i.holders, F.col("passport_num"))]
    parents = [t.select(F.lit(relation).alias("relation"), key.alias("parent_value")).distinct() for relation, t, key in keys]
    return near_keys(orphans, reduce(DataFrame.unionByName, parents))


def active_cards_by_period(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Estimated distinct cards of the last week, four weeks and month, from stored daily summaries."""
    warehouse = Warehouse(spark, warehouse_root or run_dir(spark, "warehouse"))
    periods.add_to_summaries(warehouse, Inputs(spark, root).transactions)
    return periods.active_cards(periods.summaries(warehouse))


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows that cannot enter the warehouse, one row per reason, to send back to the processing centre."""
    return qa.transaction_quarantine(Inputs(spark, root).transactions)


def transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id, from its earliest file, with the number of copies received."""
    return qa.transaction_dedup(Inputs(spark, root).transactions)


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in the file of a later day than the one they happened on, with the days of delay."""
    return qa.late_transactions(Inputs(spark, root).transactions)


def blacklist_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed passport with its first listing date and the range of files listing it."""
    return qa.blacklist_current(Inputs(spark, root).blacklist)


def shared_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Holders linked through a shared passport or phone, transitively, in groups of two or more."""
    return _identity_groups(Inputs(spark, root).holders)


# --- landing folder ---------------------------------------------------------

def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Days in the landing folder and which of their three files are present and non-empty."""
    return inbox.batch_manifest(Inputs(spark, root).inbox)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Complete, unfinished days in run order; raises naming missing files if none is complete."""
    i = Inputs(spark, root)
    manifest = inbox.batch_manifest(i.inbox)
    inbox.require_complete(manifest)
    return inbox.pending_batches(manifest, i.ledger)


# --- activity ---------------------------------------------------------------

def rejected_attempt_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of two or more consecutive rejects per card and whether a success ended them."""
    return act.rejected_attempt_runs(Inputs(spark, root).transactions)


def card_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Fast moves between two cities (under an hour, consecutive uses of a card), per city pair."""
    i = Inputs(spark, root)
    return act.card_city_pairs(previous_locations(located_transactions(i.transactions, i.terminals)))


def card_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per card and day: transactions, rejects, accepted amount and distinct terminals."""
    return act.card_daily_activity(qa.transaction_dedup(Inputs(spark, root).transactions))


def approx_multi_city_cards(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct cities per card (exact for small counts), cheap enough for every card daily."""
    i = Inputs(spark, root)
    return act.approx_multi_city_cards(located_transactions(i.transactions, i.terminals))


def approx_daily_active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct cards used per day."""
    return act.approx_daily_active_cards(Inputs(spark, root).transactions)


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of accepted amounts per operation type."""
    return act.amount_quantiles(qa.transaction_dedup(Inputs(spark, root).transactions))


# --- fraud analytics --------------------------------------------------------

def fraud_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily report rows and affected passports per fraud type, over the one-batch report."""
    return act.fraud_daily_summary(rules.fraud_report(spark, root))


def fraud_by_holder(spark: SparkSession, root: str) -> DataFrame:
    """One line per flagged holder for the call centre, over the one-batch report."""
    return act.fraud_by_holder(rules.fraud_report(spark, root))


def fraud_by_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Hits per terminal and fraud type.

    A hit keeps the terminal of its own transaction row; when that is NULL
    it takes the terminal of the earliest file that has one for the transaction.
    """
    i = Inputs(spark, root)
    hits = rules.all_hits(i, carry=["terminal"])
    return act.fraud_by_terminal(act.fill_terminal(hits, i.transactions))


def rule_precision(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's flagged transactions measured against the confirmed fraud labels."""
    i = Inputs(spark, root)
    return act.rule_precision(rules.all_hits(i), i.labels)


def compromise_points(spark: SparkSession, root: str) -> DataFrame:
    """Terminals where cards were used before they were defrauded."""
    i = Inputs(spark, root)
    return act.compromise_points(i.transactions, i.labels)


def missed_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud that none of the four rules flagged."""
    i = Inputs(spark, root)
    profile = card_profile(i.holders, i.accounts, i.cards).persist()
    return act.missed_fraud(i.transactions, rules.all_hits(i, profile=profile), profile, i.labels)


def fraud_audit_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 17) -> DataFrame:
    """Per fraud type, ``min(n, rows)`` report rows drawn uniformly without replacement."""
    report = rules.fraud_report(spark, root).persist()
    return sample_per_group(report, "event_type", n, seed)
