"""Data-quality operators: key checks, orphans, quarantine, resends and late rows.

Every operator here is an aggregation or an anti-join. Fact-sized inputs are
aggregated to one row per key *before* they meet a dimension, so a busy card
or terminal shuffles one partial row per task rather than all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import card_key, parse_amount

TX_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "file_date"]


def duplicate_keys(df: DataFrame, key: Column, table_name: str,
                   file_date: Column | None = None) -> DataFrame:
    """Key values (non-NULL) on more than one row: ``table_name, key_value, file_date, copies``."""
    fd = file_date if file_date is not None else F.lit(None).cast("date")
    g = (df.select(key.alias("key_value"), fd.alias("file_date"))
           .where(F.col("key_value").isNotNull())
           .groupBy("key_value", "file_date").agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") > 1))
    return g.select(F.lit(table_name).alias("table_name"), "key_value", "file_date", "copies")


def key_violations(holders: DataFrame, accounts: DataFrame, cards: DataFrame,
                   terminals: DataFrame) -> DataFrame:
    """Primary-key values repeated in the dimensions (cards trimmed) and within a terminal snapshot."""
    return (duplicate_keys(holders, F.col("client_id"), "card_holders")
            .unionByName(duplicate_keys(accounts, F.col("account_num"), "accounts"))
            .unionByName(duplicate_keys(cards, card_key("card_num"), "cards"))
            .unionByName(duplicate_keys(terminals, F.col("terminal_id"), "terminals", F.col("file_date"))))


def orphans(child: DataFrame, ref: Column, parent: DataFrame, parent_key: Column, relation: str) -> DataFrame:
    """Reference values with no parent row: ``relation, key_value, child_rows``.

    The child is counted per value first (partial aggregation), then the
    distinct values are anti-joined with the parent keys.
    """
    counts = (child.select(ref.alias("key_value")).where(F.col("key_value").isNotNull())
                   .groupBy("key_value").agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(parent_key.alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(keys, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "child_rows")


def orphan_keys(holders: DataFrame, accounts: DataFrame, cards: DataFrame,
                transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Orphans of the four references: account to holder, card to account, transaction to card and to terminal."""
    return (orphans(accounts, F.col("client"), holders, F.col("client_id"), "account_client")
            .unionByName(orphans(cards, F.col("account_num"), accounts, F.col("account_num"), "card_account"))
            .unionByName(orphans(transactions, F.col("card_num"), cards, card_key("card_num"), "transaction_card"))
            .unionByName(orphans(transactions, F.col("terminal"), terminals, F.col("terminal_id"),
                                 "transaction_terminal")))


BAD_AMOUNT = "bad_amount"
NO_DATE = "no_date"


def quarantine_reasons(transactions: DataFrame) -> Column:
    """Array of the reasons a transaction row cannot enter the warehouse (empty when valid)."""
    bad_amount = F.col("amt").isNotNull() & parse_amount("amt").isNull()
    no_date = F.col("trans_date").isNull()
    return F.filter(F.array(F.when(bad_amount, F.lit(BAD_AMOUNT)), F.when(no_date, F.lit(NO_DATE))),
                    lambda r: r.isNotNull())


def transaction_quarantine(transactions: DataFrame) -> DataFrame:
    """One row per invalid transaction row and reason: ``trans_id, file_date, amt, reason``."""
    return (transactions.select("trans_id", "file_date", "amt", "trans_date")
            .select("trans_id", "file_date", "amt", F.explode(quarantine_reasons(transactions)).alias("reason")))


def valid_transactions(transactions: DataFrame) -> DataFrame:
    """Rows that pass the quarantine, with ``amt`` typed as DECIMAL(10,2)."""
    return (transactions.where(F.col("trans_date").isNotNull()
                               & (F.col("amt").isNull() | parse_amount("amt").isNotNull()))
            .withColumn("amt", parse_amount("amt"))
            .select(*TX_COLUMNS))


def transaction_dedup(transactions: DataFrame) -> DataFrame:
    """One row per ``trans_id``: its row from the earliest file, and ``copies``.

    ``min_by`` and ``count`` aggregate partially on each task, so a heavily
    resent transaction never gathers its copies in one place.
    """
    row = F.struct(*[F.col(c) for c in TX_COLUMNS])
    g = (transactions.groupBy("trans_id")
         .agg(F.min_by(row, F.col("file_date")).alias("_row"), F.count(F.lit(1)).alias("copies")))
    return g.select(*[F.col(f"_row.{c}").alias(c) for c in TX_COLUMNS], "copies")


def late_transactions(transactions: DataFrame) -> DataFrame:
    """Rows delivered in the file of a later day than the one they happened on."""
    day = F.to_date("trans_date")
    return (transactions.where(F.col("trans_date").isNotNull() & (day < F.col("file_date")))
            .select("trans_id", "trans_date", "file_date",
                    F.datediff("file_date", day).cast("int").alias("days_late")))


def blacklist_current(blacklist: DataFrame) -> DataFrame:
    """One row per listed passport (exact text) with its first listing and file range."""
    return (blacklist.where(F.col("passport_num").isNotNull())
            .groupBy("passport_num")
            .agg(F.min("entry_dt").alias("first_entry_dt"),
                 F.min("file_date").alias("first_file_date"),
                 F.max("file_date").alias("last_file_date"),
                 F.count_distinct("entry_dt").alias("listings")))


def blacklist_state(rows: DataFrame) -> DataFrame:
    """Merge state of the blacklist: one row per (passport, entry date) with its file range."""
    return (rows.where(F.col("passport_num").isNotNull())
            .groupBy("passport_num", "entry_dt")
            .agg(F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date")))


def merge_blacklist(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Fold a day's blacklist rows into the state; merging the same rows again changes nothing."""
    return (state.unionByName(blacklist_state(rows))
            .groupBy("passport_num", "entry_dt")
            .agg(F.min("first_file_date").alias("first_file_date"), F.max("last_file_date").alias("last_file_date")))


def blacklist_from_state(state: DataFrame) -> DataFrame:
    """The per-passport view of :func:`blacklist_current` from the merge state."""
    return (state.groupBy("passport_num")
            .agg(F.min("entry_dt").alias("first_entry_dt"),
                 F.min("first_file_date").alias("first_file_date"),
                 F.max("last_file_date").alias("last_file_date"),
                 F.count_distinct("entry_dt").alias("listings")))
