"""The card profile: one row per stored card with its account and holder.

All four fraud rules read the profile. It is a dimension-sized table (one
row per card), built from three equi-joins; transactions are joined to it
by card number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import card_key, full_name

PROFILE_COLUMNS = ["card_num", "client_id", "fio", "phone", "passport_num",
                   "passport_valid_to", "account_num", "valid_to"]


def client_accounts(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Holders joined to their accounts (inner, exact text), with the full name ``fio``."""
    h = holders.select("client_id", "last_name", "first_name", "patronymic",
                       "phone", "passport_num", "passport_valid_to")
    a = accounts.select("account_num", "valid_to", "client")
    j = h.join(a, h["client_id"] == a["client"], "inner")
    return j.select("account_num", "client_id", full_name().alias("fio"), "phone",
                    "passport_num", "passport_valid_to", "valid_to")


def card_profile(holders: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per stored card whose account and holder exist.

    ``card_num`` is the stored number without trailing blanks, the key that
    transactions are matched on. Two stored cards equal after trimming give
    two rows.
    """
    c = cards.select(card_key("card_num").alias("card_num"), "account_num")
    return c.join(client_accounts(holders, accounts), "account_num", "inner").select(*PROFILE_COLUMNS)


def join_profile(transactions: DataFrame, profile: DataFrame) -> DataFrame:
    """Transactions joined to the profile rows of their card.

    Each task keeps its part of the profile as a hash table and lets the
    transactions pass. A sort-merge join would hold all rows of a busy card at once.
    """
    return transactions.join(profile.hint("shuffle_hash"), "card_num", "inner")


def enriched_transactions(transactions: DataFrame, profile: DataFrame) -> DataFrame:
    """Every transaction on a known card with its profile columns.

    The transaction's card number is matched as written; unknown cards drop
    out. A card present twice in the profile gives two rows.
    """
    t = transactions.select("trans_id", "trans_date", "card_num", "oper_type",
                            "oper_result", "terminal", "file_date")
    p = profile.select("card_num", "passport_num", "passport_valid_to", "valid_to", "fio", "phone")
    return join_profile(t, p).select(
        "trans_id", "trans_date", "card_num", "oper_type", "oper_result", "terminal",
        "file_date", "passport_num", "passport_valid_to", "valid_to", "fio", "phone")


def listed_passports(blacklist: DataFrame) -> DataFrame:
    """Distinct listed passport numbers (exact text); repeats across files collapse."""
    return blacklist.where(F.col("passport_num").isNotNull()).select("passport_num").distinct()


def flag_listed(df: DataFrame, blacklist: DataFrame, on: str = "passport_num",
                out: str = "listed") -> DataFrame:
    """Add a boolean ``out``: the row's ``on`` value is on the blacklist.

    A left join to the distinct listed values, so a passport listed many
    times never multiplies rows; a NULL value is never listed.
    """
    listed = listed_passports(blacklist).select(F.col("passport_num").alias(on), F.lit(True).alias(out))
    return (df.join(listed, on, "left")
              .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def blacklisted_transactions(transactions: DataFrame, profile: DataFrame,
                             blacklist: DataFrame) -> DataFrame:
    """Transactions on known cards with the holder's blacklist flag.

    The flag is attached to the profile (a card-sized table) before the
    fact is joined, so the transactions take part in a single join and are
    never multiplied by repeated listings.
    """
    p = flag_listed(profile.select("card_num", "passport_num"), blacklist)
    t = transactions.select("trans_id", "card_num", "file_date")
    return join_profile(t, p).select("trans_id", "card_num", "file_date", "passport_num", "listed")
