"""The four fraud rules and their variants.

Each rule returns *hits*: ``trans_id, card_num, event_dt, passport, fio,
phone, event_type``, one row per flagged transaction row and profile row of
its card.

* bad passport     the holder's passport is blacklisted or already expired;
* expired account  the transaction is later than the account's end;
* city change      the card's previous transaction was in another city less
                   than an hour earlier;
* amount guessing  a success directly after three rejects on the card, the
                   first reject less than twenty minutes earlier.

The sequence rules work on the transactions alone (one window over the
fact, split for hot cards by :mod:`cardwatch.operators.sequence`) and join
only their hits to the profile. Filtering to known cards after the window is
the same as before it, because a card's rows are all known or all unknown;
it saves a shuffle of the whole fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import labels as L
from cardwatch.functions.columns import expired, expired_by_day, ntz_literal, parse_amount, within_seconds
from cardwatch.operators.profile import card_profile, flag_listed, join_profile
from cardwatch.operators.sequence import busy_keys, with_recent
from cardwatch.operators.terminals import latest_terminal_cities, locate, located_as_of, terminal_history
from cardwatch.sources.tables import Inputs

# A card's sequence: by time, then transaction id; file_date separates a
# resent row from its original.
SEQUENCE_ORDER = ["trans_date", "trans_id", "file_date"]

HIT_COLUMNS = ["trans_id", "card_num", "event_dt", "passport", "fio", "phone", "event_type"]
REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]

# report_dt of the registered runs; a scheduled run passes its own start time.
DEFAULT_RUN_TS = dt.datetime(2023, 7, 1, 12, 30, 0)


def timed(transactions: DataFrame) -> DataFrame:
    """Transactions that can be placed in time (``trans_date`` present)."""
    return transactions.where(F.col("trans_date").isNotNull())


def to_hits(flagged: DataFrame, profile: DataFrame, label: str, carry: Sequence[str] = ()) -> DataFrame:
    """Attach the holder to flagged rows (``trans_id, card_num, trans_date``), once per profile row.

    ``carry`` names further transaction columns kept after the hit columns.
    """
    p = profile.select("card_num", F.col("passport_num").alias("passport"), "fio", "phone")
    return (flagged.select("trans_id", "card_num", "trans_date", *carry)
                   .join(p, "card_num", "inner")
                   .select("trans_id", "card_num", F.col("trans_date").alias("event_dt"),
                           "passport", "fio", "phone", F.lit(label).alias("event_type"), *carry))


# --- general sequence operators -------------------------------------------

def changed_within(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], value: str,
                   within_s: int, *, time_col: str = "trans_date",
                   extra: Sequence[tuple[str, int, str]] = (),
                   hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the previous row's, less than ``within_s`` seconds later.

    Both values must be non-NULL; text is compared exactly. ``extra`` adds more
    lags of the previous row.
    """
    seq = with_recent(df, key, order, [(value, 1, "_prev_value"), (time_col, 1, "_prev_time"), *extra],
                      time_col=time_col, within_s=within_s, hot_key_rows=hot_key_rows, hot=hot)
    return (seq.where(F.col(value).isNotNull() & F.col("_prev_value").isNotNull()
                      & (F.col(value) != F.col("_prev_value"))
                      & within_seconds("_prev_time", time_col, within_s))
               .drop("_prev_value", "_prev_time"))


def run_then(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], step: Column, final: Column,
             n: int, within_s: int, *, time_col: str = "trans_date",
             extra: Sequence[tuple[str, int, str]] = (),
             hot_key_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Rows matching ``final`` directly after ``n`` rows matching ``step``, within a time bound.

    ``step`` and ``final`` are boolean columns over the row; the first of
    the ``n`` rows must be less than ``within_s`` seconds before the final
    row. ``extra`` adds more lags for callers' own conditions, up to ``n`` rows back.
    """
    x = df.withColumn("_step", F.coalesce(step, F.lit(False)))
    lags = [("_step", k, f"_step_{k}") for k in range(1, n + 1)] + [(time_col, n, "_first_time"), *extra]
    seq = with_recent(x, key, order, lags, time_col=time_col, within_s=within_s, hot_key_rows=hot_key_rows, hot=hot)
    cond = F.coalesce(final, F.lit(False)) & within_seconds("_first_time", time_col, within_s)
    for k in range(1, n + 1):
        cond = cond & F.coalesce(F.col(f"_step_{k}"), F.lit(False))
    return seq.where(cond).drop("_step", "_first_time", *[f"_step_{k}" for k in range(1, n + 1)])


# --- the rules ---------------------------------------------------------------

def passport_hits(transactions: DataFrame, profile: DataFrame, blacklist: DataFrame, *,
                  listed_as_of: bool = False, expiry_day_valid: bool = False,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Bad passport: listed (any file) or expired before the transaction.

    ``listed_as_of`` counts a listing only from its entry date on;
    ``expiry_day_valid`` keeps the validity day itself valid.
    """
    t = timed(transactions).select("trans_id", "card_num", "trans_date", *carry)
    p = profile.select("card_num", "passport_num", "passport_valid_to", "fio", "phone")
    if listed_as_of:
        first = (blacklist.where(F.col("passport_num").isNotNull())
                          .groupBy("passport_num").agg(F.min("entry_dt").alias("_listed_on")))
        p = p.join(first, "passport_num", "left")
        listed = F.col("_listed_on").cast("timestamp_ntz") <= F.col("trans_date")
    else:
        p = flag_listed(p, blacklist, out="_listed")
        listed = F.col("_listed")
    exp = (expired_by_day if expiry_day_valid else expired)("passport_valid_to", "trans_date")
    # Cards that are never listed and whose passport outlives the latest transaction cannot hit.
    latest = t.agg(F.max("trans_date")).scalar()
    ever_listed = F.col("_listed_on").isNotNull() if listed_as_of else F.col("_listed")
    p = p.where(ever_listed | (F.col("passport_valid_to").cast("timestamp_ntz") < latest))
    hit = join_profile(t, p).where(F.coalesce(listed, F.lit(False)) | F.coalesce(exp, F.lit(False)))
    return hit.select("trans_id", "card_num", F.col("trans_date").alias("event_dt"),
                      F.col("passport_num").alias("passport"), "fio", "phone",
                      F.lit(L.LABELS[L.BAD_PASSPORT]).alias("event_type"), *carry)


def account_hits(transactions: DataFrame, profile: DataFrame, *, expiry_day_valid: bool = False,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Expired account: the transaction is later than the account's ``valid_to``."""
    t = timed(transactions).select("trans_id", "card_num", "trans_date", *carry)
    p = profile.select("card_num", "passport_num", "valid_to", "fio", "phone")
    # Only accounts ending before the latest transaction can hit.
    p = p.where(F.col("valid_to").cast("timestamp_ntz") < t.agg(F.max("trans_date")).scalar())
    exp = (expired_by_day if expiry_day_valid else expired)("valid_to", "trans_date")
    return join_profile(t, p).where(exp).select(
        "trans_id", "card_num", F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"), "fio", "phone",
        F.lit(L.LABELS[L.EXPIRED_ACCOUNT]).alias("event_type"), *carry)


def holder_hits(transactions: DataFrame, profile: DataFrame, blacklist: DataFrame, *,
                carry: Sequence[str] = ()) -> DataFrame:
    """Bad passport and expired account in one pass: one join of the fact with the profile.

    Each joined row emits one hit per rule it breaks (zero, one or two
    rows), exactly the union of :func:`passport_hits` and :func:`account_hits`.
    """
    t = timed(transactions).select("trans_id", "card_num", "trans_date", *carry)
    p = flag_listed(profile.select("card_num", "passport_num", "passport_valid_to", "valid_to", "fio", "phone"),
                    blacklist, out="_listed")
    # Only cards that are listed or whose passport or account lapsed before the
    # latest transaction can hit; the rest of the profile never meets the fact.
    # The latest time is a scalar subquery, run once.
    latest = t.agg(F.max("trans_date")).scalar()
    p = p.where(F.col("_listed") | (F.col("passport_valid_to").cast("timestamp_ntz") < latest)
                | (F.col("valid_to").cast("timestamp_ntz") < latest))
    bad_passport = F.col("_listed") | F.coalesce(expired("passport_valid_to", "trans_date"), F.lit(False))
    expired_account = F.coalesce(expired("valid_to", "trans_date"), F.lit(False))
    kinds = F.filter(F.array(F.when(bad_passport, F.lit(L.LABELS[L.BAD_PASSPORT])),
                             F.when(expired_account, F.lit(L.LABELS[L.EXPIRED_ACCOUNT]))),
                     lambda k: k.isNotNull())
    return join_profile(t, p).select(
        "trans_id", "card_num", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
        "fio", "phone", F.explode(kinds).alias("event_type"), *carry)


def city_hits(transactions: DataFrame, profile: DataFrame, cities: DataFrame, *,
              within_s: int = L.CITY_CHANGE_WITHIN_SECONDS,
              hot_key_rows: int | None = None, carry: Sequence[str] = (),
              key: str | Sequence[str] = "card_num", hot: DataFrame | None = None) -> DataFrame:
    """City change: another city than the card's previous located transaction, under an hour later.

    ``cities`` maps ``terminal_id`` to ``terminal_city``; transactions on
    NULL or unlisted terminals are not part of the sequence.
    """
    cols = ["trans_id", "card_num", "trans_date", "terminal", "file_date"]
    t = timed(transactions).select(*cols, *[c for c in carry if c not in cols])
    return located_city_hits(locate(t, cities), profile, within_s=within_s, hot_key_rows=hot_key_rows,
                             carry=carry, key=key, hot=hot)


def located_city_hits(located: DataFrame, profile: DataFrame, *,
                      within_s: int = L.CITY_CHANGE_WITHIN_SECONDS,
                      hot_key_rows: int | None = None, carry: Sequence[str] = (),
                      key: str | Sequence[str] = "card_num", hot: DataFrame | None = None) -> DataFrame:
    """City change over transactions that already carry ``terminal_city``.

    ``key`` defaults to the card; a wider key (e.g. batch and card) keeps
    separate sequences per value of the extra columns, which must be carried.
    """
    cols = ["trans_id", "card_num", "trans_date", "terminal_city", "file_date"]
    seq = timed(located).select(*cols, *[c for c in carry if c not in cols])
    order = [*SEQUENCE_ORDER, F.col("terminal_city").asc_nulls_first()]
    hit = changed_within(seq, key, order, "terminal_city", within_s, hot_key_rows=hot_key_rows, hot=hot)
    return to_hits(hit, profile, L.LABELS[L.CITY_CHANGE], carry)


def amount_guessing_hits(transactions: DataFrame, profile: DataFrame, *,
                         rejects: int = L.AMOUNT_GUESSING_REJECTS,
                         within_s: int = L.AMOUNT_GUESSING_WITHIN_SECONDS,
                         decreasing_amounts: bool = False,
                         hot_key_rows: int | None = None, carry: Sequence[str] = (),
                         key: str | Sequence[str] = "card_num", hot: DataFrame | None = None) -> DataFrame:
    """Amount guessing: ``SUCCESS`` right after ``rejects`` ``REJECT`` rows, within the bound.

    Results are compared exactly (case-sensitive). With
    ``decreasing_amounts`` the amounts of the attempts and of the success
    must also be present and strictly falling.
    """
    cols = ["trans_id", "card_num", "trans_date", "oper_result", "file_date"]
    t = timed(transactions)
    if decreasing_amounts:
        t = t.withColumn("_amt", parse_amount("amt"))
        cols.append("_amt")
    t = t.select(*cols, *[c for c in carry if c not in cols])
    extra = [("_amt", k, f"_amt_{k}") for k in range(1, rejects + 1)] if decreasing_amounts else []
    hit = run_then(t, key, SEQUENCE_ORDER,
                   step=F.col("oper_result") == F.lit(L.RESULT_REJECT),
                   final=F.col("oper_result") == F.lit(L.RESULT_SUCCESS),
                   n=rejects, within_s=within_s, extra=extra, hot_key_rows=hot_key_rows, hot=hot)
    if decreasing_amounts:
        chain = [F.col(f"_amt_{k}") for k in range(rejects, 0, -1)] + [F.col("_amt")]
        cond = F.lit(True)
        for a, b in zip(chain, chain[1:]):
            cond = cond & (a > b)
        hit = hit.where(F.coalesce(cond, F.lit(False)))
    return to_hits(hit, profile, L.LABELS[L.AMOUNT_GUESSING], carry)


def all_hits(inputs: Inputs, *, profile: DataFrame | None = None,
             cities: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Bag union of the four rules over the inputs taken as one batch."""
    profile = profile if profile is not None else card_profile(inputs.holders, inputs.accounts, inputs.cards)
    cities = cities if cities is not None else latest_terminal_cities(inputs.terminals)
    tx = inputs.transactions
    # One hot-card table serves both sequence rules (located rows are a subset of timed rows).
    hot = busy_keys(timed(tx), "card_num")
    return (holder_hits(tx, profile, inputs.blacklist, carry=carry)
            .unionByName(city_hits(tx, profile, cities, carry=carry, hot=hot))
            .unionByName(amount_guessing_hits(tx, profile, carry=carry, hot=hot)))


def batch_context(t: DataFrame, context_s: int) -> DataFrame:
    """Rows of earlier files that a later batch needs: ``t`` with the needing ``batch_date``.

    Time is cut into steps of ``context_s`` seconds. A batch needs a card's
    rows of the steps in which it has rows of that card, and of the step before
    each. Nearly all rows of a step come in one file, the step's main file; a
    card needs context only around rows of other files and where the main file
    changes. Only those rows are grouped by card and step, and joined back by
    equality.
    """
    step = F.floor(F.unix_timestamp(F.col("trans_date").cast("timestamp")) / context_s)
    # One row for each step of time: small enough for one order over all, and to broadcast.
    main = (t.groupBy(step.alias("_step"), "file_date").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("_step").agg(F.max_by("file_date", F.struct("_n", "file_date")).alias("_main")))
    before = F.lag(F.struct((F.col("_step") + 1).alias("_step"), "_main")).over(Window.orderBy("_step"))
    changes = main.withColumn("_changes", ~before.eqNullSafe(F.struct("_step", "_main")))
    rows = t.select("card_num", "file_date", step.alias("_step"))
    apart = (rows.join(F.broadcast(changes), "_step").where(F.col("_changes") | (F.col("file_date") != F.col("_main")))
             .select("card_num", F.explode(F.array(F.col("_step") - 1, "_step", F.col("_step") + 1)).alias("_step")).distinct())
    need = (rows.join(apart, ["card_num", "_step"], "left_semi")
            .select("card_num", "file_date", F.explode(F.array("_step", F.col("_step") - 1)).alias("_step"))
            .groupBy("card_num", "_step").agg(F.collect_set("file_date").alias("_files"))
            .where(F.size("_files") > 1))
    return (t.withColumn("_step", step).join(need, ["card_num", "_step"])
            .withColumn("batch_date", F.explode(F.filter("_files", lambda d: d > F.col("file_date"))))
            .drop("_step", "_files"))


def cross_batch_hits(transactions: DataFrame, profile: DataFrame, cities: DataFrame, *,
                     context_s: int = L.CITY_CHANGE_WITHIN_SECONDS,
                     hot_key_rows: int | None = None) -> DataFrame:
    """The two sequence rules per daily batch, each batch seeing the last hour of earlier files.

    Only a batch's own rows are reported, with ``batch_date``. Both rules look
    back less than ``context_s`` seconds from a row, so of the earlier files a
    batch takes only rows of its own cards shortly before its own rows. A very
    late row pulls in its card's last hour, not the whole history since.
    """
    t = timed(transactions).select("trans_id", "card_num", "trans_date", "terminal", "oper_result", "file_date")
    own = t.withColumn("batch_date", F.col("file_date")).withColumn("_own", F.lit(True))
    members = own.unionByName(batch_context(t, context_s).withColumn("_own", F.lit(False)))
    keys = ["batch_date", "card_num"]
    # Both rules share the busy (batch, card) keys; context adds few rows to them.
    hot = busy_keys(own, keys, hot_key_rows)
    city_seq = locate(members, cities)
    city = changed_within(city_seq, keys, [*SEQUENCE_ORDER, F.col("terminal_city").asc_nulls_first()],
                          "terminal_city", L.CITY_CHANGE_WITHIN_SECONDS, hot_key_rows=hot_key_rows, hot=hot)
    guess = run_then(members, keys, SEQUENCE_ORDER,
                     step=F.col("oper_result") == F.lit(L.RESULT_REJECT),
                     final=F.col("oper_result") == F.lit(L.RESULT_SUCCESS),
                     n=L.AMOUNT_GUESSING_REJECTS, within_s=L.AMOUNT_GUESSING_WITHIN_SECONDS,
                     hot_key_rows=hot_key_rows, hot=hot)
    return (to_hits(city.where("_own"), profile, L.LABELS[L.CITY_CHANGE], ["batch_date"])
            .unionByName(to_hits(guess.where("_own"), profile, L.LABELS[L.AMOUNT_GUESSING], ["batch_date"])))


NIGHT_END_HOUR = 6


def night_ecom_burst_hits(transactions: DataFrame, cities_or_types: DataFrame, *,
                          payments: int = 3, within_s: int = 3600,
                          hot_key_rows: int | None = None) -> DataFrame:
    """Runs of ``payments`` consecutive night-time internet payments on a card within ``within_s``.

    A row is flagged when it and the ``payments - 1`` rows before it on the
    card are all ``PAYMENT``s on an internet (``ECOM``) terminal before
    06:00, the first less than ``within_s`` seconds earlier. Terminal types
    come from each terminal's latest snapshot, compared case-insensitively.
    Output: the flagged row with the burst's start and summed amount.
    """
    types = cities_or_types.select(F.col("terminal_id").alias("terminal"), "terminal_type")
    t = (timed(transactions).join(types, "terminal", "left")
         .withColumn("_amt", parse_amount("amt"))
         .select("trans_id", "card_num", "trans_date", "file_date", "terminal", "_amt",
                 (F.coalesce(F.upper("terminal_type") == "ECOM", F.lit(False))
                  & F.coalesce(F.upper("oper_type") == "PAYMENT", F.lit(False))
                  & (F.hour("trans_date") < NIGHT_END_HOUR)).alias("_night_ecom")))
    n = payments - 1
    extra = [("trans_date", n, "burst_start")] + [("_amt", k, f"_amt_{k}") for k in range(1, n + 1)]
    hit = run_then(t, "card_num", SEQUENCE_ORDER, step=F.col("_night_ecom"), final=F.col("_night_ecom"),
                   n=n, within_s=within_s, extra=extra, hot_key_rows=hot_key_rows)
    total = F.col("_amt")
    for k in range(1, n + 1):
        total = total + F.col(f"_amt_{k}")
    return hit.select("trans_id", "card_num", F.col("trans_date").alias("event_dt"), "terminal",
                      "burst_start", total.cast("decimal(12,2)").alias("burst_amount"))


def latest_terminal_types(terminals: DataFrame) -> DataFrame:
    """``terminal_id, terminal_type`` from the latest snapshot listing each terminal (smallest type on a tie)."""
    w = Window.partitionBy("terminal_id")
    return (terminals.select("terminal_id", "terminal_type", "file_date").distinct()
            .withColumn("_last", F.max("file_date").over(w))
            .where(F.col("file_date") == F.col("_last"))
            .groupBy("terminal_id").agg(F.min("terminal_type").alias("terminal_type")))


def as_report(hits: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Shape hits into report rows with ``report_dt = run_ts``."""
    return hits.select("event_dt", "passport", "fio", "phone", "event_type",
                       ntz_literal(run_ts).alias("report_dt"))


# --- table-level entry points (spark, root) --------------------------------

def _profile(inputs: Inputs) -> DataFrame:
    return card_profile(inputs.holders, inputs.accounts, inputs.cards)


def fraud_passport(spark, root: str) -> DataFrame:
    """Bad passport over the whole tables: holder's passport listed (any file) or expired before the transaction."""
    i = Inputs(spark, root)
    return passport_hits(i.transactions, _profile(i), i.blacklist)


def fraud_account(spark, root: str) -> DataFrame:
    """Expired account over the whole tables: transaction after the account's end."""
    i = Inputs(spark, root)
    return account_hits(i.transactions, _profile(i))


def fraud_city(spark, root: str) -> DataFrame:
    """City change over the whole tables: another city than the card's previous located transaction, under an hour later."""
    i = Inputs(spark, root)
    return city_hits(i.transactions, _profile(i), latest_terminal_cities(i.terminals))


def fraud_amount_guessing(spark, root: str) -> DataFrame:
    """Amount guessing over the whole tables: a success right after three rejects within twenty minutes."""
    i = Inputs(spark, root)
    return amount_guessing_hits(i.transactions, _profile(i))


def fraud_city_as_of(spark, root: str) -> DataFrame:
    """City change with each terminal's city valid on the transaction's day."""
    i = Inputs(spark, root)
    t = timed(i.transactions).select("trans_id", "card_num", "trans_date", "terminal", "file_date")
    return located_city_hits(located_as_of(t, terminal_history(i.terminals)), _profile(i))


def fraud_passport_as_of(spark, root: str) -> DataFrame:
    """Bad passport with a listing counting only from its entry date on."""
    i = Inputs(spark, root)
    return passport_hits(i.transactions, _profile(i), i.blacklist, listed_as_of=True)


def fraud_expiry_day_valid(spark, root: str) -> DataFrame:
    """Bad passport and expired account with the validity day itself still valid."""
    i = Inputs(spark, root)
    p = _profile(i)
    return (passport_hits(i.transactions, p, i.blacklist, expiry_day_valid=True)
            .unionByName(account_hits(i.transactions, p, expiry_day_valid=True)))


def fraud_decreasing_amounts(spark, root: str) -> DataFrame:
    """Amount guessing that also requires the four amounts to fall strictly."""
    i = Inputs(spark, root)
    return amount_guessing_hits(i.transactions, _profile(i), decreasing_amounts=True)


def fraud_cross_batch(spark, root: str) -> DataFrame:
    """City change and amount guessing per daily batch, each batch seeing the last hour of earlier files."""
    i = Inputs(spark, root)
    return cross_batch_hits(i.transactions, _profile(i), latest_terminal_cities(i.terminals))


def night_ecom_bursts(spark, root: str) -> DataFrame:
    """Cards paying three times at night on internet terminals within an hour."""
    i = Inputs(spark, root)
    return night_ecom_burst_hits(i.transactions, latest_terminal_types(i.terminals))


def fraud_report(spark, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All four rules over the whole tables as one batch, as report rows.

    The profile is persisted for the run: four rules read it.
    """
    i = Inputs(spark, root)
    profile = _profile(i).persist()
    return as_report(all_hits(i, profile=profile), run_ts)
