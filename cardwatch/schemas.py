"""Declared schemas of the inputs, the warehouse and the fraud report.

Every reader binds these explicitly; nothing is inferred from the data.
Text stays ``StringType`` (ids keep their leading zeros), calendar dates are
``DateType`` and instants without a zone are ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARD_HOLDERS = _struct(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
    ("phone", S), ("create_dt", D), ("update_dt", D),
)

ACCOUNTS = _struct(
    ("account_num", S), ("valid_to", D), ("client", S), ("create_dt", D), ("update_dt", D),
)

CARDS = _struct(("card_num", S), ("account_num", S), ("create_dt", D), ("update_dt", D))

# Transactions as they land: the amount is kept as written, typed later.
CARD_TRANSACTIONS = _struct(
    ("trans_id", S), ("trans_date", TS), ("amt", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("file_date", D),
)

# Transactions in the warehouse fact: the amount is typed.
FACT_TRANSACTIONS = _struct(
    ("trans_id", S), ("trans_date", TS), ("amt", AMOUNT), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("file_date", D),
)

PASSPORT_BLACKLIST = _struct(("entry_dt", D), ("passport_num", S), ("file_date", D))

TERMINALS = _struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
    ("terminal_address", S), ("file_date", D),
)

FRAUD_LABELS = _struct(("trans_id", S), ("is_fraud", T.IntegerType()), ("reported_on", D))

INBOX_FILES = _struct(("path", S), ("length", T.LongType()), ("modification_time", TS))

BATCH_LEDGER = _struct(("batch_date", D), ("finished_at", TS), ("run_id", S))

# One hit of a rule: the flagged transaction plus the holder columns.
RULE_HIT = _struct(
    ("trans_id", S), ("card_num", S), ("event_dt", TS), ("passport", S),
    ("fio", S), ("phone", S), ("event_type", S),
)

# A row of the lasting fraud report.
FRAUD_REPORT = _struct(
    ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S),
    ("event_type", S), ("report_dt", TS),
)

TABLES: dict[str, T.StructType] = {
    "card_holders": CARD_HOLDERS,
    "accounts": ACCOUNTS,
    "cards": CARDS,
    "card_transactions": CARD_TRANSACTIONS,
    "passport_blacklist": PASSPORT_BLACKLIST,
    "terminals": TERMINALS,
    "fraud_labels": FRAUD_LABELS,
    "inbox_files": INBOX_FILES,
    "batch_ledger": BATCH_LEDGER,
}
