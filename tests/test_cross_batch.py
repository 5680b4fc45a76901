"""Sequence rules across daily files, with hand-made rows. Cards, names and ids are made up for the test."""

from __future__ import annotations

import datetime as dt

from cardwatch.plans.rules import cross_batch_hits

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat

ROWS = [  # trans_id, time, card, terminal, result, file
    # City change over midnight: the first half lies in the file of the day before.
    ("m1", "2023-06-01 23:50:00", "K1", "MSK", "SUCCESS", "2023-06-01"),
    ("m2", "2023-06-02 00:10:00", "K1", "KZN", "SUCCESS", "2023-06-02"),
    # Exactly an hour apart: no hit.
    ("h1", "2023-06-01 23:30:00", "K2", "MSK", "SUCCESS", "2023-06-01"),
    ("h2", "2023-06-02 00:30:00", "K2", "KZN", "SUCCESS", "2023-06-02"),
    # A row that lands 20 days late meets its neighbour of that time, not today's rows.
    ("l1", "2023-06-01 12:00:00", "K3", "MSK", "SUCCESS", "2023-06-01"),
    ("l2", "2023-06-01 12:30:00", "K3", "KZN", "SUCCESS", "2023-06-21"),
    ("l3", "2023-06-21 12:00:00", "K3", "KZN", "SUCCESS", "2023-06-21"),
    # A row of a later file is no context for an earlier one.
    ("f1", "2023-06-05 10:00:00", "K4", "MSK", "SUCCESS", "2023-06-06"),
    ("f2", "2023-06-05 10:05:00", "K4", "KZN", "SUCCESS", "2023-06-05"),
    # Three rejects before midnight, the success after it.
    ("g1", "2023-06-01 23:50:00", "K5", "MSK", "REJECT", "2023-06-01"),
    ("g2", "2023-06-01 23:52:00", "K5", "MSK", "REJECT", "2023-06-01"),
    ("g3", "2023-06-01 23:54:00", "K5", "MSK", "REJECT", "2023-06-01"),
    ("g4", "2023-06-02 00:01:00", "K5", "MSK", "SUCCESS", "2023-06-02"),
    (None, None, None, None, None, "2023-06-02"),
]


def _hits(spark, **options):
    tx = spark.createDataFrame(
        [(i, T(t) if t else None, c, m, r, D(f)) for i, t, c, m, r, f in ROWS],
        "trans_id string, trans_date timestamp_ntz, card_num string, terminal string, oper_result string, file_date date")
    cards = [(f"K{i}", "0001 000001", None, None, "Name", "+7") for i in range(1, 6)]
    profile = spark.createDataFrame(cards, "card_num string, passport_num string, passport_valid_to date, valid_to date, "
                                           "fio string, phone string")
    cities = spark.createDataFrame([("MSK", "Moscow"), ("KZN", "Kazan")], "terminal_id string, terminal_city string")
    return cross_batch_hits(tx, profile, cities, **options)


def test_rows_meet_across_files(spark):
    want = {("m2", D("2023-06-02")), ("l2", D("2023-06-21")), ("g4", D("2023-06-02"))}
    assert {(r.trans_id, r.batch_date) for r in _hits(spark).collect()} == want
    assert {(r.trans_id, r.batch_date) for r in _hits(spark, hot_key_rows=1).collect()} == want


def test_context_needs_no_nested_loop_join(spark):
    assert "NestedLoop" not in _hits(spark)._jdf.queryExecution().toString()
