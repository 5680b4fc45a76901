"""Hand-built edge cases: which rule fires for each transaction.

All names, passports, phones and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cardwatch import labels as L
from cardwatch.plans import rules

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat

HOLDERS = [  # client_id, last, first, patronymic, passport, passport_valid_to, phone
    ("c1", "Иванов", "Иван", "Иванович", "0001 000001", D("2030-01-01"), "+7 001"),
    ("c2", "Петрова", "Анна", None, "0002 000002", D("2021-03-01"), "+7 002"),
    ("c3", "Сидоров", "Олег", "Ильич", "0003 000003", None, "+7 003"),
    ("c4", "Орлова", "Вера", "Львовна", "0004 000004", None, "+7 004"),
    ("c5", "Волков", "Пётр", "Юрьевич", "0005 000005", D("2020-12-31"), "+7 005"),
]
ACCOUNTS = [("a1", D("2030-01-01"), "c1"), ("a2", D("2030-01-01"), "c2"), ("a3", None, "c3"),
            ("a4", D("2021-02-28"), "c4"), ("a5", D("2021-02-28"), "c5")]
CARDS = [("K1   ", "a1"), ("K2", "a2"), ("K3", "a3"), ("K4", "a4"), ("K5", "a5"),
         ("K6", "a1"), ("K7", "a1"), ("K8", "a1")]
TERMINALS = [("T1", "Москва"), ("T2", "Москва"), ("T3", "Казань"), ("T4", None)]
BLACKLIST = [("0003 000003", D("2021-03-05")), ("0003 000003", D("2021-03-06")),
             ("0005 000005", D("2021-01-01")), (None, D("2021-01-01"))]
# trans_id, time, amount, card, result, terminal, rules expected
TX = [
    ("t01", "2021-03-01 00:00:00", "10.00", "K2", "SUCCESS", "T1", ""),
    ("t02", "2021-03-01 00:00:01", "10.00", "K2", "SUCCESS", "T1", "R1"),
    ("t03", "2021-03-01 09:00:00", "10.00", "K3", "REJECT", "T1", "R1"),
    ("t04", "2021-03-01 09:00:00", "10.00", "K4", "SUCCESS", "T1", "R2"),
    ("t05", "2021-03-01 09:00:00", "10.00", "K5", "SUCCESS", "T1", "R1 R2"),
    ("t06", "2021-03-01 10:00:00", "10.00", "K1", "SUCCESS", "T1", ""),
    ("t07", "2021-03-01 10:59:59", "10.00", "K1", "SUCCESS", "T3", "R3"),
    ("t08", "2021-03-01 11:59:59", "10.00", "K1", "SUCCESS", "T1", ""),
    ("t09", "2021-03-01 12:10:00", "10.00", "K1", "SUCCESS", "T2", ""),
    ("t10", "2021-03-01 12:20:00", "10.00", "K1", "SUCCESS", "T9", ""),
    ("t11", "2021-03-01 12:30:00", "10.00", "K1", "SUCCESS", "T3", "R3"),
    ("t12", "2021-03-01 12:35:00", "10.00", "K1", "SUCCESS", "T4", ""),
    ("t13", "2021-03-01 12:40:00", "10.00", "K1", "SUCCESS", "T1", ""),
    ("t14", "2021-03-01 14:00:00", "100.00", "K6", "REJECT", "T1", ""),
    ("t15", "2021-03-01 14:05:00", "200.00", "K6", "REJECT", "T9", ""),
    ("t16", "2021-03-01 14:10:00", "300.00", "K6", "REJECT", "T1", ""),
    ("t17", "2021-03-01 14:19:59", "400.00", "K6", "SUCCESS", "T1", "R4"),
    ("t18", "2021-03-01 15:00:00", "400.00", "K6", "REJECT", "T1", ""),
    ("t19", "2021-03-01 15:05:00", "300.00", "K6", "REJECT", "T1", ""),
    ("t20", "2021-03-01 15:10:00", "200.00", "K6", "REJECT", "T1", ""),
    ("t21", "2021-03-01 15:20:00", "100.00", "K6", "SUCCESS", "T1", ""),
    ("t22", "2021-03-01 16:00:00", "500.00", "K7", "REJECT", "T1", ""),
    ("t23", "2021-03-01 16:25:00", "400.00", "K7", "REJECT", "T1", ""),
    ("t24", "2021-03-01 16:26:00", "300.00", "K7", "REJECT", "T1", ""),
    ("t25", "2021-03-01 16:27:00", "200.00", "K7", "REJECT", "T1", ""),
    ("t26", "2021-03-01 16:28:00", "100.00", "K7", "SUCCESS", "T1", "R4"),
    ("t27", "2021-03-01 16:29:00", "50.00", "K7", "SUCCESS", "T1", ""),
    ("t28", "2021-03-01 17:00:00", "10.00", "K9", "SUCCESS", "T1", ""),
    ("t29", "2021-03-01 18:00:00", "10.00", "K8", "SUCCESS", "T1", ""),
    ("t30", "2021-03-01 18:00:00", "10.00", "K8", "SUCCESS", "T3", "R3"),
    ("t31", "2021-03-01 23:50:00", "10.00", "K8", "SUCCESS", "T1", ""),
    ("t32", "2021-03-02 00:10:00", "10.00", "K8", "SUCCESS", "T3", "R3"),
]
RULE = {"R1": L.LABELS[L.BAD_PASSPORT], "R2": L.LABELS[L.EXPIRED_ACCOUNT],
        "R3": L.LABELS[L.CITY_CHANGE], "R4": L.LABELS[L.AMOUNT_GUESSING]}


@pytest.fixture(scope="module")
def root(spark):
    path = tempfile.mkdtemp(prefix="cardwatch-fixture-")
    day = D("2021-03-01")
    frames = {
        "card_holders": (
            [(c, ln, fn, p, None, pn, pv, ph, None, None) for c, ln, fn, p, pn, pv, ph in HOLDERS],
            "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
            "passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date"),
        "accounts": ([(a, v, c, None, None) for a, v, c in ACCOUNTS],
                     "account_num string, valid_to date, client string, create_dt date, update_dt date"),
        "cards": ([(c, a, None, None) for c, a in CARDS],
                  "card_num string, account_num string, create_dt date, update_dt date"),
        "terminals": ([(t, "POS", c, "addr", day) for t, c in TERMINALS],
                      "terminal_id string, terminal_type string, terminal_city string, "
                      "terminal_address string, file_date date"),
        "passport_blacklist": ([(e, p, day) for p, e in BLACKLIST],
                               "entry_dt date, passport_num string, file_date date"),
        "card_transactions": ([(i, T(ts), a, c, "PAYMENT", r, t, day) for i, ts, a, c, r, t, _ in TX],
                              "trans_id string, trans_date timestamp_ntz, amt string, card_num string, "
                              "oper_type string, oper_result string, terminal string, file_date date"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _pairs(df):
    return sorted((r.trans_id, r.event_type) for r in df.collect())


def _expected(drop=()):
    return sorted((i, RULE[x]) for i, *_, e in TX for x in e.split() if (i, x) not in drop)


def test_four_rules_give_the_expected_hits(spark, root):
    got = (_pairs(rules.fraud_passport(spark, root)) + _pairs(rules.fraud_account(spark, root))
           + _pairs(rules.fraud_city(spark, root)) + _pairs(rules.fraud_amount_guessing(spark, root)))
    assert sorted(got) == _expected()
    assert len(got) == 11


def test_report_has_one_row_per_rule_hit(spark, root):
    rep = rules.fraud_report(spark, root).collect()
    assert len(rep) == 11
    fio = {r.passport: r.fio for r in rep}
    assert fio["0002 000002"] is None  # a NULL patronymic makes the full name NULL
    assert fio["0005 000005"] == "Волков Пётр Юрьевич"


def test_rule_options_remove_exactly_their_cases(spark, root):
    day_valid = _pairs(rules.fraud_expiry_day_valid(spark, root))
    assert day_valid == _expected(drop={("t02", "R1"), ("t07", "R3"), ("t11", "R3"), ("t30", "R3"),
                                        ("t32", "R3"), ("t17", "R4"), ("t26", "R4")})
    as_of = _pairs(rules.fraud_passport_as_of(spark, root))
    assert [i for i, _ in as_of] == ["t02", "t05"]
    dec = _pairs(rules.fraud_decreasing_amounts(spark, root))
    assert [i for i, _ in dec] == ["t26"]


def test_hot_card_split_gives_the_same_hits(spark, root):
    from cardwatch.operators.profile import card_profile
    from cardwatch.operators.terminals import latest_terminal_cities
    from cardwatch.sources.tables import Inputs

    i = Inputs(spark, root)
    prof = card_profile(i.holders, i.accounts, i.cards)
    city = rules.city_hits(i.transactions, prof, latest_terminal_cities(i.terminals), hot_key_rows=2)
    guess = rules.amount_guessing_hits(i.transactions, prof, hot_key_rows=2)
    assert sorted(_pairs(city) + _pairs(guess)) == [p for p in _expected() if p[1] in (RULE["R3"], RULE["R4"])]
