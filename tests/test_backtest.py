"""Rule limits on made-up transactions: gaps at and around each limit."""

from __future__ import annotations

import datetime as dt

from cardwatch import labels as L
from cardwatch.plans.backtest import limit_backtest

TX = "trans_id string, trans_date timestamp_ntz, card_num string, terminal string, oper_result string, file_date date"


def test_limits_count_gaps_strictly_under_them(spark):
    day = dt.datetime(2021, 3, 1, 10)
    rows = []

    def use(trans_id, card, minute, terminal, result="SUCCESS", second=0):
        rows.append((trans_id, day + dt.timedelta(minutes=minute, seconds=second), card, terminal, result, day.date()))

    # Card a changes city after exactly 5 minutes, then after 59 seconds less than 20.
    use("a1", "a", 0, "M")
    use("a2", "a", 5, "P")
    use("a3", "a", 24, "M", second=1)
    # Card b guesses for 9 minutes in one city; card c is unknown to the bank.
    for k in range(3):
        use(f"b{k}", "b", 3 * k, "M", "REJECT")
    use("b3", "b", 9, "M")
    use("c1", "c", 0, "M")
    use("c2", "c", 1, "P")
    tx = spark.createDataFrame(rows, TX)
    profile = spark.createDataFrame([("a",), ("b",), ("b",)], "card_num string")
    cities = spark.createDataFrame([("M", "Moscow"), ("P", "Perm")], "terminal_id string, terminal_city string")
    labels = spark.createDataFrame([("a3", 1, day.date()), ("b3", 0, day.date()), ("c2", 1, day.date()), ("zz", 1, day.date())],
                                   "trans_id string, is_fraud int, reported_on date")
    out = {(r.event_type, r.limit_minutes): tuple(r)[2:] for r in limit_backtest(tx, profile, cities, labels, (5, 10, 20)).collect()}
    city, guess = L.LABELS[L.CITY_CHANGE], L.LABELS[L.AMOUNT_GUESSING]
    assert out == {(city, 5): (0, 0, 0, None, 0.0), (city, 10): (1, 0, 0, None, 0.0), (city, 20): (2, 1, 1, 1.0, 0.5),
                   (guess, 5): (0, 0, 0, None, 0.0), (guess, 10): (1, 1, 0, 0.0, 0.0), (guess, 20): (1, 1, 0, 0.0, 0.0)}
