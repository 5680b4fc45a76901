"""Command line for scheduled runs (e.g. ``spark-submit -m cardwatch daily ...`` from any scheduler).

    python -m cardwatch daily   --tables ROOT --warehouse WH [--days 2023-06-01,2023-06-02] [--run-ts ISO]
    python -m cardwatch backlog --tables ROOT --warehouse WH [--run-ts ISO]
    python -m cardwatch landing --folder DIR --extracts DIR --warehouse WH [--run-ts ISO]
    python -m cardwatch report  --warehouse WH --out PATH

``daily`` runs the given days (default: every day present in the
transactions), ``backlog`` runs the complete days of the landing folder that
the ledger does not list yet, ``landing`` does the same from the daily files
themselves and the headerless bank extracts, ``report`` writes the lasting report as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from cardwatch.plans import daily, landing
from cardwatch.session import build_session
from cardwatch.sources.tables import Inputs
from cardwatch.sources.warehouse import Warehouse


def _args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cardwatch")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backlog"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True, help="folder with one Parquet dataset per input table")
        s.add_argument("--warehouse", required=True, help="warehouse folder (shared storage)")
        s.add_argument("--run-ts", default=None, help="report time (ISO); default now")
        if name == "daily":
            s.add_argument("--days", default=None, help="comma-separated YYYY-MM-DD days")
    f = sub.add_parser("landing")
    f.add_argument("--folder", required=True, help="folder where the daily files land")
    f.add_argument("--extracts", required=True, help="folder with the extracts card_holders, accounts and cards")
    f.add_argument("--warehouse", required=True)
    f.add_argument("--run-ts", default=None)
    r = sub.add_parser("report")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--out", required=True)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    a = _args(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    wh = Warehouse(spark, a.warehouse)
    if a.command == "report":
        wh.report().write.mode("errorifexists").partitionBy("batch_date").parquet(a.out)
        return 0
    run_ts = dt.datetime.fromisoformat(a.run_ts) if a.run_ts else dt.datetime.now().replace(microsecond=0)
    if a.command == "daily":
        inputs = Inputs(spark, a.tables)
        days = ([dt.date.fromisoformat(d) for d in a.days.split(",")] if a.days
                else daily.transaction_days(inputs))
        res = daily.run_batches(spark, inputs, wh, days, run_ts)
        print(f"finished {len(res.finished)} day(s); skipped (files missing): "
              f"{', '.join(map(str, res.skipped)) or 'none'}")
        return 0
    if a.command == "landing":
        res = landing.run_landed_days(spark, a.folder, a.extracts, wh, run_ts)
        print(f"finished {len(res.finished)} day(s); skipped (files missing): "
              f"{', '.join(map(str, res.skipped)) or 'none'}")
        return 0
    out = daily.backlog_catch_up(spark, a.tables, run_ts, warehouse_root=a.warehouse)
    for r in out.orderBy("position").collect():
        print(f"{r['batch_date']} position {r['position']}: {r['report_rows']} report rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
