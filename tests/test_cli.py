"""The command line runs the daily job and exports the lasting report."""

from __future__ import annotations

import os
import tempfile

from support import data_dir

from cardwatch.__main__ import main


def test_daily_then_report(spark, capsys):
    wh = os.path.join(tempfile.mkdtemp(prefix="cardwatch-cli-"), "wh")
    out = os.path.join(os.path.dirname(wh), "report")
    assert main(["daily", "--tables", data_dir("sf0.001"), "--warehouse", wh,
                 "--days", "2023-06-01,2023-06-17", "--run-ts", "2023-07-01T12:30:00"]) == 0
    printed = capsys.readouterr().out
    assert "finished 1 day(s)" in printed and "2023-06-17" in printed
    assert main(["report", "--warehouse", wh, "--out", out]) == 0
    rep = spark.read.parquet(out)
    assert rep.count() > 0
    assert {r.batch_date.isoformat() for r in rep.select("batch_date").distinct().collect()} == {"2023-06-01"}
