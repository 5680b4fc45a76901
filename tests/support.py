"""Helpers shared by the tests: data folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

from cardwatch.resources import reference_sql


def data_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with every Parquet table under ``root`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, cols=None, names=None) -> Counter:
    """Multiset of rows, optionally reordered to ``names`` from ``cols``."""
    if names is not None and cols is not None:
        idx = [cols.index(n) for n in names]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, bag(rows)


def assert_matches_sql(df, root: str, package: str, name: str) -> int:
    """The DataFrame equals the reference SQL's result as a multiset; returns the row count."""
    names, got = spark_bag(df)
    cols, rows = duck(root, reference_sql(package, name))
    want = bag(rows, cols, names)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
    return sum(got.values())
