"""Shared lines against a plain loop over made-up documents."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cardwatch.llm import line_runs

BLANK = " \t\n\x0b\x0c\r"


def _plain(rows):
    """Result by doc_id, from a dictionary of all lines."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [s for s in lines if not (len(key(s)) >= 40 and len(holders[key(s)]) >= 5 and i != max(holders[key(s)]))]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_shared_lines_equal_a_plain_loop(spark, tmp_path):
    rnd = random.Random(3)
    shared = ["É " + " ".join("".join(rnd.choices("abcdeÉ", k=7)) for _ in range(n)) for n in (4, 5, 5, 6, 7, 9, 30)]
    rows = []
    for i in range(120):
        lines = [rnd.choice([s, s.upper() if i % 3 else s, f" \t{s}\r", s[:39], ""]) for s in rnd.choices(shared, k=rnd.randint(0, 9))]
        rows.append((i * 3 - 40, "\n".join([*lines, f"own line of document {i} " * 3])))
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "\n".join([shared[0]] * 4000))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    out = line_runs.documents_without_shared_lines(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in out} == _plain(rows)
    assert sum(r.n_dropped for r in out) > 100


def test_runs_are_merged_and_keep_the_first_holder(spark, tmp_path):
    runs = line_runs.LineRuns(spark, str(tmp_path))
    for batch in range(7):
        rows = [(b"common", batch * 10), (b"common", batch * 10 + 1), (f"own{batch}".encode(), batch * 10)]
        runs.add(spark.createDataFrame(rows, "key binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert [(bytes(r.key), r.keeper) for r in runs.frequent(14).collect()] == [(b"common", 1)]
    assert runs.frequent(15).isEmpty() and runs.frequent(1).count() == 8
    runs.close()


def test_odd_rows_keep_their_columns(spark):
    line = "a line that is long enough to be removed if it is shared"
    rows = [(i, line, "x", 5) for i in (1, 2, 3, 4, 5, 5)] + [(None, line, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int")
    out = line_runs.without_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, line), (1, ""), (2, ""), (3, ""), (4, ""), (5, line), (5, line)]
    assert line_runs.without_shared_lines(docs.limit(0)).isEmpty()
