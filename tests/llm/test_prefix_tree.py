"""The prefix tree against a dictionary of all beginnings of made-up conversations."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from cardwatch.llm import prefix_tree as pt

TURNS = "conv_id long, turn int, role string, text string, depth string"


def _plain(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """Leaves and saved words of the subtree."""
        own = (len(members[node]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(c) for c in children[node]]
        return (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n),
             sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_nodes_equal_a_dictionary_of_beginnings(spark, monkeypatch, ranges):
    monkeypatch.setattr(pt, "PIECE", 7)
    rnd = random.Random(ranges)
    texts = ["hello there", "", "one\ttwo  three é", "x", "user", None]
    rows, plain = [], {}
    for conv_id in range(-5, 400):
        n = rnd.choice([0, 1, 2, 3, 5, 9])
        turns = [(rnd.choice(["user", "assistant", None]), rnd.choice(texts[:2 + i])) for i in range(min(n, 4))] * (1 if n < 9 else 6)
        if conv_id % 3 == 0:
            turns = [("user", "hello there"), ("assistant", "a copied answer")] * 2
        plain[conv_id] = [(r or "", t or "") for r, t in turns]
        rows += [(conv_id, i if i else None, r, t, "extra") for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in plain] + [(0,)], "conv_id long")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = [tuple(r) for r in pt.prefix_tree(spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], TURNS), ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = _plain(plain)
    assert len(out) == len(want) and set(out) == want


def test_few_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert pt.prefix_tree(none).isEmpty()
    one = spark.createDataFrame([(7,)], "conv_id long")
    assert [tuple(r) for r in pt.prefix_tree(none, one).collect()] == [(7, 0, None, 1, 0, 1, 0, sha256(b"7").hexdigest())]
