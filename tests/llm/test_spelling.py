"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cardwatch.llm import spelling


def _near(a: str, b: str) -> bool:
    """One insertion, deletion or replacement, tried at every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(texts):
    low = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if v != w and _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _texts():
    rnd = random.Random(5)
    stems = ["".join(rnd.choices("abé", k=n)) for n in (7, 7, 8, 8, 9, 10, 12, 13, 300, 301)]
    texts = [None, "", " 12 ", "Überaus überaus", "seven77 letters7 exactly×÷exactly×÷"]
    texts += ["lanterns " * 2000, "lanternx " * 200, "lanteryx " * 20, "lantzryx " * 2]
    for stem in stems:
        texts.append(f"{stem} " * 900)
        for k, n in ((40, 2), (12, 30), (3, 80)):
            for _ in range(k):
                at, c = rnd.randrange(len(stem)), rnd.choice("abé")
                word = rnd.choice([stem[:at] + stem[at + 1:], stem[:at] + c + stem[at:], stem[:at] + c + stem[at + 1:]])
                texts.append(f"{word.upper() if word.isascii() else word}, " * n)
    return texts


@pytest.mark.parametrize("block", [16_000, 60])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    # Small blocks cut the groups into many tiles.
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block)
    texts = _texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = _plain(texts)
    assert len(out) == len(want) > 200 and set(out) == want
    assert any(r[1] and r[1] != r[2] for r in out)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).isEmpty() and spelling.spelling_variants(docs.limit(0)).isEmpty()
