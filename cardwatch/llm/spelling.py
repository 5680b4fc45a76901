"""Group spelling variants: words one edit apart, led by a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Then their common prefix and common suffix together reach the length
of the longer word minus one, and one of the two covers half of it. So words
meet by their first half and by their last half, and nowhere else. Where they
meet, blocks of words are laid out as padded matrices of code points, and each
pair of blocks is compared column by column: from the left for the common
prefix, from the right for the common suffix. Groups of any size are cut into
blocks, and each pair of blocks is a task's work of bounded size.

A word's form is its near word of largest count (ties: the smallest word), if
that is FORM_RATIO times as frequent as the word itself. Its root is the last
word reached by following forms.

Words are runs of Latin letters of at least MIN_CHARS characters with A-Z in
lower case; those found less than MIN_COUNT times are left out. Null and empty
texts have no words, repeated rows count each time, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardwatch.llm.blocks import block_pairs
from cardwatch.session import shared_dir, ship_package

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 7
MIN_COUNT = 2
FORM_RATIO = 10
#: Characters in a block of words, and words of small groups that are compared together.
BLOCK_CHARS = 16_000
TILE_WORDS = 400


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` of the words that count."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{MIN_CHARS},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= MIN_COUNT))


def meeting_places(words: DataFrame) -> DataFrame:
    """Each word at the halves where it can meet a near word, whose longer one has ``longer`` characters."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1))
    half = F.floor(F.col("longer") / 2).cast("int")
    side = F.explode(F.array(F.lit("first"), F.lit("last")))
    part = (F.when(F.col("side") == "first", F.substring("word", F.lit(1), half))
            .otherwise(F.substring("word", F.length("word") - F.col("longer") + half + 1, F.col("longer") - half)))
    return (words.withColumn("longer", longer).withColumn("side", side)
            .withColumn("place", F.concat_ws(" ", F.lpad(F.col("longer").cast("string"), 9, "0"), "side", part)))


def _columns(words: list[str], longer: int, right: bool) -> np.ndarray:
    """Code points by position, padded with zeros; counted from the last character if ``right``."""
    words = [w[::-1] for w in words] if right else words
    return np.ascontiguousarray(np.array(words, dtype=f"<U{longer}").view(np.uint32).reshape(len(words), longer).T)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each word of ``a`` with each of ``b``."""
    alike = np.ones((a.shape[1], b.shape[1]), dtype=bool)
    length = np.zeros(alike.shape, dtype=np.uint8 if len(a) < 256 else np.int32)
    for x, y in zip(a, b):
        alike &= x[:, None] == y[None, :]
        if not alike.any():
            break
        length += alike
    return length


def single_edits(a: list[str], b: list[str], longer: int, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of near words, the longer of which has ``longer`` characters.

    Pairs with a common first half are given for the side ``first`` only.
    """
    prefix = _common(_columns(a, longer, False), _columns(b, longer, False))
    half = longer // 2
    likely = prefix >= half if side == "first" else prefix < half
    suffix = _common(_columns(a, longer, True), _columns(b, longer, True))
    full = [np.array([len(w) == longer for w in words]) for words in (a, b)]
    near = likely & (prefix.astype(np.int32) + suffix >= longer - 1) & (full[0][:, None] | full[1][None, :])
    return np.nonzero(near)


def _tiles(rows: Iterator[tuple]) -> Iterator[tuple[int, str, list, list | None]]:
    """(longer, side, words, other words or None): two blocks of one place, or blocks of several places together.

    Blocks of one place are never put together, as they also meet as a pair.
    """
    waiting: list[tuple] = []
    kind = last = None
    for (longer, side, place, i, j), group in groupby(rows, key=itemgetter(0, 1, 2, 3, 4)):
        if i != j:
            blocks: tuple[list, list] = ([], [])
            for row in group:
                blocks[row[5] == j].append(row[6:])
            if all(blocks):
                yield longer, side, *blocks
            continue
        if waiting and (kind != (longer, side) or last == place or len(waiting) >= TILE_WORDS):
            yield *kind, waiting, None
            waiting = []
        kind, last = (longer, side), place
        waiting.extend(row[6:] for row in group)
    if waiting:
        yield *kind, waiting, None


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for longer, side, a, b in _tiles(rows):
        others = a if b is None else b
        i, j = single_edits([w for w, _ in a], [w for w, _ in others], longer, side)
        pairs = [(a[x], others[y]) for x, y in zip(i.tolist(), j.tolist()) if a[x] != others[y]]
        if b is not None:
            pairs += [(y, x) for x, y in pairs]
        yield pa.record_batch([pa.array([x[0] for x, _ in pairs], pa.string()), pa.array([y[0] for _, y in pairs], pa.string()),
                               pa.array([y[1] for _, y in pairs], pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every near word of every word, with its count."""
    ship_package(words.sparkSession)
    pairs = block_pairs(meeting_places(words).withColumn("chars", F.length("word")), "place", "word", "chars", BLOCK_CHARS)
    return (pairs.select("longer", "side", "place", "i", "j", "block", "word", "n")
            .mapInArrow(_near, "word string, near string, near_n long"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of the words that have a form.

    Counts grow FORM_RATIO-fold with each form, so paths are short, and each
    round doubles the part of them that is done.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word."""
    shared_dir(docs.sparkSession)
    words = word_counts(docs, text).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= FORM_RATIO * F.col("n")
    led = (words.join(near, "word", "left")
           .select("word", F.when(leads, F.col("best.word")).alias("form"), "n",
                   F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.n")).alias("form_n")).checkpoint())
    return (led.join(roots(led.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
