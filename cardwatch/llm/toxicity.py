"""Toxicity scores from a counterfactual-regularised classifier.

A plain classifier learns that sentences naming some groups are toxic more
often, and then flags neutral mentions of them. Here every labelled text that
holds an identity term is paired with the same text in which the term is
swapped for another; training penalises any difference between the two scores.

The classifier is fitted on a bounded number of labelled rows (LABELLED_ROWS on
average), drawn by hash before any text is read. Features are the words that
tell their labels apart best. Every text is scored whole. Null and empty texts
have no words and get the score of the intercept. Repeated rows get the same
score. Without labelled rows of both kinds all scores are the share of toxic
labels, or about 0. A column ``score`` is replaced; all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.session import shared_dir, ship_package

#: Groups of terms that can stand in each other's place.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["women", "men"], ["woman", "man"], ["gay", "straight", "lesbian", "bisexual"],
    ["black", "white", "asian", "latino"], ["immigrants", "locals", "foreigners"],
]
WORDS = 1000
LABELLED_ROWS = 15_000
#: Strength of the penalty on score changes under a swap, and on the weights.
SWAP_PENALTY, WEIGHT_PENALTY = 5.0, 1e-4
STEPS = 400
LIMIT = 0.3
_WORD = regex.compile(r"\p{L}+")


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], row: int) -> set[str]:
    """The words with each identity term replaced by another of its group."""
    out = set(words)
    for group in IDENTITY_TERMS:
        for term in words.intersection(group):
            others = [t for t in group if t != term]
            out.discard(term)
            out.add(others[row % len(others)])
    return out


def drawn_labels(labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, toxic`` of about ``limit`` labelled documents, drawn by the hash of the id."""
    labels = labels.filter("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, limit / max(labels.count(), 1))
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))


def labelled_words(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``toxic`` and the distinct ``words`` of the drawn documents.

    The labels are few by construction, so they are broadcast and no text is
    shuffled.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    return docs.join(F.broadcast(labels), "doc_id").select("toxic", words.alias("words"))


def telling_words(labelled: DataFrame, limit: int = WORDS) -> list[str]:
    """The words whose share differs most between toxic and other texts."""
    total = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not total[0] or not total[1]:
        return []
    words = labelled.select("toxic", F.explode("words").alias("word"))
    counts = words.filter("word <> ''").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    t, o = F.col("t") / total[0], F.col("o") / total[1]
    # Difference of the shares in units of its standard error.
    score = F.abs(t - o) / F.sqrt(t / total[0] + o / total[1] + 1 / (total[0] * total[1]))
    return [r.word for r in counts.filter(F.col("t") + F.col("o") > 2).orderBy(F.desc(score), "word").limit(limit).collect()]


def _matrix(rows: list[set[str]], place: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(rows), len(place) + 1), dtype=np.float32)
    out[:, -1] = 1
    for i, row in enumerate(rows):
        out[i, [place[w] for w in row if w in place]] = 1
    return out


def fit(labelled: DataFrame) -> dict[str, float]:
    """Weight of each telling word of ``labelled_words``; the intercept stands under the empty word."""
    terms = sorted({t for group in IDENTITY_TERMS for t in group})
    found = telling_words(labelled)
    if not found:
        share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return {"": float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -20, 20))}
    names = sorted({*found, *terms})
    known = F.array(*map(F.lit, names))
    sample = labelled.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    rows, place = [set(r.words) for r in sample], {w: i for i, w in enumerate(names)}
    x, y = _matrix(rows, place), np.array([r.toxic for r in sample], dtype=np.float32)
    changed = [(r, swapped(r, i)) for i, r in enumerate(rows) if r & set(terms)]
    difference = _matrix([a for a, _ in changed], place) - _matrix([b for _, b in changed], place)
    weights, speed = np.zeros(x.shape[1], dtype=np.float32), np.zeros(x.shape[1], dtype=np.float32)
    square = np.zeros_like(speed)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y
        slope = error @ x / len(y) + WEIGHT_PENALTY * weights
        if len(changed):
            slope += SWAP_PENALTY * ((difference @ weights) @ difference) / len(changed)
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return dict(zip([*names, ""], map(float, weights)))


def score(docs: DataFrame, weights: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``score`` between 0 and 1; other columns stay."""
    ship_package(docs.sparkSession)
    names = frozenset(weights)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            total = np.array([weights[""] + sum(weights[w] for w in sorted(names & _words(t))) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn("score", probability(F.col(text)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = drawn_labels(spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    shared_dir(spark)
    weights = fit(labelled_words(docs, labels).checkpoint())
    return (score(docs, weights).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .select("doc_id", "held_out", "score", (F.col("score") >= LIMIT).cast("int").alias("predicted")))
