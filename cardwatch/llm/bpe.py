"""Byte-level BPE through a table of distinct words.

BPE never merges across the words that the split pattern cuts, so a word has
the same ids wherever it stands. ``word_table`` splits all texts, counts the
distinct words and encodes each of the most frequent ones once; ``encode``
joins the ids back by position. The table has at most ``table_words`` rows, so
it can be broadcast at any corpus size; each task encodes the rare words beyond
it itself. ``decode`` joins ids with the vocabulary's pieces.

Null texts count as empty and give no ids. Rows with equal ids or equal texts
are encoded row by row; further columns are kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cardwatch.llm.hashing import binary_array, digest_long_ranges, gather, mix, prefix_sums, range_hashes
from cardwatch.session import ship_package

TABLE_WORDS = 500_000
CACHE_WORDS = 400_000
CHARS = 1_000_000
SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            out[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    return out


def split_words(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start of every word of the byte-level BPE split pattern.

    ``points`` are the code points of all segments, ``bounds`` their starts. A
    word is a run of letters, numbers or other characters with one blank
    before it, a contraction such as 's, or white space.
    """
    kind, n = _classes()[points], len(points)
    first = np.zeros(n + 4, dtype=bool)
    first[bounds] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(start & (kind != SPACE) & ~first[:n])
    runs = runs[kind[runs - 1] == SPACE]
    start[runs - 1] = True
    start[runs[points[runs - 1] == 32]] = False
    quotes = np.flatnonzero(start & (points == 39))
    if len(quotes):
        ahead = np.concatenate([points, np.zeros(4, dtype=points.dtype)])
        a, b = ahead[quotes + 1], ahead[quotes + 2]
        near, far = ~first[quotes + 1], ~first[quotes + 2]
        short = near & np.isin(a, [ord(c) for c in "stmd"])
        pairs = np.logical_or.reduce([(a == ord(x)) & (b == ord(y)) for x, y in ("re", "ve", "ll")])
        for which, length in ((short, 2), (near & far & pairs, 3)):
            at = quotes[which]
            start[at + 1] = False
            start[(at + length)[at + length < n]] = True
    return np.flatnonzero(start)


class WordEncoder:
    """Ids of single words under a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        # The file writes each byte as a printable character.
        to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in self.special}
        merged = [ranks[bytes(map(to_byte.__getitem__, "".join(m.split(" ") if isinstance(m, str) else m)))]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        self.pieces = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self._bpe = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, word: str) -> list[int]:
        return self._bpe._encode_single_piece(word)


@lru_cache(2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Words:
    """The words of a batch of texts: where they start and their hashes."""

    def __init__(self, texts: list[str], special: dict[str, int]) -> None:
        cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        parts, self.of_text, marks = [], [], []
        for text in texts:
            pieces = cut.split(text) if cut and any(s in text for s in special) else [text]
            self.of_text.append(len(parts))
            for piece in filter(None, pieces):
                if piece in special:
                    marks.append(len(parts))
                parts.append(piece)
        self.of_text.append(len(parts))
        self.text = "".join(parts)
        points = np.frombuffer(self.text.encode("utf-32-le"), dtype="<u4")
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
        starts = split_words(points, bounds[:-1]) if len(points) else np.zeros(0, dtype=np.int64)
        for m in marks:
            starts = starts[(starts <= bounds[m]) | (starts >= bounds[m + 1])]
        self.starts, self.ends = starts, np.append(starts[1:], len(points)).astype(np.int64)
        values = mix(points.astype(np.uint64) + np.uint64(1))
        self.hashes = range_hashes(prefix_sums(values), self.starts, self.ends)
        digest_long_ranges(self.hashes, self.starts, self.ends, lambda a, b: self.text[a:b].encode())
        #: Number of the first word of each text, and of all words.
        self.first = np.searchsorted(starts, bounds[self.of_text])

    def word(self, i: int) -> str:
        return self.text[self.starts[i]:self.ends[i]]


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about CHARS characters, with the first one's row."""
    group, size, first = [], 0, 0
    for row, text in enumerate(texts.to_pylist()):
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARS:
            yield first, group
            group, size, first = [], 0, row + 1
    if group:
        yield first, group


def word_table(texts: DataFrame, tokenizer: str, text: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """The most frequent distinct words: hash, word, count and ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = encoder(tokenizer).special
        for batch in batches:
            for _, group in _batches(batch.column(0)):
                words = Words(group, special)
                hashes, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"hash": hashes.view(np.int64), "word": pa.array([words.word(i) for i in at]),
                                       "n": n.astype(np.int64)})

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = encoder(tokenizer)
        for batch in batches:
            found = [np.array([encode_word.special[w]] if w in encode_word.special else encode_word(w), dtype="<u4").tobytes()
                     for w in batch.column("word").to_pylist()]
            yield pa.record_batch({"hash": batch.column("hash"), "ids": pa.array(found, type=pa.binary())})

    counted = (texts.select(text).mapInArrow(count, "hash long, word string, n long")
               .groupBy("hash", "word").agg(F.sum("n").alias("n")))
    return (counted.filter("n > 1").orderBy(F.desc("n"), "hash").limit(table_words)
            .repartition(16).mapInArrow(ids, "hash long, ids binary"))


def collect_table(spark: SparkSession, table: DataFrame) -> Broadcast:
    """Broadcast of a word table as sorted hashes, id offsets and ids."""
    rows = table.toArrow()
    hashes = rows.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    ids = [rows.column("ids").to_pylist()[i] for i in order] if len(order) < 1000 else rows.column("ids").take(pa.array(order)).to_pylist()
    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    return spark.sparkContext.broadcast((hashes[order], lengths, np.frombuffer(b"".join(ids), dtype="<u4")))


class TextEncoder:
    """Ids of whole texts from a word table; learns the words that it lacks."""

    def __init__(self, tokenizer: str, table: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
        self.encode_word = encoder(tokenizer)
        none = np.zeros(0, dtype=np.int64)
        hashes, lengths, self.fixed = table or (none.view(np.uint64), none, none.astype("<u4"))
        self.known = (hashes, np.cumsum(lengths) - lengths, lengths)
        self._forget()

    def _forget(self) -> None:
        none = np.zeros(0, dtype=np.int64)
        self.learnt, self.flat = (none.view(np.uint64), none, none), self.fixed

    @staticmethod
    def _look_up(table: tuple[np.ndarray, ...], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes the table holds, and their rows."""
        if not len(table[0]):
            return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
        row = np.minimum(np.searchsorted(table[0], hashes), len(table[0]) - 1)
        return table[0][row] == hashes, row

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        if len(self.learnt[0]) > CACHE_WORDS:
            self._forget()
        special, ids = self.encode_word.special, []
        for i in at.tolist():
            word = words.word(i)
            ids.append([special[word]] if word in special else self.encode_word(word))
        lengths = np.array([len(x) for x in ids], dtype=np.int64)
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), dtype="<u4")])
        merged = [np.concatenate(pair) for pair in zip(self.learnt, (hashes, starts, lengths))]
        order = np.argsort(merged[0], kind="stable")
        self.learnt = tuple(column[order] for column in merged)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids before each text."""
        words = Words(texts, self.encode_word.special)
        hashes, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        fixed, row = self._look_up(self.known, hashes)
        new = np.flatnonzero(~fixed & ~self._look_up(self.learnt, hashes)[0])
        if len(new):
            before = self.learnt[0]
            self._learn(words, hashes[new], at[new])
            if len(self.learnt[0]) < len(before):
                new = np.flatnonzero(~fixed & ~self._look_up(self.learnt, hashes)[0])
                self._learn(words, hashes[new], at[new])
        starts, lengths = np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
        learnt, other = self._look_up(self.learnt, hashes)
        for held, rows, table in ((learnt & ~fixed, other, self.learnt), (fixed, row, self.known)):
            starts[held], lengths[held] = table[1][rows[held]], table[2][rows[held]]
        per_word = lengths[which]
        before = np.concatenate([[0], np.cumsum(per_word)])
        return gather(self.flat, starts[which], per_word), before[words.first].astype(np.int64)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
           table_words: int = TABLE_WORDS) -> DataFrame:
    """The rows of ``docs`` with their ids as little-endian unsigned 32-bit integers."""
    ship_package(docs.sparkSession)
    table = collect_table(docs.sparkSession, word_table(docs, tokenizer, text, table_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = TextEncoder(tokenizer, table.value)
        for batch in batches:
            for first, group in _batches(batch.column(text)):
                flat, bounds = encode_texts(group)
                rows = batch.slice(first, len(group))
                yield pa.RecordBatch.from_arrays([*rows.columns, binary_array(flat.view(np.uint8), bounds * 4)],
                                                 names=[*rows.schema.names, ids])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids, BinaryType())]))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The rows of ``encoded`` with the text that their ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer).pieces
        lengths = np.zeros(max(pieces) + 1, dtype=np.int64)
        for i, piece in pieces.items():
            lengths[i] = len(piece)
        flat = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(lengths))), dtype=np.uint8)
        offsets = np.cumsum(lengths) - lengths
        for batch in batches:
            column = batch.column(ids).fill_null(b"")
            for first in range(0, len(batch), 200):
                part = column.slice(first, 200).to_pylist()
                found = np.frombuffer(b"".join(part), dtype="<u4")
                data = gather(flat, offsets[found], lengths[found]).tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[found])])[np.cumsum([len(p) // 4 for p in part])]
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]
                rows = batch.slice(first, 200)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, type=pa.string())],
                                                 names=[*rows.schema.names, text])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(text, StringType())]))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of each document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, tokenizer).select("doc_id", "ids")
    return decode(encoded, tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
