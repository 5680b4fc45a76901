"""Token ids in grammar-compressed shards with random access.

Documents are encoded in ascending order of their id and cut into shards. In
each shard, frequent pairs of neighbouring ids are replaced by new symbols until
no pair is frequent (Re-Pair). A shard stores its symbols, the pair behind each new
symbol and the number of ids that it expands to; with these lengths any stretch
of ids is found and expanded without the rest.

A shard is one row of a Parquet file, so it lies wherever Spark can write.
Null and empty texts hold only the end id. Rows with equal ids are ordered by
the hash of their text, and null ids come first. An empty table gives no shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardwatch.llm.bpe import TextEncoder, _batches
from cardwatch.llm.hashing import gather
from cardwatch.session import run_dir, ship_package

END = 2
#: Pairs replaced in one pass over a shard; the next pass counts anew.
PAIRS_A_PASS = 3500
LEAST_COUNT = 24
_CELL_BITS = 16

SHARD = ("part int, number int, doc_ids array<long>, n_tokens array<long>, n_ids long, first_symbol int, width int, "
         "rules binary, lengths binary, symbols binary")


def frequent_pairs(seq: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the most frequent pairs, and which pair each is.

    Pairs are counted by a hashed cell. Each cell counts one pair; the few
    others that fall into it are counted by sorting.
    """
    pair = (seq[:-1].astype(np.uint64) << np.uint64(32)) | seq[1:]
    cell = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
    at = np.flatnonzero((np.bincount(cell, minlength=1 << _CELL_BITS) >= LEAST_COUNT)[cell])
    pair, which = pair[at], cell[at]
    owner = np.zeros(1 << _CELL_BITS, dtype=np.uint64)
    owner[which] = pair
    other = np.flatnonzero(owner[which] != pair)
    which[other] = (1 << _CELL_BITS) + np.unique(pair[other], return_inverse=True)[1]
    count = np.bincount(which)
    often = np.flatnonzero(count >= LEAST_COUNT)
    best = often[np.argsort(-count[often], kind="stable")[:limit]]
    place = np.full(len(count), -1)
    place[best] = np.arange(len(best))
    which = place[which]
    return at[which >= 0], which[which >= 0]


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols, and the pair of symbols behind each new one."""
    seq, rules = ids.astype(np.uint32), []
    free = first_symbol
    while len(seq) > 1:
        at, which = frequent_pairs(seq, PAIRS_A_PASS)
        if not len(at):
            break
        # Of pairs that overlap in a row, every other one is replaced.
        begin = np.ones(len(at), dtype=bool)
        begin[1:] = at[1:] != at[:-1] + 1
        run = np.maximum.accumulate(np.where(begin, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, which = at[taken], which[taken]
        used, which = np.unique(which, return_inverse=True)
        pairs = np.zeros((len(used), 2), dtype=np.uint32)
        pairs[which, 0], pairs[which, 1] = seq[at], seq[at + 1]
        keep = np.ones(len(seq), dtype=bool)
        keep[at + 1] = False
        seq[at] = free + which
        seq = seq[keep]
        rules.append(pairs)
        free += len(used)
    return seq, np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.uint32)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Number of ids behind every symbol."""
    out = np.ones(first_symbol + len(rules), dtype=np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        out[first_symbol + i] = out[a] + out[b]
    return out


def stored_symbols(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules of a shard, which are stored in ``width`` bytes each."""
    kind = f"<u{shard['width']}"
    return np.frombuffer(shard["symbols"], kind), np.frombuffer(shard["rules"], kind).reshape(-1, 2)


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (new := symbols >= first_symbol).any():
        start = np.cumsum(new) - new + np.arange(len(symbols))
        out = np.empty(len(symbols) + int(new.sum()), dtype=symbols.dtype)
        out[start[~new]] = symbols[~new]
        pairs = rules[symbols[new] - first_symbol]
        out[start[new]], out[start[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand_all(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """As ``expand``, for many symbols: each rule is expanded once and then copied."""
    lengths = expansion_lengths(rules, first_symbol)
    flat = np.concatenate([np.arange(first_symbol), expand(np.arange(first_symbol, len(lengths)), rules, first_symbol)]).astype("<u4")
    return gather(flat, (np.cumsum(lengths) - lengths)[symbols], lengths[symbols])


def read_slice(shard: dict, start: int, end: int) -> np.ndarray:
    """Ids start to end of a shard; only the symbols that cover them are expanded."""
    symbols, rules = stored_symbols(shard)
    first = shard["first_symbol"]
    lengths = np.concatenate([np.ones(first, dtype=np.int64), np.frombuffer(shard["lengths"], "<u4")])
    ends = np.cumsum(lengths[symbols])
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first)[start - skipped:end - skipped]


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``doc_id, text`` rows and write their shards to ``path``."""
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, number = TextEncoder(tokenizer), 0
        first_symbol = max(encode_texts.encode_word.pieces) + 1
        part = TaskContext.get().partitionId()
        for batch in batches:
            for first, group in _batches(batch.column("text")):
                flat, bounds = encode_texts(group)
                ids = np.insert(flat, bounds[1:], END)
                symbols, rules = compress(ids, first_symbol)
                lengths = expansion_lengths(rules, first_symbol)[first_symbol:]
                width = 2 if first_symbol + len(rules) <= 1 << 16 else 4
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(first, len(group)).to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())), "n_ids": pa.array([len(ids)], pa.int64()),
                    "first_symbol": pa.array([first_symbol], pa.int32()), "width": pa.array([width], pa.int32()),
                    "rules": pa.array([rules.astype(f"<u{width}").tobytes()], pa.binary()),
                    "lengths": pa.array([lengths.astype("<u4").tobytes()], pa.binary()), "symbols": pa.array([symbols.astype(f"<u{width}").tobytes()], pa.binary())})
                number += 1

    # Spark takes a sample of the keys to its driver, so the keys must be short.
    order = ["doc_id", F.xxhash64("text")]
    (docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, SHARD)
     .write.option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards, each with ``start``: the number of ids in all shards before it."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(F.col("part").alias("of"), before.alias("part_start"))
    inner = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = (shards.select("part", "number", F.coalesce(F.sum("n_ids").over(inner), F.lit(0)).alias("inner"))
              .join(starts, F.col("part") == F.col("of")).select("part", "number", (F.col("inner") + F.col("part_start")).alias("start")))
    return shards.join(places, ["part", "number"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = expand_all(*stored_symbols(shard), shard["first_symbol"])
            ends = np.cumsum(shard["n_tokens"])
            data = memoryview(ids.tobytes())
            n = np.array(shard["n_tokens"], dtype=np.int64)
            yield pa.record_batch({"doc_id": pa.array(shard["doc_ids"], pa.int64()), "start": shard["start"] + ends - n, "n_tokens": n,
                                   "ids_crc32": pa.array([zlib.crc32(data[4 * (e - k):4 * e]) for e, k in zip(ends.tolist(), n.tolist())], pa.int64())})


def document_checksums(shards: DataFrame) -> DataFrame:
    """Place, length and checksum of each document's ids, from the stored shards."""
    return shards.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as shards and read them back."""
    path = run_dir(spark, "token-shards")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    write_shards(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return document_checksums(read_shards(spark, path))
