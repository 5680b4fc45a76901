"""Remove long byte strings that occur more than once in a corpus.

A byte goes if a string of 200 bytes that covers it also starts anywhere else,
in the same text or another. Sorting all suffixes of a corpus brings equal
strings together, but only suffixes that agree in 200 bytes matter. So the work
is cut into independent parts first:

1. Every 200-byte window is named by the smallest hash of its 32-byte pieces.
   Equal windows have equal names, and neighbouring windows mostly share one.
2. Names are counted over all texts. Runs of windows whose name is used once
   cannot repeat and go no further; a filter of fixed size tells them apart.
3. Equal runs are counted first, by a digest of 128 bits. Of each different run
   one copy is kept, and the suffixes of the runs of one name are mergesorted.
   Two suffixes are compared in a few steps: a binary search over prefix
   polynomial hashes finds how far they agree, and the next byte decides.
   Neighbours in the order that agree in 200 bytes are verified byte by byte.

Names with very many different runs are not sorted in one task; their windows
are counted as single rows instead, by the same digest.

Null texts count as empty; texts under 200 bytes lose nothing. Rows repeated
whole lose everything from 200 bytes on, as each is a copy of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm.hashing import gather, mix, prefix_sums, range_hashes, text_chunks
from cardwatch.session import run_dir, ship_package

LENGTH = 200
PIECE = 32
SPAN = LENGTH - PIECE + 1
CHUNK_BYTES = 1_500_000
#: Bits of the filter for names used more than once.
FILTER_BITS = 1 << 26
#: Different runs of one name that a task sorts at most.
RUNS = 5000
BATCH_BYTES = 1_500_000

#: Steps of the binary search for the common beginning of two suffixes.
STEPS = [128, 64, 32, 16, 8, 4, 2, 1]

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick over each ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_names(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name of each window, whether a text holds it whole, and the names at their pieces."""
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool), np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(_BYTES[data])
    at = np.arange(len(data) - PIECE + 1)
    pieces = range_hashes(sums, at, at + PIECE)
    names = _sliding(pieces, SPAN, np.minimum)
    whole = np.ones(len(names), dtype=bool)
    for end in bounds[1:-1]:
        whole[max(0, end - LENGTH + 1):end] = False
    # A piece names a window if it equals the largest of the names around it.
    seen = np.where(whole, names, np.uint64(0))
    padded = np.concatenate([np.zeros(SPAN - 1, dtype=np.uint64), seen, np.zeros(SPAN - 1, dtype=np.uint64)])
    chosen = pieces == _sliding(padded, SPAN, np.maximum)
    return names, whole, pieces[chosen]


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, bounds in text_chunks(batch.column("text"), CHUNK_BYTES):
            names, n = np.unique(window_names(data, bounds)[2], return_counts=True)
            yield pa.record_batch({"name": names.view(np.int64), "n": n.astype(np.int64)})


def _filter_bits(names: np.ndarray) -> np.ndarray:
    return np.stack([names % np.uint64(FILTER_BITS), mix(names) % np.uint64(FILTER_BITS)]).astype(np.int64)


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = _filter_bits(batch.column("name").to_numpy().view(np.uint64)).ravel()
        yield pa.record_batch({"word": bits >> 6, "bits": (np.uint64(1) << (bits & 63).astype(np.uint64)).view(np.int64)})


def repeated_names(docs: DataFrame) -> np.ndarray:
    """Filter that holds every name used more than once; its size is fixed."""
    counts = docs.select("text").mapInArrow(_count_names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    words = counts.filter("n > 1").select("name").mapInArrow(_filter_words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    rows = words.toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _digests(strings: list[bytes]) -> pa.Array:
    """Digests that are equal for equal strings only."""
    return pa.array([blake2b(x, digest_size=16).digest() for x in strings], type=pa.binary())


def _runs(known: np.ndarray, batches: Iterator[pa.RecordBatch], with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one repeated name: where they are and their content."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, _, data, bounds in text_chunks(batch.column("text"), CHUNK_BYTES):
            names, whole, _ = window_names(data, bounds)
            new = np.ones(len(names), dtype=bool)
            new[1:] = (names[1:] != names[:-1]) | (whole[1:] != whole[:-1])
            start = np.flatnonzero(new)
            bits = _filter_bits(names[start])
            held = ((known[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1)).all(axis=0) & whole[start]
            end = np.append(start[1:], len(names))[held]
            start = start[held]
            owner = np.searchsorted(bounds, start, side="right") - 1
            content = [data[a:b + LENGTH - 1].tobytes() for a, b in zip(start.tolist(), end.tolist())]
            columns = {"name": names[start].view(np.int64), "content": _digests(content), "id": ids[first + owner],
                       "start": start - bounds[owner], "windows": end - start}
            if with_bytes:
                columns["bytes"] = pa.array(content, type=pa.binary())
            yield pa.record_batch(columns)


def _windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all runs; place and run of each of their windows."""
    windows = rows.column("windows").to_numpy()
    data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), dtype=np.uint8)
    lengths = windows + LENGTH - 1
    at = gather(np.arange(len(data)), np.cumsum(lengths) - lengths, windows)
    return data, at, np.repeat(np.arange(len(windows)), windows)


class Suffixes:
    """Suffixes of the runs, of which the first LENGTH bytes count."""

    def __init__(self, data: np.ndarray, at: np.ndarray) -> None:
        self.data, self.at, self.sums = data, at, prefix_sums(_BYTES[data])
        self.whole = range_hashes(self.sums, at, at + LENGTH)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of places in the data has in common, up to LENGTH."""
        found = np.zeros(len(a), dtype=np.int64)
        for step in STEPS:
            reach = np.minimum(found + step, LENGTH)
            same = range_hashes(self.sums, a + found, a + reach) == range_hashes(self.sums, b + found, b + reach)
            found = np.where(same, reach, found)
        return found

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Below, equal to or above 0 as suffix x comes before, with or after suffix y."""
        out = np.zeros(len(x), dtype=np.int16)
        differ = np.flatnonzero(self.whole[x] != self.whole[y])
        a, b = self.at[x[differ]], self.at[y[differ]]
        n = np.minimum(self.common(a, b), LENGTH - 1)
        out[differ] = self.data[a + n].astype(np.int16) - self.data[b + n]
        return out

    def order(self) -> np.ndarray:
        """The suffixes in the order of their bytes.

        Suffixes with equal first 16 bytes are mergesorted, all such groups at
        once. Neighbouring blocks that are in order already are left alone.
        """
        words = np.zeros(len(self.data) - 7, dtype=np.uint64)
        for i in range(8):
            words = words << np.uint64(8) | self.data[i:len(words) + i]
        first, second = words[self.at], words[self.at + 8]
        order = np.lexsort((second, first))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(order))
        width = 1
        while len(start):
            self._merge(order, start, end, width)
            width *= 2
            longer = end - start > width
            start, end = start[longer], end[longer]
        return order

    def _merge(self, order: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> None:
        """Merge each two neighbouring sorted blocks of ``width`` within the groups."""
        pairs = (end - start + width - 1) // (2 * width)
        left = np.repeat(start, pairs) + 2 * width * gather(np.arange(pairs.max()), np.zeros(len(pairs), dtype=np.int64), pairs)
        right, stop = left + width, np.minimum(left + 2 * width, np.repeat(end, pairs))
        wrong = self.compare(order[right - 1], order[right]) > 0
        left, right, stop = left[wrong], right[wrong], stop[wrong]
        if not len(left):
            return
        sizes = stop - left
        place = gather(np.arange(len(order)), left, sizes)
        left, right, stop = (np.repeat(x, sizes) for x in (left, right, stop))
        on_left = place < right
        # Count the suffixes of the other block that come first; of equal ones, those on the left do.
        origin = np.where(on_left, right, left)
        low, high = origin.copy(), np.where(on_left, stop, right)
        mine, limit = order[place], np.where(on_left, 0, 1)
        active = np.arange(len(place))
        while len(active):
            middle = (low[active] + high[active]) // 2
            before = self.compare(order[middle], mine[active]) < limit[active]
            low[active[before]] = middle[before] + 1
            high[active[~before]] = middle[~before]
            active = active[low[active] < high[active]]
        order[np.where(on_left, place, place - right + left) + low - origin] = mine


def _spans(rows: pa.Table, run: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """Spans of bytes of the texts covered by the given windows of the runs."""
    order = np.lexsort((offset, run))
    run, offset = run[order], offset[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(run)) - 1
    start = rows.column("start").to_numpy()[run[first]]
    return pa.record_batch({"id": rows.column("id").to_numpy()[run[first]], "from": start + offset[first],
                            "to": start + offset[last[:len(first)]] + LENGTH})


def _sorted_repeats(rows: pa.Table) -> pa.RecordBatch:
    """Sort the suffixes of the runs and keep those that agree with a neighbour."""
    data, at, run = _windows(rows)
    suffixes = Suffixes(data, at)
    order = suffixes.order()
    same = suffixes.compare(order[1:], order[:-1]) == 0
    a, b = order[:-1][same], order[1:][same]
    # The first window of a common stretch is compared whole, each next one by its last byte.
    follows = np.zeros(len(at), dtype=np.int64) - 1
    follows[a] = b
    inner = (a > 0) & (run[a - 1] == run[a]) & (follows[a - 1] == b - 1) & (run[b - 1] == run[b])
    equal = data[at[a] + LENGTH - 1] == data[at[b] + LENGTH - 1]
    outer = np.flatnonzero(~inner)
    for part in np.array_split(outer, len(outer) // 5000 + 1):
        steps = np.arange(LENGTH)
        equal[part] = (data[at[a[part], None] + steps] == data[at[b[part], None] + steps]).all(axis=1)
    found = np.zeros(len(at), dtype=bool)
    found[a[equal]] = found[b[equal]] = True
    found = np.flatnonzero(found)
    first = np.searchsorted(run, np.arange(len(rows)))
    return _spans(rows, run[found], found - first[run[found]])


def _within_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among runs sorted by name; a few whole names are sorted together."""
    rest, size = [], 0
    for batch in batches:
        rest.append(batch)
        size += batch.nbytes
        if size < BATCH_BYTES:
            continue
        rows = pa.Table.from_batches(rest)
        names = rows.column("name").to_numpy()
        cut = int(np.searchsorted(names, names[-1]))
        if cut:
            yield _sorted_repeats(rows.slice(0, cut))
            rest = rows.slice(cut).combine_chunks().to_batches()
            size = sum(b.nbytes for b in rest)
    if rest:
        yield _sorted_repeats(pa.Table.from_batches(rest))


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 2000):
            rows = pa.Table.from_batches([batch.slice(first, 2000)])
            data, at, run = _windows(rows)
            offset = np.arange(len(run)) - np.searchsorted(run, np.arange(len(rows)))[run]
            start = rows.column("start").to_numpy()[run] + offset
            yield pa.record_batch({"digest": _digests([data[a:a + LENGTH].tobytes() for a in at.tolist()]), "id": rows.column("id").to_numpy()[run], "from": start, "to": start + LENGTH})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of repeated bytes, which may overlap: ``id, from, to`` for rows ``id, text``."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_names(docs))
    light = "name long, content binary, id long, start long, windows long"
    runs = docs.mapInArrow(lambda b: _runs(known.value, b, True), light + ", bytes binary")
    kinds = (runs.groupBy("name", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "windows", "bytes")).alias("r"))
             .select("name", "content", "n", "r.*"))
    folder = run_dir(docs.sparkSession, "repeated-runs")
    kinds.write.option("compression", "zstd").parquet(folder)
    kinds = docs.sparkSession.read.parquet(folder)
    sizes = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"), F.max("windows").alias("longest"))
    # A lone run can still repeat within itself, if it is longer than its name explains.
    compared = kinds.join(sizes.filter("kinds > 1 or longest > 1"), "name")
    columns = ["name", "id", "start", "windows", "bytes"]
    few = (compared.filter(F.col("kinds") <= RUNS).select(columns).repartition("name").sortWithinPartitions("name")
           .mapInArrow(_within_names, "id long, from long, to long"))
    single = compared.filter(F.col("kinds") > RUNS).select(columns).mapInArrow(_single_windows, "digest binary, id long, from long, to long")
    often = single.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    many = single.join(often, "digest").select("id", "from", "to")
    copies = (docs.mapInArrow(lambda b: _runs(known.value, b, False), light)
              .join(kinds.filter("n > 1").select("name", "content"), ["name", "content"])
              .select("id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("to")))
    return few.unionByName(many).unionByName(copies)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans, sizes = [], [], [], []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, at, parts, n = (text or "").encode(), 0, [], 0
            end = -1
            for span in cuts or []:
                if span["from"] > end:
                    parts.append(data[at:span["from"]])
                    n += 1
                end = at = max(end, span["to"])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
            sizes.append(len(data))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, type=pa.int64()), "n_removed": pa.array(removed, type=pa.int64()),
                               "n_spans": pa.array(spans, type=pa.int64()), "kept": pa.array(kept, type=pa.binary())})


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the bytes ``kept`` of every text."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("id", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(rows.select("id", "text")).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans")))
    return (rows.join(spans, "id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to repeated strings, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
