"""Near duplicates among embeddings by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes and joins the
bits to one key. Similar vectors share most bits, so in the order of the keys
they often stand close together; each vector is compared with a bounded window
of neighbours, also across the borders of tasks. Pairs at or above the limit
are united across all passes.

A window covers less of a large or dense table. So passes go on in rounds until
a whole round joins no vectors that were apart before.

Windows alone would miss links within large groups. So the links of each
vector are then counted over its whole component, in blocks, with exact
cosines in double precision.

Null, empty and zero vectors, and those with null or non-finite components,
link with nothing. Vectors of different lengths do not link. Equal vectors are
compared once and counted as often as they occur. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm.blocks import block_pairs, consecutive_groups
from cardwatch.llm.hashing import forest
from cardwatch.operators.components import connected_components
from cardwatch.session import shared_dir, ship_package

LIMIT = 0.95
#: Passes of one round.
PASSES = 14
WINDOW = 48
BITS = 60
BLOCK_VECTORS = 2000
SORTED = ["pass", "dim", "key", "id", "vector"]


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(first: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once per pass, with the key of that pass."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column("vector").to_pylist()])
        for dim in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == dim))
            unit = _unit(rows.column("vector"))
            for k in range(first, first + PASSES):
                planes = np.random.default_rng([k, int(dim)]).normal(size=(int(dim), BITS))
                key = ((unit @ planes > 0) * (1 << np.arange(BITS, dtype=np.int64))[::-1]).sum(axis=1)
                yield pa.record_batch({"pass": pa.array([k] * len(rows), type=pa.int32()), "dim": pa.array([int(dim)] * len(rows), type=pa.int32()),
                                       "key": key, "id": rows.column("id"), "vector": rows.column("vector")})


def _near(table: pa.Table) -> list[tuple[int, int]]:
    """Links between vectors of a sorted table that stand at most WINDOW places apart."""
    place = table.column("pass").to_numpy().astype(np.int64) * 1_000_003 + table.column("dim").to_numpy()
    ids = table.column("id").to_numpy()
    pairs = []
    for group in np.unique(place):
        at = np.flatnonzero(place == group)
        unit = _unit(table.column("vector").slice(int(at[0]), len(at)))
        for first in range(0, len(at), 256):
            near = unit[first:first + 256] @ unit[first:first + 256 + WINDOW].T
            a, b = np.nonzero(near >= LIMIT)
            close = (b > a) & (b - a <= WINDOW)
            pairs += zip(ids[at[first + a[close]]].tolist(), ids[at[first + b[close]]].tolist())
    return forest(pairs)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within a task's rows, and its first and last rows for the borders to its neighbours."""
    def edge(rows: pa.Table, border: int) -> Iterator[pa.RecordBatch]:
        none = pa.nulls(len(rows), pa.int64())
        columns = {"a": none, "b": none, "border": pa.array([border] * len(rows), type=pa.int32())}
        yield from pa.table(columns | {c: rows.column(c) for c in SORTED}).combine_chunks().to_batches()

    task, rest, head = TaskContext.get().partitionId(), None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if head is None or len(head) < WINDOW:
            head = table.slice(0, WINDOW) if head is None else pa.concat_tables([head, pa.Table.from_batches([batch])]).slice(0, WINDOW)
        rest = table.slice(max(0, len(table) - WINDOW))
        links = _near(table)
        none = {c: pa.nulls(len(links), table.schema.field(c).type) for c in SORTED}
        yield pa.record_batch({"a": pa.array([a for a, _ in links], type=pa.int64()), "b": pa.array([b for _, b in links], type=pa.int64()),
                               "border": pa.nulls(len(links), pa.int32())} | none)
    if rest is not None:
        yield from edge(head, task)
        yield from edge(rest, task + 1)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links over the border between two tasks."""
    for group in consecutive_groups(batches, ["border"]):
        links = _near(group)
        yield pa.record_batch({"a": pa.array([a for a, _ in links], type=pa.int64()), "b": pa.array([b for _, b in links], type=pa.int64())})


def _round(distinct: DataFrame, first: int) -> DataFrame:
    """Links found by the passes from ``first`` on."""
    keys = distinct.select("id", "vector").mapInArrow(partial(_keys, first), "pass int, dim int, key long, id long, vector array<double>")
    order = ["pass", "dim", "key", "id"]
    found = (keys.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_windows, "a long, b long, border int, pass int, dim int, key long, id long, vector array<double>").checkpoint())
    across = (found.filter("border is not null").select("border", *SORTED).repartition("border").sortWithinPartitions("border", *order)
              .mapInArrow(_across, "a long, b long"))
    return found.filter("border is null").select("a", "b").unionByName(across).distinct().checkpoint()


def _components(distinct: DataFrame) -> DataFrame:
    """Component of every linked vector, after as many rounds as find new ones."""
    links = _round(distinct, 0)
    components, first = connected_components(links).checkpoint(), PASSES
    while True:
        of_a, of_b = (components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
        new = (_round(distinct, first).join(of_a, "a", "left").join(of_b, "b", "left")
               .filter("of_a is null or of_b is null or of_a <> of_b").select("a", "b").checkpoint())
        if new.isEmpty():
            break
        links = links.unionByName(new)
        components, first = connected_components(links).checkpoint(), first + PASSES
    return components


def _degrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors that each vector links with, for one pair of blocks."""
    for group in consecutive_groups(batches, ["component", "i", "j"]):
        block, ids = group.column("block").to_numpy(), group.column("id").to_numpy()
        copies, unit = group.column("copies").to_numpy(), _unit(group.column("vector"))
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        if i == j:
            links = (unit @ unit.T >= LIMIT) & ~np.eye(len(unit), dtype=bool)
            found, of = links @ copies, ids
        else:
            a, b = block == i, block == j
            links = unit[a] @ unit[b].T >= LIMIT
            found, of = np.concatenate([links @ copies[b], copies[a] @ links]), np.concatenate([ids[a], ids[b]])
        yield pa.record_batch({"of": of, "links": found.astype(np.int64)})


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector."""
    shared_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    every = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    every = every.withColumn("content", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = (every.filter("content is not null").groupBy("content")
                .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint())
    components = _components(distinct)
    grouped = distinct.join(components, F.col("id") == F.col("node")).select("id", "copies", "vector", "component")
    degrees = (block_pairs(grouped.withColumn("one", F.lit(1)), "component", "id", "one", BLOCK_VECTORS)
               .mapInArrow(_degrees, "of long, links long").groupBy("of").agg(F.sum("links").alias("links")))
    summary = (distinct.select("content", "id", "copies").join(components, F.col("id") == F.col("node"), "left")
               .join(degrees, F.col("id") == F.col("of"), "left")
               .select(F.col("content").alias("same"), F.coalesce("component", "id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (every.drop("vector").join(summary, F.col("content") == F.col("same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
