"""Tree of the beginnings that conversations share, with what sharing them saves.

Each distinct sequence of first turns is a node; conversations that begin with
it are its members. A conversation becomes a path: a digest and the word count of
each turn, end to end, so no text is moved. Equal paths are put together, and the
distinct ones are sorted and cut into ranges. All members of a node stand side by
side in that order, so a node lies within one range unless it is a common
beginning of the paths on both sides of a cut. These few nodes, the skeleton, are
known from the cuts and go to all tasks. Each range then finishes its own nodes
in one pass that holds a single path, and adds up its part of the skeleton nodes,
whose parts are summed at the end.

Turns are ordered by ``turn``, null first, then by content. Null roles and texts
are empty. Rows without a ``conv_id`` are ignored, and repeated rows are turns of
their own. Conversations without turns, if given, are members of the root only.
Other columns are ignored; an empty table gives no nodes. A conversation's digests
are held in one row, 24 bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardwatch.session import shared_dir, ship_package

#: Bytes of a turn in a path: half a SHA-256 and the number of words.
TURN = 24
#: Conversation ids that are joined at a time.
PIECE = 100_000
NODE = ("skeleton int, conv_id long, depth int, parent_conv_id long, parent_skeleton int, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")), 16, "0")
    each = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", F.concat(digest, words).alias("key")).alias("at"))
    paths = (each.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
             .select("conv_id", F.unhex(F.array_join(F.col("at")["key"], "")).alias("path")))
    if conversations is None:
        return paths
    ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
    return ids.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path, conv_id) as (path, first id, number of ids, joined ids)."""
    def pieces() -> Iterator[tuple]:
        for path, group in groupby(_rows(batches), key=itemgetter(0)):
            ids: list[int] = []
            for _, conv_id in group:
                ids.append(conv_id)
                if len(ids) == PIECE:
                    yield path, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
            if ids:
                yield path, ids[0], len(ids), ",".join(map(str, ids))
    yield from _batches(pieces(), pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]), 2000)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by path and first id as one row for each path."""
    def paths() -> Iterator[tuple]:
        for path, group in groupby(_rows(batches), key=itemgetter(0)):
            digest, total, first = sha256(), 0, None
            for _, conv_id, n, ids in group:
                digest.update((ids if first is None else "," + ids).encode())
                total, first = total + n, conv_id if first is None else first
            yield path, first, total, digest.hexdigest()
    yield from _batches(paths(), pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]), 2000)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``path, conv_id, n, ends``: each path with the smallest, the number and the digest of its conversations.

    Copies of one conversation are spread over tasks by their ids and joined
    there, so a large group of copies comes together as a few long pieces.
    """
    pieces = (paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(_pieces, "path binary, conv_id long, n long, ids string"))
    return (pieces.repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_ends, "path binary, conv_id long, n long, ends string"))


def _turn(path: bytes, i: int) -> bytes:
    return path[i * TURN:(i + 1) * TURN]


def _shared(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    i, most = 0, min(len(a), len(b)) // TURN
    while i < most and _turn(a, i) == _turn(b, i):
        i += 1
    return i


def _words(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


class Skeleton:
    """The nodes that lie across a cut; the root, number 0, always counts as one."""

    def __init__(self, cuts: list[tuple[bytes, bytes]]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent: list[int | None] = [None]
        self.depth, self.words, self.children = [0], [0], [0]
        for before, after in cuts:
            at = 0
            for i in range(_shared(before, after)):
                step = (at, _turn(after, i))
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.children[at] += 1
                    self.parent.append(at)
                    self.depth.append(i + 1)
                    self.words.append(_words(step[1]))
                    self.children.append(0)
                at = self.child[step]
        for node in range(len(self.parent) - 1, 0, -1):
            self.words[self.parent[node]] += self.words[node]

    def rows(self) -> list[tuple]:
        """Number, depth, parent, skeleton children, and words of the skeleton nodes of the subtree."""
        return list(zip(range(len(self.parent)), self.depth, self.parent, self.children, self.words))


class _Node:
    """An open node of the path at hand; ``done`` holds its finished children until its smallest member is known."""

    __slots__ = ("skeleton", "depth", "words", "conv_id", "n", "children", "leaves", "saved", "ends", "done")

    def __init__(self, skeleton: int | None, depth: int, words: int):
        self.skeleton, self.depth, self.words = skeleton, depth, words
        self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None
        self.done: list[_Node] = []

    def take(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def row(self, parent: _Node | None) -> tuple:
        known = parent is not None and parent.skeleton is None
        return (self.skeleton, self.conv_id, self.depth, parent.conv_id if known else None,
                None if known or parent is None else parent.skeleton, self.n, self.children, self.leaves, self.saved, self.ends)


def _close(node: _Node, parent: _Node | None) -> Iterator[tuple]:
    """Finish a node: add it to its parent and give the rows that are complete now."""
    own = node.skeleton is None
    if own and not node.children:
        node.leaves = 1
    node.saved += (node.n - own) * node.words
    for child in node.done:
        yield child.row(node)
    node.done = []
    if parent is not None:
        parent.take(node.conv_id, node.n)
        parent.children += own
        parent.leaves += node.leaves
        parent.saved += node.saved
        if own and parent.skeleton is None:
            parent.done.append(node)
            return
    yield node.row(parent)


def _nodes(skeleton: Skeleton):
    """Rows of NODE from sorted paths; those with a ``skeleton`` number are parts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stack, last = [], b""
        for path, conv_id, n, ends in _rows(batches):
            stack = stack or [_Node(0, 0, 0)]
            same = _shared(last, path)
            while len(stack) > same + 1:
                node = stack.pop()
                yield from _close(node, stack[-1])
            for i in range(same, len(path) // TURN):
                up = stack[-1].skeleton
                number = None if up is None else skeleton.child.get((up, _turn(path, i)))
                stack.append(_Node(number, i + 1, _words(_turn(path, i))))
            stack[-1].take(conv_id, n)
            stack[-1].ends = ends
            last = path
        while stack:
            node = stack.pop()
            yield from _close(node, stack[-1] if stack else None)

    schema = pa.schema([(f.split()[0], {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in NODE.split(", ")])
    return lambda batches: _batches(rows(batches), schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node.

    ``conv_id`` is the smallest member, which with ``depth`` names the node.
    ``saved_tokens`` counts the words of the subtree's last texts that need not
    be stored or computed again, and ``ends_sha256`` digests the ids of the
    conversations that end here.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    ship_package(spark)
    paths = distinct_paths(conversation_paths(turns, conversations)).repartitionByRange("path").sortWithinPartitions("path").checkpoint()
    # One row for each range.
    ends = sorted((bytes(r.low), bytes(r.high)) for r in
                  paths.groupBy(F.spark_partition_id()).agg(F.min("path").alias("low"), F.max("path").alias("high")).collect())
    skeleton = Skeleton([(a[1], b[0]) for a, b in zip(ends, ends[1:])])
    nodes = paths.mapInArrow(_nodes(skeleton), NODE).checkpoint()

    fixed = spark.createDataFrame(skeleton.rows(), "skeleton int, depth int, above int, more int, words long")
    parts = (nodes.filter("skeleton is not null").groupBy("skeleton")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                  F.max("ends_sha256").alias("ends_sha256")))
    top = parts.join(F.broadcast(fixed), "skeleton").checkpoint()
    # The skeleton has at most as many nodes as the cuts' shared beginnings have turns.
    names = F.broadcast(top.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("parent")))
    children = F.col("n_children") + F.col("more")
    whole = (top.withColumnRenamed("above", "parent_skeleton").join(names, "parent_skeleton", "left")
             .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", children.alias("n_children"),
                     F.when(children == 0, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
                     (F.col("saved_tokens") - F.col("words")).alias("saved_tokens"), "ends_sha256"))
    own = (nodes.filter("skeleton is null").join(names, "parent_skeleton", "left")
           .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(whole.columns))
    return (own.unionByName(whole).withColumn("depth", F.col("depth").cast("long"))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))))
