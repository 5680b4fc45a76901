"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.session import shared_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component``.

    ``component`` is the smallest node of the component. Both columns hold
    BIGINT ids; edges without one end and loops are ignored, repeated edges do
    no harm, and an empty table gives no rows.

    Each round points every node to the node of lowest priority within two
    edges, the priorities being drawn anew from a hash, and merges the two. A
    star is done after one round and a long chain keeps about a third of its
    nodes, so the rounds grow with the logarithm of the number of nodes. Each
    round is checkpointed. Lowest priorities are found with partial
    aggregates, and joins split busy nodes, so a node with very many edges
    needs no task of its own.
    """
    shared_dir(edges.sparkSession)
    both = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u <> v")
    graph = both.union(both.select("v", "u")).distinct().checkpoint()
    steps: list[DataFrame] = []
    while not graph.isEmpty():
        def rank(c: str, salt: int = len(steps)):
            return F.struct(F.xxhash64(F.lit(salt), F.col(c)).alias("h"), F.col(c).alias("id"))

        near = (graph.groupBy("u").agg(F.min(rank("v")).alias("m"))
                .select(F.col("u").alias("node"), F.least("m", rank("u")).alias("m")))
        step = (graph.join(near, F.col("v") == F.col("node")).groupBy("u").agg(F.min("m").alias("m"))
                .select(F.col("u").alias("node"), F.col("m")["id"].alias("to")).checkpoint())
        steps.append(step)
        graph = (graph.join(step, F.col("u") == F.col("node")).select(F.col("to").alias("u"), "v")
                 .join(step, F.col("v") == F.col("node")).select("u", F.col("to").alias("v"))
                 .filter("u <> v").distinct().checkpoint())
    if not steps:
        return both.select(F.col("u").alias("node"), F.col("v").alias("component")).limit(0)
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = step.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    found = found.checkpoint()
    lowest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(lowest, "to").select("node", "component")
