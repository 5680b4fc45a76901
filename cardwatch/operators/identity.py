"""Holders linked through a shared passport number or phone, transitively.

Holders and identity values (``passport:<num>``, ``phone:<num>``) are the nodes
of a graph, whose connected components are found in a number of rounds that
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components


def identity_edges(holders: DataFrame) -> DataFrame:
    """``(client_id, value)`` for every non-NULL passport and phone of a holder."""
    passport = holders.select("client_id", F.concat(F.lit("passport:"), F.col("passport_num")).alias("value"))
    phone = holders.select("client_id", F.concat(F.lit("phone:"), F.col("phone")).alias("value"))
    return (passport.unionByName(phone)
            .where(F.col("client_id").isNotNull() & F.col("value").isNotNull())
            .distinct())


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(client_id, label)`` where label is the smallest client_id of the component."""
    nodes = edges.select("client_id", F.xxhash64(F.lit("holder"), "client_id").alias("a"), F.xxhash64("value").alias("b"))
    found = connected_components(nodes)
    holders = nodes.select("client_id", "a").distinct().join(found, F.col("a") == F.col("node"))
    labels = holders.groupBy("component").agg(F.min("client_id").alias("label"))
    return holders.join(labels, "component").select("client_id", "label")


def shared_identity_groups(holders: DataFrame) -> DataFrame:
    """One row per holder in a group of two or more: ``client_id, group_id, group_size``."""
    labels = connected_labels(identity_edges(holders))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.where(F.col("group_size") >= 2), "label")
            .select("client_id", F.col("label").alias("group_id"), "group_size"))
