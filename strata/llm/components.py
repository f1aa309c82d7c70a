"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.spread import spread_left_join


def _fingerprint(links: DataFrame) -> tuple:
    """Count and 128-bit hash of distinct links, whatever their order: equal ones mean equal links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to", "node"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``component``.

    ``edges`` has long columns ``a`` and ``b`` in any direction; nulls, loops and
    repeated edges are ignored.  Only nodes with an edge to another node appear.

    Each round links every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, so trees flatten into stars in a number of rounds that grows
    with the logarithm of the longest path.  Every round is checkpointed to the
    shared folder, which keeps plans short and survives lost executors.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to").distinct()
    links = links.checkpoint()
    before = _fingerprint(links)
    while True:
        both = links.union(links.select("to", "node").toDF("node", "to"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        large = (both.where("to > node").join(nearest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .where("node > to").distinct())
        nearest = large.groupBy("node").agg(F.min("to").alias("low"))
        joined = large.join(nearest, "node")
        small = (joined.select("node", F.col("low").alias("to"))
                 .union(joined.where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to")))
                 .distinct().checkpoint())
        links, now = small, _fingerprint(small)
        if now == before:
            break
        before = now
    member = links.select("node", F.col("to").alias("component"))
    return member.union(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``low`` reachable from each linked class: columns ``node``, ``component_id``.

    ``classes`` has a long ``node`` and the smallest id of its rows, ``low``; ``links`` joins nodes as in :func:`connected_components`.
    """
    groups = connected_components(links).join(classes.select("node", "low"), "node")
    lowest = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    return spread_left_join(groups.select("node", "component"), lowest, "component", "node").select("node", "component_id")
