"""Connected components of a graph held as a table of links, with DataFrame steps only.

Two steps alternate until nothing changes.  The first links all larger neighbours of
a node to the smallest node around it, the second all its smaller neighbours.  Long
paths shrink to stars within a few turns.  The smallest neighbour is found by
aggregation and joined back, so a node with very many links is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed
from .skew import same_key


def _link_to_smallest(links: DataFrame) -> DataFrame:
    """Each (node, near) with the smallest node among ``node`` and all its ``near``."""
    smallest = links.groupBy(F.col("node").alias("_node")).agg(F.min(F.least("node", "near")).alias("low"))
    return links.join(smallest, same_key((F.col("node"), F.col("_node")))).select("node", "near", "low")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``; ``component`` is the smallest node it can reach.

    ``links`` has two columns of one type without nulls, in any order and direction;
    repeated links and links of a node to itself are allowed."""
    nodes = checkpointed(links.toDF("node", "near").distinct())
    links = nodes.where("node != near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct()
    before = None
    while True:
        both = links.union(links.select("near", "node"))
        larger = _link_to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        smaller = _link_to_smallest(larger)
        own = smaller.select("node", F.col("low").alias("near"))
        others = smaller.where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = checkpointed(own.union(others).distinct())
        now = _state(links)
        if now == before:
            break
        before = now
    alone = nodes.select(F.explode(F.array("node", "near")).alias("node")).distinct()
    root = links.select(F.col("node").alias("_node"), F.col("near").alias("_root"))
    return alone.join(root, same_key((F.col("node"), F.col("_node"))), "left").select("node", F.coalesce("_root", "node").alias("component"))
