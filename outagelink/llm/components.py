"""Connected components of a graph held as a table of links.

Every task first joins the links it holds, so that a node keeps one link per
task at most.  Where a node still has several, the larger partners are linked to
the smallest and the step is repeated.  What remains is a forest in which each
node points to one smaller node; its paths are then halved until all point to a
root.  No task gathers a component and nothing goes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import same_key
from .storage import checkpointed, map_batches


def join_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node but the smallest of its component, and that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        rx, ry = root[x], root[y]
        apart = rx != ry
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(rx, ry)[apart], np.minimum(rx, ry)[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _join_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if held:
        node, low = join_links(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["node", "low"])


LINKS_A_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is not the smallest of its component.

    ``links`` has two long columns without nulls, in any order and direction,
    repeats and self-links allowed.  ``component`` is the smallest node reachable."""
    links = links.toDF("node", "low")
    links = checkpointed(links)
    while True:
        held = links.coalesce(links.count() // LINKS_A_TASK + 1)  # each task joins as many as it can hold
        links = map_batches(held, _join_in_task, "node long, low long")
        lowest = F.min("low").over(Window.partitionBy("node"))
        links = checkpointed(links.distinct().withColumn("lowest", lowest))
        if links.where("low != lowest").isEmpty():
            break
        links = checkpointed(links.select("node", "lowest").union(links.where("low != lowest").select("low", "lowest")).distinct())
    tree = links.select("node", F.col("low").alias("component"))
    while True:
        up = tree.select(F.col("node").alias("_node"), F.col("component").alias("_up"))
        tree = checkpointed(
            tree.join(up, same_key((F.col("component"), F.col("_node"))), "left").select(
                "node", F.coalesce("_up", "component").alias("component"), F.col("_up").isNotNull().alias("_moved")
            )
        )
        if tree.where("_moved").isEmpty():
            return tree.select("node", "component")
        tree = tree.drop("_moved")
