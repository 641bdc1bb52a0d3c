"""Distributed connected components, using the large-star/small-star algorithm of Kiveris et al."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pagelake.operators.groups import join_summary
from pagelake.storage.paths import ScratchDir

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, scratch: ScratchDir, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots get no row.

    `edges` has the same two columns, each row pointing from a node to a smaller one. Every
    iteration is staged in `scratch`. Each task holds at most about `task_links` edges, and
    high-degree nodes are handled like any other skewed join key.
    """
    while True:
        edges = scratch.stage(
            _contract_within_partitions(scratch.stage(edges), task_links)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges).distinct()).distinct()


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(n_nodes)` via the given edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_within_partitions(edges: DataFrame, task_links: int) -> DataFrame:
    """Repartition the edges evenly and contract each partition's local components into stars."""

    def contract_partition(batches):
        if arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            nodes, indices = np.unique(np.hstack(arrays), return_inverse=True)
            roots = nodes[find_local_roots(len(nodes), *indices.reshape(2, -1))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
            )

    return edges.repartition(edges.count() // task_links + 1).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_summary(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_summary(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n_links")
    )
    return degrees.filter("points = 1 AND n_links > 1").isEmpty()
