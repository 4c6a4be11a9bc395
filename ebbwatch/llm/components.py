"""Distributed connected components, computed without collecting the graph to the driver.

Alternating large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star
centred on its smallest node. Between iterations, each task also contracts its partition's edges
locally, so the shallow graphs typical of deduplication converge in a few iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.batches import Columns, map_partitions, numbers
from ebbwatch.llm.salting import with_group_aggregates
from ebbwatch.sources.workspace import checkpoint

EDGE_SCHEMA = "node long, other long"
EDGES_PER_CONTRACTION = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it.

    Edges are ``(node, other)`` pairs and are treated as undirected. Duplicate edges, self-loops
    and edges with a null endpoint are ignored.
    """
    edges = edges.select("node", "other").filter(F.col("node") != F.col("other"))
    while True:
        edges = checkpoint(
            map_partitions(edges.distinct(), _contract_partition, EDGE_SCHEMA)
        )
        neighbor_bounds = checkpoint(
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
        )
        is_root = F.col("node") < F.col("lowest")
        is_leaf = F.col("lowest") == F.col("highest")
        if not neighbor_bounds.filter(~is_root & ~is_leaf).count():
            return neighbor_bounds.select(
                "node", F.least("node", "lowest").alias("component")
            )
        edges = _small_star(_large_star(edges))


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract an in-memory edge list into one star per connected component."""
    node_ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[parent[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
            yield contract_edges(*numbers(pa.concat_batches(buffer), "node", "other"))
            buffer = []
    if buffer:
        yield contract_edges(*numbers(pa.concat_batches(buffer), "node", "other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "other", F.least(F.min("other"), "node").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors.

    Output edges point from the larger node to the smaller one.
    """
    ascending_edges = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return ascending_edges.select(
        F.col("other").alias("node"), F.col("lowest").alias("other")
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbor(descending_edges).select(
        src.alias("node"), F.col("lowest").alias("other")
    )
