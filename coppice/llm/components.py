"""Connected components for graphs of arbitrary size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.joins import salted_lookup_join
from coppice.runtime import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, outgoing)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("outgoing").alias("out"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("out") > 0) & (F.col("all") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the undirected ``(node, root)`` edges to its component's minimum node.

    The minimum node itself has no output row. Each iteration contracts the edges within a bounded
    batch into stars, then redirects each edge to its root's parent (pointer jumping). This at least
    halves path lengths and avoids skew by never collecting a high-degree root's edges in one place.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node", "root")
        edges = checkpoint(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = salted_lookup_join(edges, parents, ["root"], row_id=["node"]).select(
            "node", F.coalesce("above", "root").alias("root")
        )
