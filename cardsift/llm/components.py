"""Connected components of a graph stored as an edge table.

Each task contracts its partition of the edges to stars. Large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) then merge stars across partitions, in a number of
iterations logarithmic in the graph size. Each iteration is materialized to the shared directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.joins import join_salted
from cardsift.runtime import materialize

EDGES_PER_TASK = 200_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so that each node links directly to the smallest node in its component."""
    endpoints = pa.chunked_array(
        edges["node"].chunks + edges["parent"].chunks
    ).to_numpy()
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while True:
        left, right = roots[endpoint_indices].reshape(2, -1)
        if np.array_equal(left, right):
            children = np.flatnonzero(roots != np.arange(len(nodes)))
            return pa.RecordBatch.from_pydict(
                {"node": nodes[children], "parent": nodes[roots[children]]},
                edges.schema,
            )
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_edges(edges: DataFrame, n_edges: int, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_task:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return materialize(
        edges.coalesce(-(-n_edges // edges_per_task)).mapInArrow(
            contract_partition, edges.schema
        )
    )


def _find_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min(edges["parent"]).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = join_salted(edges, _find_min_parents(edges, "parent"), ["parent"], "left")
    return materialize(
        joined.select("node", F.coalesce("smallest", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_salted(edges, _find_min_parents(edges, "node"), ["node"])
    return materialize(
        joined.select(
            new_node.alias("node"), F.col("smallest").alias("parent")
        ).distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (name, as_child)")
    return (
        endpoints.groupBy("name")
        .agg(F.expr("max(as_child) = 1 AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by the smallest reachable node.

    ``edges`` has two columns of the same type, integer or string. Edges are undirected; duplicates, self-loops
    and edges with a null endpoint are ignored. The root (smallest node) of each component has no output row.
    """
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    parent_edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )
    )
    while n_edges := parent_edges.count():
        parent_edges = _contract_edges(parent_edges, n_edges, edges_per_task)
        if n_edges <= edges_per_task or _has_converged(parent_edges):
            break
        parent_edges = _small_star(_large_star(parent_edges))
    return parent_edges.toDF("node", "component")
