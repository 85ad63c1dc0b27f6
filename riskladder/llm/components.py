"""Distributed connected components for graphs too large for a single machine.

Each task contracts its local edges into stars centred on the smallest node. Between passes, every node attaches to its
smallest parent and then to that parent's parent (pointer jumping), which halves all path lengths. A large component
is never collected into one task: its root is only used as a join key, and Spark splits skewed join keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.functions.frames import aggregate
from riskladder.llm.staging import materialize
from riskladder.session import ship_package

EDGES_PER_PASS = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Input rows hold a ``node`` and its ``neighbours``. Nodes that are their own root are omitted from the result.
    """
    ship_package(edges.sparkSession)
    edges = edges.selectExpr(
        "bigint(node) AS node",
        "cast(neighbours AS array<bigint>) AS neighbours",
        "true AS moved",
    )
    while True:
        stars = materialize(
            edges.mapInArrow(_reduce_to_stars, "node long, parent long, moved boolean")
        )
        if stars.filter("moved").isEmpty():
            return stars.selectExpr("node", "parent AS root")
        min_parents = materialize(
            aggregate(stars, ["node"], "min(parent) AS best", "count(*) AS n_parents")
        )
        edges = (
            stars.join(min_parents, "node")
            .join(
                min_parents.selectExpr("node AS parent", "best AS grandparent"),
                "parent",
                "left",
            )
            .selectExpr(
                "if(parent = best, node, best) AS node",
                "array(coalesce(grandparent, parent)) AS neighbours",
                "n_parents > 1 OR grandparent IS NOT NULL AS moved",
            )
            .distinct()
        )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``."""
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return with_roots.join(
        materialize(aggregate(with_roots, ["root"], "min(first_id) AS component_id")),
        "root",
    ).drop("root")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair, updating ``roots`` in place to the smallest element of each component."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_edges, moved = [], 0, False
    for batch in batches:
        neighbours = batch["neighbours"]
        nodes = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([nodes, neighbours.flatten().to_numpy()]))
        n_edges = n_edges + len(nodes)
        moved = moved or batch["moved"].true_count > 0
        if n_edges >= EDGES_PER_PASS:
            yield _build_star_edges(np.hstack(edge_buffer), moved)
            edge_buffer, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(np.hstack(edge_buffer), moved)


def _build_star_edges(edges: np.ndarray, moved: bool) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *endpoints.reshape(2, -1))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    columns = {
        "node": nodes[leaves],
        "parent": nodes[roots[leaves]],
        "moved": np.full(len(leaves), moved),
    }
    return pa.record_batch(columns)
