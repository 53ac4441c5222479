"""Connected components of a graph, given as an edge list of 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.runtime import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Vectorised union-find that reduces a batch to at most one edge per node while preserving connectivity."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.numbers = np.unique(nodes, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        root_pairs = self.roots[self.numbers[np.array([left, right])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self.roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            root_pairs = self.roots[root_pairs]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        children = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.record_batch(
            {"node": self.nodes[children], "parent": self.nodes[self.roots[children]]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind(
            np.concatenate([column.to_numpy() for column in batch.columns])
        )
        union_find.link(*np.arange(2 * len(batch)).reshape(2, -1))
        yield union_find.links()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )


def _shortcut_paths(edges_df: DataFrame) -> DataFrame:
    """Redirect each node's minimum edge to its grandparent, and reassign its other edges to its minimum parent."""
    min_parent_df = materialize(
        edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    grandparent_df = min_parent_df.toDF("parent", "grandparent")
    return (
        edges_df.join(min_parent_df.hint("merge"), "node")
        .join(grandparent_df.hint("merge"), "parent", "left")
        .selectExpr(
            "if(parent = lowest, node, lowest) AS node",
            "coalesce(grandparent, parent) AS parent",
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Each iteration halves path lengths (Liu and Tarjan, 2019) and is checkpointed. No iteration adds edges or
    collects a node's neighbours: minima are aggregated map-side, and joins can split skewed parent keys.
    """
    edges_df = materialize(
        edges_df.select("node", "parent")
        .distinct()
        .mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _shortcut_paths(edges_df)
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
            .distinct()
        )
    return edges_df.toDF("node", "root")
