"""Connected components for distributed edge DataFrames and small in-memory graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tuneloom.llm.groups import with_group_aggregates
from tuneloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of node IDs. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), until the graph is a star forest.
    The edge count never grows, and a path of n nodes converges in about log n iterations.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop duplicates and self-loops."""
    endpoint_cols = edges.columns
    directed = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return materialize(directed.filter("node != root").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = edges.join(materialize(min_neighbours), "root", "left")
    return _canonicalize_edges(
        joined.select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], F.min("root").alias("least")
    )
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _canonicalize_edges(edges_with_min.select(source.alias("moved"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n"), F.min("root").alias("least"))
    )
    return not degrees.filter("n > 1 AND least < node").count()
