"""Connected components over 64-bit node ids, using large-star/small-star (Kiveris et al. 2014).

Each step is an aggregation and a join, so a high-degree node is pre-aggregated and its skewed join
partition is split. The edge count never grows, and the number of iterations grows with the
logarithm of the longest path.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.llm.documents import aggregate_for_skew_join
from riskloom.runtime import materialize_columnar


def compute_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to its smallest reachable node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node (`centre`) that is not a star's root or leaf, with its `least` neighbour."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) as (centre, other)"
    )
    neighbour_bounds = aggregate_for_skew_join(
        symmetric_edges, ["centre"], least=F.min("other"), greatest=F.max("other")
    )
    return neighbour_bounds.filter("least < centre and least < greatest").drop(
        "greatest"
    )


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(unconverged, col("root") == col("centre"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = edges.join(
        aggregate_for_skew_join(edges, ["node"], least=F.min("root")), "node"
    )
    member = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(member.alias("node"), col("least").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row. Self-loops, duplicate edges and edge direction are ignored.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = edges.select(*endpoints).filter("node != root")
    while True:
        edges = materialize_columnar(edges.distinct())
        unconverged = materialize_columnar(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        edges = _small_star(_large_star(edges, unconverged))
