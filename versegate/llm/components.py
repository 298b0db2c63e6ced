"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, greatest, least, lit, when

from versegate.sources.workspace import truncate_lineage


def smallest_reachable(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Takes edges as (``high``, ``low``). Root nodes have no output row. Each iteration picks every
    node's smallest neighbor as its parent, points the node at its grandparent, and rewires all other
    edges to the parents of their endpoints. This halves path lengths until only star graphs remain.
    Adjacency lists are never collected: minima are aggregated map-side before the shuffle, and the
    joins read materialized tables so that Spark can split the skewed partition of a large star.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    dst = coalesce("low_parent", low)
    src = when(low == parent, high).otherwise(parent)
    edges_df = truncate_lineage(
        edges_df.select(high, low, lit(True).alias("moved")).distinct()
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = truncate_lineage(
            edges_df.groupBy(high).agg(F.min(low).alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "low_parent"), "low", "left"
        )
        rewired_df = joined_df.filter(src != dst).select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            ((src != high) | (dst != low)).alias("moved"),
        )
        edges_df = truncate_lineage(
            rewired_df.groupBy(high, low).agg(bool_and("moved").alias("moved"))
        )
    return edges_df.select(high.alias("node"), low.alias("root"))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum.

    This lets a task emit its local connectivity instead of every pair it found.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
