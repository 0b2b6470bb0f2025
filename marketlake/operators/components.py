"""Connected components by alternating large-star and small-star contraction (Kiveris et al., 2014).

Each iteration reconnects nodes to the minimum node in their neighbourhood and never adds edges, so even a
long chain converges in a logarithmic number of iterations. Neighbourhoods are only aggregated and
joined, never collected, so a node with millions of edges needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import join_dimension
from marketlake.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` connected to another, with its ``component`` identified by the minimum node id."""
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return leaves.unionByName(roots)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_dimension(edges, _find_min_neighbours(edges), "high")
    return joined.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
