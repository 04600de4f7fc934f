"""Distributed connected components for graphs too large for one machine."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.session import Workspace
from loadledger.skew import skew_join


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no row of its own. Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every component is a star, which takes a polylogarithmic number of iterations even for long chains.
    """
    for step in itertools.count():
        edges = workspace.keep(
            edges.where(F.col("node") != F.col("root")).distinct(), f"links-{step}"
        )
        workspace.discard(f"links-{step - 1}")
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_join(edges, min_neighbours, ["node"]).select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(True).alias("is_leaf")).union(
        edges.select("root", F.lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_leaf") & (F.count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )
