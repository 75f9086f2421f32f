"""Distributed connected components for a graph of any size, given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from flowsentry.storage.scratch import Steps


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node; drop duplicates, self-loops and null endpoints."""
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return edges.where(col("node") != col("parent")).select(*endpoints).distinct()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Find each node's minimum parent (``least``) and flag nodes of degree > 1 as ``tangled``."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("end", "node"), "parent"
    )
    min_parent = F.min(when(col("end") == 0, col("parent")))
    nodes = endpoints.groupBy("node").agg(
        min_parent.alias("least"), (count("*") > 1).alias("tangled")
    )
    return nodes.where(col("least").isNotNull())


def _compress_paths(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, if any, and move its other edges to its minimum parent."""
    grandparents = min_parents.select(
        col("node").alias("parent"), col("least").alias("next")
    )
    is_min_parent = col("parent") == col("least")
    return (
        edges.join(min_parents, "node")
        .join(grandparents, "parent", "left")
        .select(
            when(is_min_parent, col("node")).otherwise(col("least")).alias("node"),
            coalesce("next", "parent").alias("parent"),
        )
    )


def connected_components(edges: DataFrame, intermediates: Steps) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``parent``.

    ``edges`` has the same two columns and is undirected. The minimum nodes themselves get no row.
    The result is stored in ``intermediates``, and each iteration frees the previous one's tables.

    Each iteration connects, shortcuts and alters as in Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019): path lengths halve and the edge count never grows.
    Aggregates are materialized before joins, so Spark can split a high-degree node across tasks.
    """
    edges = intermediates.save(_canonicalize_edges(edges))
    while True:
        min_parents = intermediates.save(_find_min_parents(edges))
        if min_parents.where("tangled").isEmpty():
            intermediates.free(min_parents)
            return edges
        previous_edges = edges
        edges = intermediates.save(
            _canonicalize_edges(_compress_paths(edges, min_parents))
        )
        intermediates.free(previous_edges, min_parents)
