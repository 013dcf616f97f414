"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and even a long chain converges in a logarithmic number of steps. Each node's minimum
neighbour is aggregated and joined back from a staged table, so Spark can split the skewed rows of a high-degree node.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, count, explode, greatest, least, lit

from tidewright.sources.staging import stage, stage_for_join, stage_with_cleanup


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest reachable node. That root node itself has no row.

    ``links`` is an edge list with two non-null columns of the same orderable type.
    """
    links = stage(_canonicalise_edges(links))
    while not _is_star_forest(links):
        links = stage_with_cleanup(links.sparkSession, partial(_contract_edges, links))
    return links.withColumnRenamed("neighbour", "component")


def _contract_edges(links: DataFrame) -> DataFrame:
    symmetric_edges = links.union(links.select("neighbour", "node"))
    higher_neighbours = _with_min_neighbour(symmetric_edges).filter("neighbour > node")
    large_stars = stage(
        _canonicalise_edges(
            higher_neighbours.select("neighbour", least("node", "lowest"))
        )
    )
    return _canonicalise_edges(
        _with_min_neighbour(large_stars).select(
            explode(array("node", "neighbour")), "lowest"
        )
    )


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return links.join(
        stage_for_join(links.groupBy("node").agg(F.min("neighbour").alias("lowest"))),
        "node",
    )


def _canonicalise_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from a ``node`` to a smaller ``neighbour``, and deduplicate."""
    edges = links.toDF("one", "other").filter("one != other")
    return edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = links.select("node", lit(True).alias("goes_down")).union(
        links.select("neighbour", lit(False))
    )
    is_unconverged = (bool_or("goes_down") & (count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").count() == 0
    )
