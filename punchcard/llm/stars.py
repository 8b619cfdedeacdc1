"""Connected components by star contraction (Kiveris et al., 2014), using only DataFrame functions.

Each step needs only a node's minimum neighbour, which supports partial aggregation. No task
collects a full adjacency list, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from punchcard.sources.storage import stage


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return an edge from each component's minimum node ``a`` to each of its other nodes ``b``.

    The input edges must already be materialised and satisfy ``a < b``.
    """
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("b").agg(F.min("a")).toDF("a", "lowest")
    return (
        edges.join(min_neighbours, "a", "left")
        .selectExpr("coalesce(lowest, a) AS a", "b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("b").agg(F.min("a").alias("lowest"))
    return (
        edges.join(min_neighbours, "b")
        .selectExpr("lowest AS a", "if(a = lowest, b, a) AS b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("is_higher", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_higher").alias("is_higher"), count("*").alias("n")
    )
    return degrees.where("is_higher = 1 AND n > 1").isEmpty()
