"""Connected components using the large-star/small-star algorithm of Kiveris et al.

Each step needs only a node's minimum neighbour, so no task holds a full adjacency list. The minima
are materialised before the join, which lets Spark split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from foldspar.llm.corpus import Materialiser


def connected_components(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Map each non-isolated ``node`` to its ``root``, the smallest node in its component."""
    edges = materialise(_orient_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        large_star = _with_min_neighbour(symmetric_edges, materialise).filter(
            col("other") > col("node")
        )
        small_star = _with_min_neighbour(
            materialise(_orient_edges(large_star.select("other", "least"))), materialise
        )
        edges = materialise(
            _orient_edges(small_star.select(explode(array("node", "other")), "least"))
        )
    roots = edges.select("other").distinct().select("other", "other")
    return edges.union(roots).toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    return (
        pairs.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "other")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return edges.join(materialise(min_neighbours), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single, smaller neighbour or only larger ones."""
    endpoints = edges.select("node", lit(1).alias("down")).union(
        edges.select("other", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), count("*").alias("edges")
    )
    return not degrees.filter((col("down") == 1) & (col("edges") > 1)).count()
