"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest chain, and no iteration increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from starloom.operators.joins import lookup, union_all
from starloom.scratch import stage


def link_by_shared_value(nodes: DataFrame, value_column: str) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node with the same ``value_column``."""
    roots = nodes.groupBy(value_column).agg(F.min("node").alias("root"))
    edges = lookup(nodes, roots, value_column, "inner").select("node", "root")
    return edges.where(col("node") != col("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a ``(node, root)`` edge list to the minimum node of its component.

    The minimum nodes themselves appear only in the ``root`` column.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = stage(edges.where(col("node") != col("root")).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one.

    Relies on edges always pointing from the larger node to the smaller.
    """
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _least_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _least_neighbours(edges), "node", "inner")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = union_all(
        [
            edges.select("node", lit(1).alias("down")),
            edges.select(col("root").alias("node"), lit(0).alias("down")),
        ]
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.sum("down") > 0) & (count("*") > 1)).alias("is_inner")
    )
    return nodes.where("is_inner").isEmpty()
