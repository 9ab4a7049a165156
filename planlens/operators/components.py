"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Neighbours are reduced by aggregation, so a high-degree node's edges are
never collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.operators.keyed import join_null_safe
from planlens.storage import measured


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``edges`` has the endpoint columns ``a`` and ``b``. Each group of ``group_cols`` is treated as a
    separate graph.
    """
    current_edges = measured(_orient_edges(edges, group_cols))
    while not _min_neighbours(current_edges, group_cols).filter("unsettled").isEmpty():
        current_edges = measured(
            _small_star(_large_star(current_edges, group_cols), group_cols)
        )
    return current_edges.select(
        *group_cols, F.col("a").alias("node"), F.col("b").alias("root")
    )


def _orient_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``lowest`` neighbour of each node ``b`` that has a smaller neighbour.

    The graph has converged to stars once no such node has more than one edge (``unsettled``).
    """
    adjacency = edges.select(
        *group_cols, F.stack(F.lit(2), "a", "b", "b", "a").alias("b", "neighbour")
    )
    return (
        adjacency.groupBy(*group_cols, "b")
        .agg(F.min("neighbour").alias("lowest"), (F.count("*") > 1).alias("unsettled"))
        .filter(F.col("lowest") < F.col("b"))
    )


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_null_safe(
        edges, _min_neighbours(edges, group_cols), (*group_cols, "b"), "left"
    )
    return joined.select(*group_cols, "a", F.coalesce("lowest", "b").alias("b"))


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*group_cols, "a").agg(F.min("b").alias("lowest"))
    source = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    joined = join_null_safe(edges, min_neighbours, (*group_cols, "a"))
    return joined.select(
        *group_cols, source.alias("a"), F.col("lowest").alias("b")
    ).distinct()
