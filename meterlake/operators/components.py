"""Connected components of a graph represented as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a
component's size rather than with its diameter, and the edge count never increases. Neighbours are
only aggregated and joined, never collected into lists, and the edges of high-degree nodes are
spread across tasks to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import proportional_lookup
from meterlake.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` holds the non-null endpoint IDs in the columns `one` and `other`. The non-null `scope`
    columns partition the edges into independent graphs.
    """
    oriented_edges = edges.filter(F.col("one") != F.col("other")).select(
        *scope,
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("root")
    )
    scratch = Scratch(edges.sparkSession)
    graph = scratch.keep(oriented_edges.distinct())
    while not _is_star_forest(graph, scope):
        with scratch as prev_scratch:
            scratch = Scratch(edges.sparkSession)
            graph = scratch.keep(
                _small_star(prev_scratch.keep(_large_star(graph, scope)), scope)
            )
    return graph


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _with_min_neighbour(edges, scope, of="root")
    return joined.select(*scope, "node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, scope, of="node")
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        *scope, node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str], of: str) -> DataFrame:
    min_neighbours = edges.groupBy(*scope, F.col("node").alias(of)).agg(
        F.min("root").alias("smallest")
    )
    return proportional_lookup(
        edges, min_neighbours, [*scope, of], spread_by=["node", "root"]
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot(list(scope), ["node", "root"], "end", "id")
    return (
        endpoints.groupBy(*scope, "id")
        .agg(
            (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )
