"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from starloom.operators.groups import with_group_aggregates
from starloom.runtime.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialise(edges.filter("node <> root").distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], lowest=F.min("neighbour")
    )
    larger_df = neighbours_df.filter("neighbour > node")
    return larger_df.selectExpr(
        "neighbour AS node", "least(node, lowest) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(edges, ["node"], lowest=F.min("root"))
    return neighbours_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star: a node with a smaller neighbour has no other edge."""
    is_unconverged = (count("*") > 1) & (F.min("neighbour") < col("node"))
    nodes = (
        _symmetrise_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
