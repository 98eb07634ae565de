"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.scratch import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each node in an edge list to the smallest node in its connected component.

    ``input_edges_df`` must have two non-null columns of the same type. The result has the columns
    ``node`` and ``root``; nodes that are their own root are omitted.
    """
    src, dst = input_edges_df.columns
    oriented_df = input_edges_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    joined_df = lookup_join(edges_df, min_neighbour_df, ["root"], ["node"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup_join(edges_df, min_neighbour_df, ["node"], ["root"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or("points").alias("points")
    )
    return degrees_df.filter("points AND edges > 1").isEmpty()
