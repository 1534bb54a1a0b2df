"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and long
chains converge in a few iterations rather than one iteration per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.scaling.scratch import materialize_as_parquet


def connected_components(node_pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each `node` to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = node_pairs_df.columns
    edges_df = node_pairs_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize_as_parquet(edges_df.filter("node <> root").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize_as_parquet(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    # Materialize first: AQE splits a skewed root key only if both sides of the join come from a plain shuffle.
    min_neighbours_df = materialize_as_parquet(
        _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    )
    return (
        edges_df.join(min_neighbours_df, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "points"
        )
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
