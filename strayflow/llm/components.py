"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm.frames import CheckpointStore


def connected_components(
    pairs_df: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its component, given edges between ``left`` and ``right``.

    Roots have no row of their own. Only minima are aggregated, so a high-degree node does not overload any task.
    """
    edges_df = pairs_df.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges_df = checkpoints.table(
        edges_df.filter(F.col("node") != F.col("root")).distinct()
    )
    # Materialise the minima, because Spark splits a skewed join only if neither side is an aggregate.
    while not (
        non_star_df := checkpoints.table(_find_non_star_nodes(edges_df))
    ).isEmpty():
        large_star_df = edges_df.join(
            non_star_df.withColumnRenamed("node", "root"), "root", "left"
        )
        edges_df = checkpoints.table(
            large_star_df.select("node", F.coalesce("least", "root").alias("root"))
        )
        min_roots_df = checkpoints.table(
            edges_df.groupBy("node").agg(F.min("root").alias("least"))
        )
        source_node = (
            F.when(F.col("root") == F.col("least"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("node")
        )
        edges_df = checkpoints.table(
            edges_df.join(min_roots_df, "node")
            .select(source_node, F.col("least").alias("root"))
            .distinct()
        )
    return edges_df


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with an outgoing edge and degree above 1, with their minimum neighbour as ``least``.

    The result is empty once every component is a star.
    """
    endpoints_df = edges_df.union(edges_df.select("root", F.lit(None)))
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("edges")
    )
    return nodes_df.filter("least IS NOT NULL AND edges > 1").drop("edges")
