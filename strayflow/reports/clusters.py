"""Cluster reports: threshold coverage, traffic profiles, label purity, separation and feature contributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.numeric import most_frequent, clamped_mean, zero_below_floor
from strayflow.model import ClusterModel
from strayflow.operators.bounded import create_cluster_df, collect_bounded, lookup_join
from strayflow.operators.measures import two_nearest_centers

_CONSTANT_FEATURE_STDDEV = 1e-9


def threshold_coverage(
    classified: DataFrame, model: ClusterModel, statistics: DataFrame
) -> DataFrame:
    """Return each cluster's ``status``, stored mean distance, and mean distance in the classified records.

    The status is ``orphan`` for statistics without a centre, ``idle`` for a centre without records,
    ``unjudged`` for records without statistics, and otherwise ``judged``.
    """
    centers = create_cluster_df(classified.sparkSession, model).select(
        "cluster_id", "weight"
    )
    stored_stats = statistics.select(
        "cluster_id", F.col("mean_distance").alias("stored_mean")
    )
    live_stats = classified.groupBy("cluster_id").agg(
        *verdicts.verdict_counts(), F.avg("distance").alias("live_mean")
    )
    status = (
        F.when(F.col("weight").isNull(), "orphan")
        .when(F.col("records") == 0, "idle")
        .when(F.col("stored_mean").isNull(), "unjudged")
        .otherwise("judged")
    )
    return (
        centers.join(stored_stats, "cluster_id", "full")
        .join(live_stats, "cluster_id", "left")
        .fillna(0, ["records", "anomalies"])
        .select(
            "cluster_id",
            status.alias("status"),
            "records",
            "stored_mean",
            "live_mean",
            "anomalies",
        )
    )


def traffic_profiles(scored: DataFrame) -> DataFrame:
    """Return each cluster's record count, distinct producer and channel counts, top channel and bytes per direction."""
    is_channel_group = F.col("channel").isNotNull()
    channel_records = F.when(is_channel_group, F.col("count"))
    byte_columns = ("src_bytes", "dst_bytes")
    subtotals = (
        scored.select("*", verdicts.channel())
        .groupingSets(
            [("cluster_id", "channel"), ("cluster_id", "producer_key")],
            "cluster_id",
            "channel",
            "producer_key",
        )
        .agg(
            F.count("*").alias("count"),
            *(F.sum(name).alias(name) for name in byte_columns),
        )
    )
    return subtotals.groupBy("cluster_id").agg(
        F.sum(channel_records).alias("records"),
        F.count("producer_key").alias("producers"),
        F.count("channel").alias("channels"),
        most_frequent("channel", F.zeroifnull(channel_records)).alias("top_channel"),
        F.max(channel_records).alias("top_channel_records"),
        *(
            F.sum(F.when(is_channel_group, F.col(name))).alias(name)
            for name in byte_columns
        ),
    )


def label_purity(scored: DataFrame) -> DataFrame:
    """Return the most frequent label, its share and the label entropy in bits for each cluster with labelled rows."""
    label_counts = (
        scored.dropna(subset=layout.LABEL).groupBy("cluster_id", layout.LABEL).count()
    )
    count, total = F.col("count"), F.sum("count")
    entropy = F.log2(total) - F.sum(count * F.log2(count)) / total
    return label_counts.groupBy("cluster_id").agg(
        total.alias("records"),
        F.count("*").alias("label_count"),
        most_frequent(layout.LABEL, count).alias("top_label"),
        (F.max(count) / total).alias("purity"),
        F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
    )


def predict_labels(scored: DataFrame, purity: DataFrame, id_column: str) -> DataFrame:
    """Join each scored row to its cluster's top label, support and confidence from a ``label_purity`` table."""
    labels = purity.selectExpr(
        "cluster_id",
        "top_label AS predicted_label",
        "records AS support",
        "purity AS confidence",
    )
    labelled = lookup_join(
        scored.select(id_column, "cluster_id"),
        labels,
        ["cluster_id"],
        "left",
        id_column,
    )
    return labelled.fillna(0, ["support"]).select(id_column, *labels.columns)


def separation(
    vectors: DataFrame, model: ClusterModel, borderline_margin: float = 0.05
) -> DataFrame:
    """Return each cluster's mean margin, borderline row count and most frequent second-nearest cluster.

    A row's margin is its simplified silhouette ``(b - a) / b``, for distances ``a <= b`` to its two nearest centres.
    """
    with_neighbors = two_nearest_centers(model).add_to(
        vectors.filter(F.lit(model.size > 1))
    )
    margin = F.zeroifnull(
        F.try_divide(
            F.col("neighbor_distance") - F.col("distance"), "neighbor_distance"
        )
    )
    pair_stats = with_neighbors.groupBy("cluster_id", "neighbor_id").agg(
        F.count("*").alias("count"),
        F.sum(margin).alias("margins"),
        F.count_if(margin < borderline_margin).alias("borderline"),
    )
    return pair_stats.groupBy("cluster_id").agg(
        F.sum("count").alias("records"),
        (F.sum("margins") / F.sum("count")).alias("mean_margin"),
        F.sum("borderline").alias("borderline"),
        most_frequent("neighbor_id", F.col("count")).alias("neighbor_id"),
        F.max("count").alias("neighbor_records"),
    )


def feature_contributions(
    scored: DataFrame,
    model: ClusterModel,
    feature_names: Sequence[str] = layout.FEATURES,
) -> DataFrame:
    """Return each feature's range, mean, standard deviation and share of the total squared distance to the centres."""
    if model.scaling is not None:
        raise ValueError(
            "feature shares compare raw features, so they need a model without scaling"
        )
    spark = scored.sparkSession
    feature_values = scored.join(
        F.broadcast(create_cluster_df(spark, model)), "cluster_id"
    ).select("center", F.posexplode("features").alias("feature_index", "value"))
    residual = F.col("value") - F.get("center", "feature_index")
    feature_stats = feature_values.groupBy("feature_index").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        clamped_mean("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
        F.sum(residual * residual).alias("squares"),
    )
    stats_table = collect_bounded(feature_stats, model.dimensions, "features")
    share = F.try_divide(
        "squares", F.lit(float(sum(stats_table["squares"].to_pylist())))
    )
    return (
        spark.createDataFrame(stats_table, feature_stats.schema)
        .withColumns(zero_below_floor("stddev_value", floor=_CONSTANT_FEATURE_STDDEV))
        .select(
            F.get(F.lit(list(feature_names)), "feature_index").alias("feature"),
            "*",
            share.alias("distance_share"),
        )
        .drop("squares")
    )
