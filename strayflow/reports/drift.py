"""Reports on data drift from the training baseline and on changes between model versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.clock import HOUR, window_start
from strayflow.functions.numeric import most_frequent
from strayflow.model import NOISE_FLOOR, ClusterModel
from strayflow.operators.bounded import create_cluster_df
from strayflow.operators.features import compute_feature_moments
from strayflow.operators.totals import cluster_totals


def population_drift(
    scored: DataFrame, history_vectors: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compare each cluster's hourly share of messages with its historical share.

    ``hour_drift`` is the total variation distance between the two distributions, from 0 to 1.
    """
    history_counts = cluster_totals(history_vectors, model).records
    history_shares = (
        history_counts / history_counts.sum()
        if history_counts.any()
        else [None] * model.size
    )
    baseline = create_cluster_df(
        scored.sparkSession, model, "history_share double", history_shares
    )

    counts = scored.groupBy(
        window_start("received_at", HOUR).alias("hour_start"), "cluster_id"
    ).count()
    # Each hourly map has at most one entry per cluster. Look up every cluster id to include clusters with no records.
    hourly_counts = counts.groupBy("hour_start").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster_id", "count"))).alias(
            "counts"
        ),
        F.sum("count").alias("total"),
    )
    share_diff = F.abs(F.col("live_share") - F.col("history_share"))
    return (
        hourly_counts.withColumn("cluster_id", F.explode(F.lit(model.cluster_ids)))
        .withColumn("records", F.zeroifnull(F.try_element_at("counts", "cluster_id")))
        .withColumn("live_share", F.col("records") / F.col("total"))
        .join(F.broadcast(baseline), "cluster_id")
        .withColumn(
            "hour_drift", F.sum(share_diff).over(Window.partitionBy("hour_start")) / 2
        )
        .select(
            "hour_start",
            "cluster_id",
            "records",
            "live_share",
            "history_share",
            "hour_drift",
        )
    )


def feature_drift(
    records: DataFrame,
    history_vectors: DataFrame,
    feature_names: Sequence[str] = layout.FEATURES,
) -> DataFrame:
    """Compare each feature's hourly mean with its historical mean.

    ``shift`` is the difference in historical standard deviations; null if that deviation is below ``NOISE_FLOOR``.
    """
    live_stats = compute_feature_moments(
        records.withColumn("hour_start", window_start("received_at", HOUR)),
        ["hour_start"],
    )
    baseline = compute_feature_moments(history_vectors).selectExpr(
        "place", "mean AS history_mean", "stddev AS spread"
    )
    shift = F.when(
        F.col("spread") >= NOISE_FLOOR,
        (F.col("mean") - F.col("history_mean")) / F.col("spread"),
    )
    return live_stats.join(baseline, "place", "left").select(
        "hour_start",
        F.get(F.lit(list(feature_names)), "place").alias("feature"),
        "records",
        F.col("mean").alias("live_mean"),
        "history_mean",
        shift.alias("shift"),
    )


def delivery_fit(classified: DataFrame, model: ClusterModel) -> DataFrame:
    """Report data quality, model fit and cluster coverage for each delivery of validated and classified lines.

    ``uncovered_weight`` is the share of the model's weight in clusters with no assigned vectors. At decay 0,
    training on the delivery discards all of that weight.
    """
    weights = F.broadcast(create_cluster_df(classified.sparkSession, model))
    conditions = {
        "vectors": F.col("well_formed"),
        "rejected": ~F.col("well_formed"),
        "anomalies": verdicts.is_anomalous(),
    }
    cluster_stats = classified.groupBy("delivery_no", "cluster_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        F.sum("distance").alias("total"),
    )
    covered_share = F.try_divide(
        F.zeroifnull(F.sum("weight")), F.lit(float(model.weights.sum()))
    )
    return (
        cluster_stats.join(weights, "cluster_id", "left")
        .groupBy("delivery_no")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.try_divide(F.sum("total"), F.sum("vectors")).alias("mean_distance"),
            F.count("cluster_id").alias("used_clusters"),
            (1 - covered_share).alias("uncovered_weight"),
        )
    )


def cluster_succession(scored: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Summarize cluster reassignments between consecutive ``versions``, given one entry in ``scores`` per version.

    Cluster ids are not stable across models. ``successor_id`` is the cluster that receives the most
    records, ``kept_share`` is its share of them, and ``successors`` counts the clusters that receive any.
    """
    version_array = F.lit(list(versions)).cast("array<bigint>")
    transitions = (
        scored.select(
            "scores", F.posexplode("scores.cluster_id").alias("place", "cluster_id")
        )
        .filter(F.col("place") < len(versions) - 1)
        .groupBy(
            F.get(version_array, "place").alias("model_version"),
            "cluster_id",
            F.get(version_array, F.col("place") + 1).alias("next_version"),
            F.get("scores", F.col("place") + 1)["cluster_id"].alias("next_id"),
        )
        .count()
    )
    return transitions.groupBy("model_version", "cluster_id", "next_version").agg(
        F.sum("count").alias("records"),
        most_frequent("next_id", F.col("count")).alias("successor_id"),
        (F.max("count") / F.sum("count")).alias("kept_share"),
        F.count("*").alias("successors"),
    )
