"""Triage reports that rank, explain and cluster anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.draws import uniform
from strayflow.model import ClusterModel
from strayflow.operators.bounded import create_cluster_df
from strayflow.operators.features import signed_log
from strayflow.operators.kmeans import learn_model
from strayflow.operators.measures import nearest_center_where
from strayflow.operators.parsing import parse_records
from strayflow.operators.scoring import classify, score_vectors
from strayflow.storage.scratch import materialize


def worst_per_channel(anomalies: DataFrame, top_n: int) -> DataFrame:
    """Return each channel's ``top_n`` anomalies by distance above the threshold, with a 1-based ``rank_no``.

    Spark also applies the rank limit before the shuffle, so even a high-volume channel shuffles few rows per task.
    """
    excess_distance = F.col("distance") - F.col("threshold")
    rank = F.row_number().over(
        Window.partitionBy("channel").orderBy(excess_distance.desc(), "message_id")
    )
    columns = ("message_id", "cluster_id", "distance", "threshold")
    ranked = anomalies.select(verdicts.channel(), *columns).select(
        "channel", rank.alias("rank_no"), *columns
    )
    return ranked.filter(F.col("rank_no") <= top_n)


def top_deviating_features(
    anomalies: DataFrame,
    model: ClusterModel,
    top_n: int,
    feature_names: Sequence[str] = layout.FEATURES,
) -> DataFrame:
    """Return each scored message's ``top_n`` features by deviation from its centre, breaking ties by lowest index."""
    if model.scaling is not None:
        raise ValueError(
            "explanations compare raw features, so they need a model without scaling"
        )
    centers = F.broadcast(create_cluster_df(anomalies.sparkSession, model))
    sort_keys = F.expr(
        "transform(features, (value, place) -> struct(-abs(value - center[place]) AS gap, place))"
    )
    top_features = F.posexplode(
        F.slice(F.sort_array(sort_keys), 1, top_n)["place"]
    ).alias("rank", "place")
    observed = F.get("features", "place")
    expected = F.get("center", "place")
    return (
        anomalies.join(centers, "cluster_id")
        .select("*", top_features)
        .select(
            "message_id",
            (F.col("rank") + 1).alias("rank_no"),
            F.get(F.lit(list(feature_names)), "place").alias("feature"),
            observed.alias("observed"),
            expected.alias("expected"),
            (F.try_divide(observed - expected, "distance") ** 2).alias(
                "distance_share"
            ),
        )
    )


def cluster_anomalies(anomalies: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster anomalies on log-scaled features, so that they group by event type rather than magnitude."""
    vectors = anomalies.select(
        "message_id", verdicts.channel(), signed_log("features").alias("features")
    )
    vectors = materialize(vectors, "anomalies")
    clustered = score_vectors(
        vectors,
        learn_model(vectors, layout.DIMENSIONS, num_clusters, seed, iterations=1),
    )
    return clustered.select(
        "message_id", "channel", F.col("cluster_id").cast("int").alias("group_no")
    )


def estimate_anomaly_rates(
    messages: DataFrame,
    model: ClusterModel,
    fraction: float,
    seed: int,
    multiplier: float = 0.0,
) -> DataFrame:
    """Return each topic's well-formed ``records`` count, ``sampled`` count and sample ``anomaly_rate``.

    ``messages`` must be read directly from Parquet. Rows, including redeliveries, are sampled independently by message
    id, file name and row index, so the sample does not depend on file splits. Only sampled rows are scored.
    """
    random_value = uniform(
        seed, "message_id", "_metadata.file_name", "_metadata.row_index"
    )
    with_sample_flag = messages.withColumn("drawn", random_value < fraction)
    classified = classify(
        parse_records(
            with_sample_flag, "payload", (), nearest_center_where(model, F.col("drawn"))
        ),
        multiplier,
    )
    return classified.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count_if("drawn").alias("sampled"),
        F.try_divide(F.count_if(verdicts.is_anomalous()), F.count_if("drawn")).alias(
            "anomaly_rate"
        ),
    )
