"""Expressions for verdicts and their channel names, messages and archive lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strayflow import layout

NORMAL = "normal"
ANOMALOUS = "anomalous"


def threshold(multiplier: Column | float) -> Column:
    """Return ``mean_distance + multiplier * stddev_distance``, or null for a cluster without statistics."""
    return F.col("mean_distance") + F.col("stddev_distance") * multiplier


def exceeds_threshold(
    distance: Column, max_distance: Column, tolerance: float = 0.0
) -> Column:
    """Check whether ``distance`` exceeds ``max_distance`` by more than ``tolerance``; false if either is null."""
    return F.coalesce(distance > max_distance + tolerance, F.lit(False))


def is_anomalous() -> Column:
    return F.expr(f"verdict = '{ANOMALOUS}'")


def lacks_threshold() -> Column:
    """Check whether a record defaulted to normal because its cluster has no threshold."""
    return F.isnull("threshold")


def is_attack() -> Column:
    """Check whether a record has a label other than normal; null for unlabelled records."""
    return F.col(layout.LABEL) != layout.NORMAL_LABEL


def verdict_counts(unjudged: bool = False) -> list[Column]:
    """Return count aggregates for classified rows: ``records``, ``anomalies`` and optionally ``unjudged``."""
    counts = [
        F.count("*").alias("records"),
        F.count_if(is_anomalous()).alias("anomalies"),
    ]
    return (
        [*counts, F.count_if(lacks_threshold()).alias("unjudged")]
        if unjudged
        else counts
    )


def last_anomaly_at() -> Column:
    """Return an aggregate for the latest anomaly's ``received_at``; null if there are no anomalies."""
    return F.max(F.when(is_anomalous(), F.col("received_at"))).alias("last_anomaly_at")


def channel() -> Column:
    """Build a record's pub/sub channel name, such as ``tcp.http``."""
    return F.expr("protocol_type || '.' || service AS channel")


def message() -> Column:
    """The text published for a record, such as ``tcp,http,normal``."""
    return F.expr("protocol_type || ',' || service || ',' || verdict AS message")


def archive_line() -> Column:
    """The line archived for a record, such as ``(normal,(tcp,http))``."""
    return F.expr(
        "'(' || verdict || ',(' || protocol_type || ',' || service || '))' AS archive_line"
    )


def parse_message_fields(text: Column | str) -> dict[str, Column]:
    """Parse ``protocol_type``, ``service`` and ``verdict`` from a message."""
    return dict(zip(("protocol_type", "service", "verdict"), _split_three_fields(text)))


def parse_archive_line_fields(text: Column | str) -> dict[str, Column]:
    """Parse ``protocol_type``, ``service`` and ``verdict`` from an archive line.

    Values may contain parentheses but never commas, so the enclosing parentheses are stripped by position.
    """
    verdict, protocol_type, service = _split_three_fields(text)
    return {
        "protocol_type": F.substr(protocol_type, F.lit(2)),
        "service": F.left(service, F.length(service) - 2),
        "verdict": F.substr(verdict, F.lit(2)),
    }


def _split_three_fields(text: Column | str) -> tuple[Column, Column, Column]:
    return (
        F.substring_index(text, ",", 1),
        F.substring_index(F.substring_index(text, ",", 2), ",", -1),
        F.substring_index(text, ",", -1),
    )
