"""Classify stored traffic and maintain the verdict tables and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.model import ClusterModel
from strayflow.operators.measures import nearest_center
from strayflow.operators.parsing import (
    RECORD_ERROR_COLUMNS,
    diagnose_records,
    parse_records,
    validate_records,
)
from strayflow.operators.partitions import cached
from strayflow.operators.scoring import classify, deduplicate_messages
from strayflow.sinks.screened import ValidationResult, write_with_quarantine
from strayflow.sources.model_choice import (
    ModelChoice,
    Scorer,
    apply_scorers,
    fixed_model,
)
from strayflow.storage.model_store import ModelVersion
from strayflow.storage.tables import UpsertTable, replace_table


def classify_lines(
    lines: DataFrame,
    model: ClusterModel,
    location: str,
    multiplier: float = 0.0,
    strict: bool = False,
) -> ValidationResult:
    """Classify each record ``line`` and overwrite the table at ``location`` with the verdicts and rejected rows."""
    validated_df = validate_records(
        lines, "line", layout.ROUTING_FIELDS, nearest_center(model)
    )
    classified_df = classify(diagnose_records(validated_df), multiplier).select(
        "*", verdicts.channel()
    )
    source_columns = [name for name in lines.columns if name != "line"]
    accepted_columns = [
        *source_columns,
        "channel",
        "cluster_id",
        "distance",
        "threshold",
        "verdict",
    ]
    return write_with_quarantine(
        classified_df,
        location,
        accepted_columns,
        [*source_columns, *RECORD_ERROR_COLUMNS],
        strict,
    )


def store_verdicts(classified_df: DataFrame, location: str) -> DataFrame:
    """Overwrite a verdict table, sorting each file by protocol and service to enable data skipping."""
    verdicts_df = classified_df.select(
        "message_id", "received_at", *layout.ROUTING_FIELDS, "verdict"
    )
    return replace_table(
        verdicts_df.sortWithinPartitions(*layout.ROUTING_FIELDS), location
    )


def compact_archive(
    archive_df: DataFrame, batch_column: str, location: str
) -> DataFrame:
    """Aggregate ``archive_line`` rows into a table of ``records`` counts per batch, protocol, service and verdict."""
    counts_df = archive_df.groupBy(batch_column, "archive_line").agg(
        F.count("*").alias("records")
    )
    parsed_df = counts_df.withColumns(
        verdicts.parse_archive_line_fields("archive_line")
    )
    return replace_table(
        parsed_df.select(batch_column, *layout.ROUTING_FIELDS, "verdict", "records"),
        location,
    )


class VerdictTable:
    """A table with one row per message, holding its verdict at ingestion and its verdict from the latest model."""

    _SCHEMA = "message_id bigint, first_version bigint, first_verdict string, model_version bigint, verdict string"

    def __init__(
        self, spark: SparkSession, location: str, multiplier: float = 0.0
    ) -> None:
        self._table = UpsertTable(spark, location, self._SCHEMA, ["message_id"])
        self._multiplier = multiplier

    def read(self) -> DataFrame:
        return self._table.read()

    def record(self, messages: DataFrame, model: ModelChoice) -> None:
        """Score and insert messages not yet in the table, skipping those for which ``model`` has no version."""
        new_df = self._judge(_exclude_processed(messages, self.read()), model).dropna(
            subset="model_version"
        )
        self._table.upsert(
            new_df.withColumns(
                {
                    "first_version": new_df["model_version"],
                    "first_verdict": new_df["verdict"],
                }
            )
        )

    def rescore(self, messages: DataFrame, release: ModelVersion | None) -> None:
        """Update rows scored by an older model version and insert messages that were never scored.

        Only those messages are scored, and first verdicts are preserved. Changes are applied in one atomic upsert,
        after which the table is compacted. The operation is idempotent.
        """
        existing_df = self.read()
        if release is None:
            verdicts_df = deduplicate_messages(
                parse_records(
                    _exclude_processed(messages, existing_df), "payload", fields=()
                )
            ).selectExpr(
                "message_id", "bigint(NULL) AS model_version", "string(NULL) AS verdict"
            )
        else:
            stale_df = _exclude_processed(
                messages, existing_df.filter(F.col("model_version") >= release.number)
            )
            verdicts_df = self._judge(
                stale_df, fixed_model(release.model, release.number)
            )
        with cached(
            verdicts_df.join(
                existing_df.drop("model_version", "verdict"), "message_id", "left"
            )
        ) as changes_df:
            if changes_df.count():
                self._table.upsert(changes_df)
                self._table.compact()

    def _judge(self, messages: DataFrame, model: ModelChoice) -> DataFrame:
        def classify_subset(subset_df: DataFrame, scorer: Scorer) -> DataFrame:
            classified_df = classify(
                parse_records(subset_df, "payload", (), scorer.measure),
                self._multiplier,
            )
            return classified_df.select(
                "message_id",
                scorer.model_version.cast("bigint").alias("model_version"),
                "verdict",
            )

        return apply_scorers(messages, model(messages), classify_subset).distinct()


def _exclude_processed(messages: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Drop already processed messages. If there are none, skip the anti-join to avoid shuffling payloads."""
    return (
        messages
        if processed_df.isEmpty()
        else messages.join(processed_df, "message_id", "left_anti")
    )
