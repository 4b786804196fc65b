"""Text sinks for batch jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.functions.clock import window_start
from strayflow.storage.folders import NumberedFolders
from strayflow.storage.tables import table_versions

DEFAULT_CHUNK_LINES = 20_000_000


def export_chunks(
    lines: DataFrame,
    location: str,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``line`` as text files of at most ``chunk_lines`` lines, and return the new output folder."""
    if chunk_lines < 1:
        raise ValueError(f"a chunk must hold at least one line, not {chunk_lines}")
    versions = table_versions(lines.sparkSession, location)
    writer = (
        lines.select("line", *partition_by)
        .write.format("text")
        .partitionBy(*partition_by)
    )
    return str(
        versions.save(
            versions.next_number(), writer.option("maxRecordsPerFile", chunk_lines)
        )
    )


class SlotArchive:
    """Text archive of verdicts, partitioned by UTC time slot: ``revision=<n>/slot=<epoch seconds>``.

    Each write creates a new revision. On read, its slots supersede the same slots in earlier revisions;
    all other slots are unaffected.
    """

    def __init__(
        self, spark: SparkSession, location: str, slot_duration: timedelta
    ) -> None:
        self._spark, self._slot = spark, slot_duration
        self._revisions = NumberedFolders(spark, location, "revision")

    def write(self, verdicts_df: DataFrame) -> None:
        """Archive verdicts, partitioned by the time slot of ``received_at``. Empty slots get no folder."""
        slot = F.unix_seconds(window_start("received_at", self._slot)).alias("slot")
        # Rebalance so that a small slot produces one file and a skewed slot is split across tasks.
        lines = verdicts_df.select(verdicts.archive_line(), slot).hint(
            "rebalance", "slot"
        )
        self._revisions.save(
            self._revisions.next_number(),
            lines.write.format("text").partitionBy("slot"),
        )

    def read(self) -> DataFrame:
        """Read ``batch_start`` and ``archive_line`` from the latest revision of each slot."""
        dfs, seen = [], set()
        for revision in reversed(self._revisions.numbers() or [0]):
            slot_folders = NumberedFolders(
                self._spark, str(self._revisions.path(revision)), "slot"
            )
            slots = set(slot_folders.numbers())
            dfs.append(
                slot_folders.read(
                    "archive_line string",
                    sorted(slots - seen) if slots & seen else None,
                    "text",
                )
            )
            seen |= slots
        lines = reduce(DataFrame.union, dfs)
        return lines.select(
            F.timestamp_seconds("slot").alias("batch_start"), "archive_line"
        )
