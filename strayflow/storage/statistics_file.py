"""The headerless ``id,mean,stddev`` file that a detector takes its thresholds from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions.numeric import is_finite
from strayflow.operators.statistics import format_statistics_line
from strayflow.storage.tables import current_version, table_versions


def read_statistics_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from a plain statistics file or the latest version published at ``location``."""
    text_df = spark.read.text(current_version(spark, location), wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return text_df.select(F.posexplode(lines).alias("line_no", "line"))


def publish_statistics(statistics_df: DataFrame, location: str) -> None:
    """Atomically publish a new version with one line per cluster that has finite statistics."""
    finite_df = statistics_df.filter(
        is_finite(F.col("mean_distance")) & is_finite(F.col("stddev_distance"))
    )
    # One line per cluster is small enough for a single file, which is easy to inspect and diff.
    lines_df = (
        finite_df.repartition(1)
        .sortWithinPartitions("cluster_id")
        .select(format_statistics_line())
    )
    versions = table_versions(statistics_df.sparkSession, location)
    versions.save(versions.next_number(), lines_df.write.format("text"))
