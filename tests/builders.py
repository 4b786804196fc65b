"""Builders for small test inputs. All traffic is synthetic, including the malformed lines."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayflow import layout
from strayflow.model import ClusterModel, DistanceStats
from strayflow.sources.brokers import MESSAGE_SCHEMA

START = datetime(2025, 2, 10, 21, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def record(label=None, **fields) -> str:
    """Build a tcp/http record line. Features default to 0 unless overridden in ``fields``."""
    values = (
        dict.fromkeys(layout.FIELDS, 0)
        | {"protocol_type": "tcp", "service": "http", "flag": "SF"}
        | fields
    )
    return ",".join(map(str, [*values.values(), *([] if label is None else [label])]))


def message(
    message_id, minute=0.0, producer="1", sent=None, topic="edge_traffic", **fields
) -> tuple:
    """Build a ``MESSAGE_SCHEMA`` row from either a raw ``payload`` or individual record fields."""
    payload = fields["payload"] if "payload" in fields else record(**fields) + "\n"
    return (
        message_id,
        topic,
        producer,
        None if sent is None else at(sent),
        at(minute),
        payload,
    )


def vector(*leading_values: float) -> list[float]:
    """Build a zero-padded feature vector from the given values. The first feature is the duration."""
    return [
        *map(float, leading_values),
        *[0.0] * (layout.DIMENSIONS - len(leading_values)),
    ]


def dense_vector_line(*leading_values) -> str:
    return (
        "["
        + ",".join(
            map(
                str, [*leading_values, *[0] * (layout.DIMENSIONS - len(leading_values))]
            )
        )
        + "]"
    )


def duration_model() -> ClusterModel:
    """Build a model with weight-2 centroids at durations 0, 100, 1000 and (mean, stddev) of (5, 1), (1, 0.5), NaN."""
    stats = DistanceStats(
        np.array([2.0, 2, 0]), np.array([5, 1, np.nan]), np.array([1, 0.5, np.nan])
    )
    return ClusterModel.of([vector(0), vector(100), vector(1000)], 2.0).with_stats(
        stats
    )


def make_dataframe(spark, schema: str, rows):
    """Create a DataFrame from row tuples."""
    return spark.createDataFrame(table(schema, rows), schema)


def table(schema: str, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def messages(spark, *rows):
    return make_dataframe(spark, MESSAGE_SCHEMA, rows)


def points(spark, matrix, partitions: int = 3):
    rows = enumerate(np.asarray(matrix, float).tolist())
    return make_dataframe(
        spark, "row_id bigint, features array<double>", rows
    ).repartition(partitions)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*arrow_table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )
