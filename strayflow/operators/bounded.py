"""Small-table utilities that centralize collects and broadcasts, guarding each with a size check."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayflow.model import ClusterModel

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 << 20
_NUM_SALTS = 16


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table. Raise ValueError instead of truncating if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local columnar data. NaN is converted to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(spark_schema).types
    arrays = [
        pa.array(list(values), dtype, from_pandas=True)
        for values, dtype in zip(columns, arrow_types, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, spark_schema.names), spark_schema)


def create_cluster_df(
    spark: SparkSession, model: ClusterModel, schema: str = "", *columns: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per cluster: ``cluster_id``, ``center``, ``weight`` and any extra ``columns``.

    Model size is validated at construction, so the result is safe to broadcast.
    """
    schema = ", ".join(
        filter(None, ["cluster_id bigint, center array<double>, weight double", schema])
    )
    return create_local_df(
        spark, schema, [model.cluster_ids, model.centers, model.weights, *columns]
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join a large DataFrame to a ``lookup`` table that is usually small.

    A lookup within the size limits is broadcast to avoid shuffling ``rows``. Larger ones fall back to ``salted_join``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    local_lookup = _collect_if_small(lookup)
    if local_lookup is None:
        return salted_join(rows, lookup, join_keys, how, row_id)
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(local_lookup, lookup.schema)),
        list(join_keys),
        how,
    )


def _collect_if_small(lookup: DataFrame) -> pa.Table | None:
    """Collect ``lookup``, or return None if it exceeds the broadcast limits. Oversized rows are fetched as nulls."""
    row = F.struct(lookup["*"]).cast(lookup.schema.toNullable())
    within_size_limit = (
        F.octet_length(F.to_json(row)) <= MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS
    )
    [collected] = (
        lookup.limit(MAX_BROADCAST_ROWS + 1)
        .select(F.when(within_size_limit, row).alias("row"))
        .toArrow()
        .columns
    )
    if (
        len(collected) > MAX_BROADCAST_ROWS
        or collected.null_count
        or collected.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return pa.table(collected.flatten(), lookup.columns)


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Run a sort-merge join, salting by a hash of ``row_id`` to spread each join key across partitions.

    Salting mitigates skew from hot keys. Adaptive query execution splits any partitions that are still too large.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(_NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
