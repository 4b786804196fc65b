"""Tests for properties shared by several corpus operators."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from strayflow.llm import queries
from strayflow.llm.near_duplicates import similarity_classes
from strayflow.llm.repeats import remove_repeats
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (queries.near_duplicate_classes, "sf0.01"),
        (queries.repeated_passages, "sf0.001"),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, size):
    assert_matches_sql(spark, query, data_root / size)


@pytest.mark.parametrize(
    ("operator", "figure", "expected"),
    [
        (similarity_classes, "component_id", [0, 1, 0]),
        (remove_repeats, "size(removed)", [1, 0, 1]),
        (queries.packing_manifest, "sequence_id", [0, 0, 0]),
    ],
)
def test_task_retries_preserve_results_and_only_final_checkpoint_remains(
    spark, operator, figure, expected
):
    def fail_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("planned loss")
        return texts

    docs = documents(
        spark, [generate_text(200, 0), generate_text(200, 1), generate_text(200, 0)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = operator(
        docs.withColumn("text", F.arrow_udf(fail_first_attempt, "string")("text"))
    )
    assert [
        value for _, value in sorted(result_df.selectExpr("doc_id", figure).collect())
    ] == expected
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
