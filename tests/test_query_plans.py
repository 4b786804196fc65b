"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from strayflow.functions import verdicts
from strayflow.operators.augment import augment_lines, format_records
from strayflow.plans.catalog import all_queries
from strayflow.plans.inputs import Inputs

QUERIES = all_queries()


@pytest.fixture
def data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_classification_uses_single_arrow_eval_without_shuffle(spark, data, explain):
    anomalies_df = (
        Inputs(spark, data)
        .judged_messages(2)
        .filter(verdicts.is_anomalous())
        .filter("topic = 'lab_traffic'")
    )
    plan = explain(anomalies_df.select("message_id", "distance"))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(topic,lab_traffic)" in plan
    assert "ReadSchema: struct<message_id:bigint,topic:string,payload:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "cluster_population_drift",
        "cluster_traffic_profiles",
        "compare_model_versions",
        "producer_feed_health",
        "subscription_digest",
        "unseen_channels",
    ],
)
def test_payloads_are_read_once_and_never_shuffled(spark, data, explain, name):
    plan = explain(QUERIES[name](spark, data))
    assert plan.count("traffic_messages.parquet") == 1
    assert not re.search(r"Exchange\nInput \[\d+\]: .*payload#", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_top_anomalies_uses_partial_window_group_limit(spark, data, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(QUERIES["top_anomalies_per_channel"](spark, data)),
    )


def test_wide_projections_stay_below_jit_method_size_limit(spark, data, explain):
    inputs = Inputs(spark, data)
    for df in (
        QUERIES["perturb_history"](spark, data),
        augment_lines(inputs.read("record_lines"), 3, seed=1),
        format_records(inputs.read("connection_history")).select("line", "reason"),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen")))
            )
            < 8000
        )


def test_per_channel_scoring_uses_single_arrow_eval_without_centers_column(
    spark, data, explain
):
    plan = explain(QUERIES["per_channel_detection"](spark, data))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "packed_centers" not in plan and "features" not in plan


def test_sketch_aggregate_input_excludes_feature_vectors(spark, data, explain):
    plan = explain(QUERIES["approx_distinct_patterns"](spark, data))
    assert "ObjectHashAggregate" in plan and not re.search(
        r"Aggregate\nInput \[\d+\]: .*features#", plan
    )
