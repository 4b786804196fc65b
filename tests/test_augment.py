"""Tests for perturbation, formatting, sampling and export."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.jobs.export import export_augmented
from strayflow.operators.augment import (
    augment_lines,
    format_records,
    perturb,
    replicate,
)
from strayflow.operators.parsing import parse_records
from strayflow.operators.sampling import resample, resample_at_rate
from strayflow.plans.datasets import queries
from strayflow.plans.inputs import Inputs
from strayflow.sources.tables import SCHEMAS
from tests.awkward import BAD_RECORDS, GOOD_RECORDS, connection_row
from tests.builders import make_dataframe, record, collect_sorted_rows

STEPS = (-1, 0, 1)


def assert_within_binomial_bounds(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_perturb_min_and_max_match_expected_bounds(spark):
    count_bounds = {
        0: (0, 0),
        1: (0, 1),
        9: (8, 9),
        10: (9, 11),
        15: (13, 16),
        255: (229, 280),
        -15: (0, 0),
    }
    count_bounds |= {
        -(2**63): (0, 0),
        2**63 - 1: (8301034833169298226, 2**63 - 1),
        None: (None, None),
    }
    rate_bounds = {
        0.0: (0, 0.01),
        0.5: (0.49, 0.51),
        1.0: (0.99, 1),
        7.5: (1, 1),
        -3.0: (0, 0),
    }
    rate_bounds |= {math.inf: (math.inf, math.inf), None: (None, None)}
    float_count_bounds = {
        15.0: (13, 16),
        215.5: (193, 237),
        -2.5: (0, 0),
        1e300: (9e299, 1.1e300),
    }
    for data_type, cases, is_rate in (
        ("bigint", count_bounds, False),
        ("double", rate_bounds, True),
        ("double", float_count_bounds, False),
    ):
        replicated_df = replicate(
            make_dataframe(spark, f"number int, v {data_type}", enumerate(cases)), 60
        )
        columns = {
            "counts": [] if is_rate else ["v"],
            "rates": ["v"] if is_rate else [],
        }
        bounds_df = (
            perturb(replicated_df, ["number", "copy_no"], 1, **columns)
            .groupBy("number")
            .agg(F.min("v"), F.max("v"))
        )
        assert [row[1:] for row in collect_sorted_rows(bounds_df)] == list(
            cases.values()
        )


def test_perturbations_are_uniform_and_independent_across_columns_copies_and_rows(
    spark,
):
    df = replicate(spark.range(4500).selectExpr("id", "100L AS a", "100L AS b"), 2)
    perturbed_rows = collect_sorted_rows(
        perturb(df, ["id", "copy_no"], 1, counts=["a", "b"], rates=[]),
        "id",
        "copy_no",
        "a",
        "b",
    )
    a, b = ([row[index] for row in perturbed_rows] for index in (2, 3))
    for pairs in (
        list(zip(a, b)),
        list(zip(a[::2], a[1::2])),
        list(zip(a[::4], a[2::4])),
    ):
        assert len(set(pairs)) == 9
        for count in Counter(pairs).values():
            assert_within_binomial_bounds(count, len(pairs), 1 / 9)


def test_perturbed_history_contains_only_allowed_values(spark, awkward_data):
    history_df = Inputs(spark, awkward_data).read("connection_history")
    originals = {row["record_id"]: row for row in history_df.toArrow().to_pylist()}
    perturbed_rows = queries.perturb_history(spark, awkward_data).toArrow().to_pylist()
    keys = sorted((row["record_id"], row["copy_no"]) for row in perturbed_rows)
    assert keys == [(key, copy_no) for key in sorted(originals) for copy_no in (0, 1)]
    for row in perturbed_rows:
        for name in layout.LABELLED_FIELDS:
            old = originals[row["record_id"]][name]
            if name in layout.COUNT_FIELDS and old is not None:
                assert row[name] in [max(0, old + step * old // 10) for step in STEPS]
            elif name in layout.RATE_FIELDS and old is not None and math.isfinite(old):
                assert row[name] in [
                    min(1, max(0, old + 0.01 * step)) for step in STEPS
                ]
            else:
                assert repr(row[name]) == repr(old)


def test_augmented_lines_contain_only_allowed_values(spark, awkward_data):
    parsed_df = parse_records(
        Inputs(spark, awkward_data).read("record_lines"), "line", ()
    )
    originals = dict(collect_sorted_rows(parsed_df, "line_id", "line"))
    augmented_rows = collect_sorted_rows(
        queries.augment_and_export(spark, awkward_data)
    )
    assert [row[:2] for row in augmented_rows] == [
        (key, copy_no) for key in originals for copy_no in range(3)
    ]
    for line_id, _, line in augmented_rows:
        pairs = zip(
            originals[line_id].strip(layout.PADDING).split(","),
            line.split(","),
            strict=True,
        )
        for name, (old, new) in zip(layout.LABELLED_FIELDS, list(pairs)):
            if name in layout.COUNT_FIELDS:
                assert new in [
                    str(max(0, math.floor(float(old) + step * float(old) / 10)))
                    for step in STEPS
                ]
            elif name in layout.RATE_FIELDS:
                assert new in [
                    f"{min(1, max(0, float(old) + 0.01 * step)):.2f}" for step in STEPS
                ]
            else:
                assert new == old


def test_augmented_lines_with_large_counts_remain_parseable(spark):
    lines_df = make_dataframe(
        spark,
        "line_id bigint, line string",
        [(1, record(duration="1.7e308", hot="1e19"))],
    )
    parsed_df = parse_records(
        augment_lines(lines_df, 20, seed=1).select("line"), "line"
    )
    assert parsed_df.count() == 20
    assert collect_sorted_rows(parsed_df.select("hot").distinct()) == [
        (9e18,),
        (1e19,),
        (1.1e19,),
    ]


def test_export_writes_all_lines_and_respects_chunk_size(spark, tmp_path):
    lines_df = make_dataframe(
        spark, "line_id bigint, line string", enumerate(GOOD_RECORDS + BAD_RECORDS)
    )
    export = export_augmented(lines_df, str(tmp_path), factor=3, seed=1, chunk_lines=5)
    chunks = [
        file.read_bytes().decode().split("\n")[:-1]
        for file in Path(export.chunks).glob("part-*")
    ]
    assert max(map(len, chunks)) == 5
    assert sorted(line for chunk in chunks for line in chunk) == [
        line for (line,) in collect_sorted_rows(export.lines, "line")
    ]
    assert (export.lines.count(), export.quarantined.count()) == (
        3 * len(GOOD_RECORDS),
        len(BAD_RECORDS),
    )


def test_rates_are_formatted_with_two_decimals(spark):
    expected = {
        0.125: "0.13",
        1.005: "1.01",
        0.285: "0.29",
        -0.004: "0.00",
        -0.005: "-0.01",
        0.07: "0.07",
    }
    expected |= {1e16: "10000000000000000.00", -1e40: f"-{10**40}.00"}
    rows = [
        connection_row(record_id, dst_host_srv_rerror_rate=rate, label=None)
        for record_id, rate in enumerate(expected)
    ]
    lines = collect_sorted_rows(
        format_records(make_dataframe(spark, SCHEMAS["connection_history"], rows)),
        "record_id",
        "line",
    )
    assert [line.split(",")[-1] for _, line in lines] == list(expected.values())


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: perturb(df, ["id"], seed, counts=["size"], rates=[]),
        lambda df, seed: resample(df, "id", 700, seed),
        lambda df, seed: resample_at_rate(df, "id", 1.5, seed),
    ],
    ids=["perturb", "resample", "resample_at_rate"],
)
def test_results_depend_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(500, numPartitions=1).withColumn("size", F.col("id") * 7)
    baseline = collect_sorted_rows(draw(df, 1))
    assert (
        collect_sorted_rows(
            draw(df.repartition(5).sortWithinPartitions(F.desc("id")), 1)
        )
        == baseline
    )
    assert collect_sorted_rows(draw(df, 2)) != baseline


def test_exact_resampling_is_uniform_despite_key_gaps(spark):
    df = spark.range(3000).selectExpr("id * id * id AS key", "id < 1000 AS dense")
    sampled_rows = collect_sorted_rows(resample(df, "key", 6000, seed=1))
    assert [sample_id for sample_id, *_ in sampled_rows] == list(range(6000))
    assert_within_binomial_bounds(
        sum(is_dense for *_, is_dense in sampled_rows), 6000, 1 / 3
    )
    assert_within_binomial_bounds(
        3000 - len({key for _, key, _ in sampled_rows}), 3000, math.exp(-2)
    )
    with pytest.raises(ValueError, match="from 0 rows"):
        resample(df.limit(0), "key", 1, seed=1)


def test_resampled_records_match_source_lines(spark, awkward_data):
    source_lines = dict(
        collect_sorted_rows(
            Inputs(spark, awkward_data).read("record_lines"), "line_id", "line"
        )
    )
    sampled_rows = collect_sorted_rows(queries.resample_records(spark, awkward_data))
    assert len(sampled_rows) == 2 * len(source_lines) and all(
        source_lines[line_id] == line for _, line_id, line in sampled_rows
    )


def test_resampled_feed_distributes_source_lines_evenly_across_producers(
    spark, awkward_data
):
    source_lines = [
        line
        for (line,) in collect_sorted_rows(
            Inputs(spark, awkward_data).read("record_lines").select("line").dropna()
        )
    ]
    ids, _, producers, payloads = zip(
        *collect_sorted_rows(queries.resampled_topic_feed(spark, awkward_data))
    )
    assert list(ids) == list(range(4 * len(source_lines)))
    assert set(payloads) <= {line + "\n" for line in source_lines}
    for producer in "12345678":
        assert_within_binomial_bounds(producers.count(producer), len(ids), 1 / 8)


def test_resample_by_rate_follows_poisson_distribution(spark, data_root):
    sampled_rows = collect_sorted_rows(
        queries.resample_by_rate(spark, str(data_root / "sf0.01")),
        "record_id",
        "copy_no",
    )
    source_count = (
        Inputs(spark, data_root / "sf0.01").read("connection_history").count()
    )
    copy_counts = Counter(record_id for record_id, _ in sampled_rows)
    assert sampled_rows == [
        (record_id, copy_no)
        for record_id, count in copy_counts.items()
        for copy_no in range(count)
    ]
    for count in (1, 2, 3):
        assert_within_binomial_bounds(
            Counter(copy_counts.values())[count],
            source_count,
            math.exp(-0.5) * 0.5**count / math.factorial(count),
        )


@pytest.mark.parametrize("rate", [0, 900])
def test_resample_at_rate_handles_extreme_rates(spark, rate):
    assert resample_at_rate(
        spark.range(100), "id", rate, seed=1
    ).count() == pytest.approx(100 * rate, rel=0.02)
