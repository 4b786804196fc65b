"""Tests for parsing, scoring and classifying raw input lines."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.jobs.ingest import load_connections, quarantine_records
from strayflow.model import ClusterModel
from strayflow.operators.parsing import (
    diagnose_records,
    diagnose_vectors,
    validate_records,
    validate_vectors,
)
from strayflow.operators.routing import subscribe
from strayflow.operators.scoring import classify, score_lines, score_vectors
from strayflow.operators.statistics import (
    DuplicateClusterError,
    parse_statistics,
    statistics_problems,
)
from strayflow.sinks.screened import MalformedInputError
from strayflow.sources.models import CENTERS_SCHEMA, read_model
from tests.awkward import BAD_RECORDS, GOOD_RECORDS, EDGE_CASE_NAMES
from tests.builders import (
    dense_vector_line,
    duration_model,
    make_dataframe,
    message,
    messages,
    points,
    record,
    collect_sorted_rows,
    vector,
)


def lines(spark, texts, id_col="line_id"):
    return make_dataframe(spark, f"{id_col} bigint, line string", enumerate(texts))


@pytest.mark.parametrize("multiplier, flagged", [(0, {6, 8, 50, 102}), (2, {8, 50})])
def test_verdicts_match_hand_computed_values(spark, multiplier, flagged):
    # 5 equals its threshold, 50 is equidistant from two centers, and 5000 falls in a cluster with no threshold.
    durations = [5, 6, 8, 50, 102, 5000]
    records_df = lines(spark, [record(duration=duration) for duration in durations])
    classified_df = classify(
        score_lines(records_df, "line", duration_model(), ["duration"]), multiplier
    )
    assert collect_sorted_rows(
        classified_df, "duration", "cluster_id", "distance", "verdict"
    ) == [
        (
            duration,
            cluster_id,
            distance,
            "anomalous" if duration in flagged else "normal",
        )
        for duration, cluster_id, distance in zip(
            durations, [0, 0, 0, 0, 1, 2], [5, 6, 8, 50, 2, 4000]
        )
    ]
    assert collect_sorted_rows(
        classified_df.filter(verdicts.lacks_threshold()), "duration"
    ) == [(5000,)]


def test_diagnose_records_reports_validation_errors(spark):
    expected = {
        record(): (None, None, None),
        None: (0, "field_count", None),
        "a,b\nc": (2, "line_break", None),
        record(label="a,b"): (43, "field_count", None),
        record(duration="x", flag=""): (41, "empty_field", 3),
        record(dst_bytes="1e999", hot="x"): (41, "bad_number", 5),
    }
    diagnosed_df = diagnose_records(validate_records(lines(spark, expected), "line"))
    actual = collect_sorted_rows(
        diagnosed_df, "line_id", "field_count", "reason", "field_index"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_diagnose_vectors_reports_validation_errors(spark):
    expected = {
        dense_vector_line(1): None,
        None: "empty",
        "1,2": "brackets",
        "[1,2]": "length",
        "(5,[0],[1])": "length",
        dense_vector_line("NaN"): "bad_number",
        "(38,[0],[x])": "bad_number",
        "(38,[3,2],[1,1])": "bad_index",
    }
    diagnosed_df = diagnose_vectors(validate_vectors(lines(spark, expected)))
    assert [
        reason for _, reason in collect_sorted_rows(diagnosed_df, "line_id", "reason")
    ] == list(expected.values())


def test_every_record_is_accepted_or_quarantined_and_rerun_overwrites_both(
    spark, tmp_path
):
    load_connections(lines(spark, [record()]), str(tmp_path))
    table = load_connections(lines(spark, GOOD_RECORDS + BAD_RECORDS), str(tmp_path))
    assert table.accepted.count() == len(GOOD_RECORDS)
    assert [
        text
        for _, text in collect_sorted_rows(table.quarantined, "line_id", "raw_text")
    ] == BAD_RECORDS


def test_strict_jobs_fail_before_writing(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="field_count"):
        load_connections(
            lines(spark, [record(), "1,2"]), str(tmp_path / "a"), strict=True
        )
    with pytest.raises(MalformedInputError, match="bad_number"):
        quarantine_records(
            messages(spark, message(1, hot="x")),
            lines(spark, []),
            str(tmp_path / "b"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_names_round_trip_through_messages_and_archive_lines(spark):
    rows = [(name, name[::-1], "normal") for name in EDGE_CASE_NAMES] + [
        ("tcp", "http", "anomalous")
    ]
    classified_df = make_dataframe(
        spark, "protocol_type string, service string, verdict string", rows
    )
    serialized_df = classified_df.select(
        verdicts.channel(), verdicts.message(), verdicts.archive_line()
    )
    assert (
        "tcp.http",
        "tcp,http,anomalous",
        "(anomalous,(tcp,http))",
    ) in collect_sorted_rows(serialized_df)
    for fields in (
        verdicts.parse_message_fields("message"),
        verdicts.parse_archive_line_fields("archive_line"),
    ):
        assert collect_sorted_rows(
            serialized_df.withColumns(fields), *classified_df.columns
        ) == sorted(rows)


def test_subscribe_filters_by_optional_protocol_and_service(spark):
    channels = [("tcp", "dns"), ("tcp", "http"), ("TCP", "http"), ("udp", "dns")]
    channels_df = make_dataframe(
        spark, "protocol_type string, service string", channels
    )
    filters = [(None, None), ("tcp", None), (None, "dns"), ("tcp", "http"), ("", None)]
    assert [
        subscribe(channels_df, *filter_args).count() for filter_args in filters
    ] == [4, 2, 2, 1, 0]


def test_statistics_parsing_handles_malformed_lines_and_duplicate_ids(spark):
    lines_df = lines(
        spark,
        [
            "id,mean,stddev",
            "4.0,1,2",
            "9,12.0,5.0E-15",
            "4,120.5,40.25",
            "2.5,1,1",
            None,
        ],
        "line_no",
    )
    assert collect_sorted_rows(parse_statistics(lines_df)) == [
        (4, 120.5, 40.25, 2),
        (9, 12.0, 5e-15, 1),
    ]
    assert collect_sorted_rows(statistics_problems(lines_df), "line_no", "problem") == [
        (0, "malformed"),
        (1, "repeated_id"),
        (4, "malformed"),
        (5, "malformed"),
    ]
    with pytest.raises(DuplicateClusterError, match="cluster 4"):
        parse_statistics(lines_df, strict=True)


def test_centers_with_wrong_dimension_are_skipped_and_logged(spark, caplog):
    model = read_model(
        make_dataframe(
            spark,
            CENTERS_SCHEMA,
            [(7, vector(1), 1.0), (3, [1.0], 1.0), (5, vector(2), 0.0)],
        )
    )
    assert model.cluster_ids.tolist() == [5, 7]
    assert "set aside clusters [3]" in caplog.text


def test_dimension_mismatch_raises_error(spark):
    model_2d = ClusterModel.of([[0, 0]])
    with pytest.raises(PythonException, match="exactly 2 values"):
        score_vectors(points(spark, [[1, 2, 3]], partitions=1), model_2d).agg(
            F.max("distance")
        ).collect()
    with pytest.raises(ValueError, match="38 features"):
        score_lines(lines(spark, [record()]), "line", model_2d)
