"""End-to-end tests for the CLI commands."""

import shlex

import pytest

from strayflow.cli import main
from strayflow.sinks.objects import ChunkedExport
from strayflow.sources.models import CENTERS_SCHEMA
from strayflow.sources.tables import SCHEMAS
from strayflow.storage.model_store import ModelStore
from strayflow.storage.tables import read_table
from tests.awkward import connection_row
from tests.builders import at, make_dataframe, record, collect_sorted_rows, vector


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with records, history, centers and statistics."""
    (tmp_path / "records.txt").write_text(
        f"{record(duration=2)}\n{record(duration=40, protocol_type='udp')}\njunk\n"
    )
    (tmp_path / "statistics.txt").write_text("0.0,99,0\n0,5,1\n")
    history = [
        connection_row(record_id, duration=duration)
        for record_id, duration in enumerate([0, 4, 100, 104])
    ]
    make_dataframe(spark, SCHEMAS["connection_history"], history).write.parquet(
        str(tmp_path / "history")
    )
    centers = [(0, vector(0), 1.0), (1, vector(100), 1.0)]
    make_dataframe(spark, CENTERS_SCHEMA, centers).write.parquet(
        str(tmp_path / "centers")
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_monitor_and_feed_consume_detector_output(spark, run, tmp_path):
    run(
        "import-model --centers ~/centers --statistics ~/statistics.txt --store ~/store"
    )
    for _ in range(2):
        run("send --records ~/records.txt --broker ~/broker")
        run(
            "detect --broker ~/broker --store ~/store --output ~/out --trigger available-now"
        )
        run("monitor --output ~/out --kind alerts --trigger available-now")
    run(
        "monitor --output ~/out --kind windows --horizon-hours 24 --state-partitions 2 --trigger available-now"
    )
    assert (
        len(list(tmp_path.glob("out/monitors/windows/checkpoint/state/0/[0-9]*"))) == 2
    )
    alerts_df = spark.read.parquet(str(tmp_path / "out/monitors/alerts/rows"))
    assert (
        collect_sorted_rows(alerts_df, "producer_key", "channel")
        == [("records.txt", "udp.http")] * 2
    )

    make_dataframe(
        spark, SCHEMAS["subscriptions"], [(1, 7, "tcp", None, at(0), None)]
    ).write.parquet(str(tmp_path / "wishes"))
    run("feed --output ~/out --subscriptions ~/wishes --trigger available-now")
    delivered_df = spark.read.parquet(str(tmp_path / "out/feed/rows"))
    assert (
        collect_sorted_rows(delivered_df, "subscriber_id", "message")
        == [(7, "tcp,http,normal")] * 2
    )


def test_learn_augment_and_classify(spark, run, tmp_path, capsys):
    run("learn --history ~/history --store ~/store --k 2")
    run("augment --records ~/records.txt --factor 4 --output ~/more")
    run(
        f"classify --records {capsys.readouterr().out} --store ~/store --output ~/judged"
    )
    classified_df = read_table(spark, str(tmp_path / "judged"))
    assert (
        collect_sorted_rows(classified_df, "channel", "verdict")
        == [("tcp.http", "normal")] * 4 + [("udp.http", "anomalous")] * 4
    )


def test_query_saves_builtin_query_results(spark, run, tmp_path, data_root):
    run(f"query channel_anomaly_counts --data {data_root}/sf0.001 --save ~/counts")
    assert (
        read_table(spark, str(tmp_path / "counts")).filter("anomalies > 0").count() > 0
    )


def test_run_with_write_back_preserves_model_updates_from_both_writers(
    spark, run, tmp_path
):
    run(
        "deliver --history ~/history --training-folder ~/training --output ~/incomplete"
    )
    run("send --records ~/records.txt --broker ~/broker")
    run(
        "run --broker ~/broker --training-folder ~/training --output ~/app --k 1 --write-back --trigger available-now"
    )
    model = ModelStore(spark, str(tmp_path / "app/models")).latest().model
    assert (model.weights[0], model.centers[0, 0]) == (6, pytest.approx(250 / 6))


def test_retrain_deploys_better_model_only_once(spark, run, tmp_path):
    (tmp_path / "labelled.txt").write_text(
        f"{record('normal.', duration=3)}\n{record('probe.', duration=200)}\n"
    )
    run(
        "import-model --centers ~/centers --statistics ~/statistics.txt --store ~/store"
    )
    for expected_model in ("candidate", "incumbent"):
        run(
            "retrain --store ~/store --history ~/history --records ~/labelled.txt --output ~/trial"
        )
        assert set(
            collect_sorted_rows(
                read_table(spark, str(tmp_path / "trial/report")).filter("deployed"),
                "model",
            )
        ) == {(expected_model,)}
        latest_version = ModelStore(spark, str(tmp_path / "store")).latest()
        assert (latest_version.number, latest_version.model.centers[:, 0].tolist()) == (
            1,
            [2, 102],
        )


@pytest.mark.parametrize(
    ("options", "lines"), [("", 2), ("--copies 5 --chunk-lines 3", 10)]
)
def test_upload(spark, run, tmp_path, options, lines):
    run(
        f"upload --records ~/records.txt --bucket ~ --name capture --output ~/rejects {options}"
    )
    assert ChunkedExport(str(tmp_path), "capture").read(spark).count() == lines
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "rejects")), "raw_text"
    ) == [("junk",)]
