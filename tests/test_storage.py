"""Tests that writes are atomic and published outputs are immutable."""

import gzip
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strayflow.functions.clock import MINUTE
from strayflow.jobs.export import deliver_training_set
from strayflow.jobs.models import bootstrap_model, refresh_statistics
from strayflow.jobs.verdicts import VerdictTable
from strayflow.model import ClusterModel, Scaling
from strayflow.operators import partitions
from strayflow.operators.statistics import parse_statistics
from strayflow.sinks.text import SlotArchive
from strayflow.sources.files import read_lines
from strayflow.sources.tables import SCHEMAS
from strayflow.storage.folders import NumberedFolders
from strayflow.storage.model_store import ModelStore, ModelVersion, TrainingProgress
from strayflow.storage.scratch import materialize, shared_root
from strayflow.storage.statistics_file import publish_statistics, read_statistics_lines
from strayflow.storage.tables import UpsertTable, read_table
from tests.awkward import connection_row
from tests.builders import (
    at,
    duration_model,
    make_dataframe,
    message,
    messages,
    collect_sorted_rows,
)


def test_directory_publish_is_atomic(spark, tmp_path):
    batch_dirs = NumberedFolders(spark, str(tmp_path), "batch_id")

    def write_then_fail(staging_dir):
        spark.range(3).write.parquet(str(staging_dir))
        assert batch_dirs.numbers() == [] and batch_dirs.read("id bigint").isEmpty()
        raise OSError("disk lost")

    with pytest.raises(OSError):
        batch_dirs.publish(0, write_then_fail)
    assert not list(tmp_path.iterdir())


def test_published_directory_cannot_be_overwritten(spark, tmp_path):
    batch_dirs = NumberedFolders(spark, str(tmp_path), "batch_id")
    batch_dirs.save(0, spark.range(1).write)
    with pytest.raises(FileExistsError):
        batch_dirs.save(0, spark.range(5).write)
    assert collect_sorted_rows(batch_dirs.read("id bigint")) == [(0, 0)]


def test_upserts_deletes_replays_and_snapshots(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=2
        )

    def upsert(table, version, changes):
        changes_df = make_dataframe(spark, "key string, value int", changes.items())
        table.upsert(changes_df, version, delete_when=F.col("value") < 0)

    upsert(open_table(), 0, {"a": 1, None: 1, "kept": 1})
    table, expected = open_table(), {"a": 1, None: 1, "kept": 1}
    for version, changes in enumerate(
        [{"a": 2}, {None: 3, "a": -1}, {"b": 4}, {"a": 5, None: -1}, {"x": -1}], 1
    ):
        upsert(table, version, changes)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(collect_sorted_rows(open_table().read())) == expected
    upsert(table, 1, {"a": 99})
    assert dict(collect_sorted_rows(table.read())) == expected
    # Superseded versions are deleted only if the same table instance wrote them.
    assert (tmp_path / "changes/version=0").exists() and not (
        tmp_path / "changes/version=1"
    ).exists()


def test_changes_are_sorted_only_within_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    table = UpsertTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    for value in (1, 2):
        table.upsert(spark.range(3000).withColumn("value", F.lit(value)))
    table.read().explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    table.compact()
    assert collect_sorted_rows(table.read()) == [(row_id, 2) for row_id in range(3000)]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("snapshots/*/*.parquet")
        )
        <= 200
    )


def test_model_store_round_trip_is_lossless(spark, tmp_path):
    model = replace(
        duration_model(), scaling=Scaling(np.linspace(0, 1, 38), np.full(38, 1 / 3))
    )
    writer = ModelStore(spark, str(tmp_path))
    reader = ModelStore(spark, str(tmp_path))
    assert reader.latest() is None
    writer.commit(ClusterModel.random(2, 38, seed=1), TrainingProgress(7, "stream", 3))
    assert reader.latest().number == 0
    writer.commit(model)

    latest_version = reader.latest()
    assert (latest_version.number, latest_version.progress) == (
        1,
        TrainingProgress(7, "stream", 3),
    )
    for get_component in (lambda m: m.stats, lambda m: m.scaling):
        np.testing.assert_equal(
            vars(get_component(latest_version.model)), vars(get_component(model))
        )
    np.testing.assert_equal(
        (latest_version.model.centers, latest_version.model.weights),
        (model.centers, model.weights),
    )
    assert reader.start_from(ModelVersion(0, model)).number == 1


def test_model_store_ignores_partially_written_version(spark, tmp_path):
    ModelStore(spark, str(tmp_path)).commit(duration_model())
    (tmp_path / "_staging-left-by-a-crash").mkdir()
    (tmp_path / "_staging-left-by-a-crash/model.parquet").write_bytes(b"PAR1")
    store = ModelStore(spark, str(tmp_path))
    assert store.commit(duration_model()).number == 1
    assert store.history().count() == 6
    with pytest.raises(LookupError):
        store.load(2)


def test_archive_overwrites_only_affected_slot_partition(spark, tmp_path):
    schema = (
        "received_at timestamp, protocol_type string, service string, verdict string"
    )
    archive = SlotArchive(spark, str(tmp_path), 5 * MINUTE)
    assert archive.read().isEmpty()
    archive.write(
        make_dataframe(
            spark,
            schema,
            [(at(minute), "tcp", "http", "normal") for minute in (0, 4.9, 15)],
        )
    )
    assert len(list(tmp_path.glob("*/slot=*"))) == 2
    archive.write(make_dataframe(spark, schema, [(at(1), "udp", "dns", "anomalous")]))
    assert collect_sorted_rows(archive.read()) == [
        (at(0), "(anomalous,(udp,dns))"),
        (at(15), "(normal,(tcp,http))"),
    ]


def test_bootstrap_writes_statistics_file_for_non_empty_clusters(spark, tmp_path):
    rows = [
        connection_row(row_id, duration=duration)
        for row_id, duration in enumerate([1, 3, 110])
    ]
    bootstrap_model(
        make_dataframe(spark, SCHEMAS["connection_history"], rows),
        duration_model(),
        2,
        str(tmp_path),
    )
    [stats_file] = tmp_path.glob("statistics/**/part-*")
    assert stats_file.read_text() == "0,1.0,0.0\n1,0.0,0.0\n"
    assert ModelStore(spark, str(tmp_path / "models")).latest().model.centers[
        :, 0
    ].tolist() == [2, 110, 1000]


def test_repeated_statistics_refresh_leaves_values_unchanged(spark, tmp_path):
    schema = "cluster_id bigint, mean_distance double, stddev_distance double"
    publish_statistics(
        make_dataframe(spark, schema, [(1, 9, 9), (2, 0.1, 5e-15)]), str(tmp_path)
    )
    scored_df = make_dataframe(
        spark, "cluster_id bigint, distance double", [(1, 1), (1, 3), (3, 7)]
    )
    for expected_actions in (
        ["updated", "kept", "inserted"],
        ["updated", "kept", "updated"],
    ):
        assert [
            row[-1]
            for row in collect_sorted_rows(refresh_statistics(scored_df, str(tmp_path)))
        ] == expected_actions
        stats_df = parse_statistics(read_statistics_lines(spark, str(tmp_path)))
        assert collect_sorted_rows(stats_df) == [
            (1, 2, 1, 1),
            (2, 0.1, 5e-15, 1),
            (3, 7, 0, 1),
        ]


def test_line_ids_do_not_depend_on_file_splits(spark, tmp_path):
    lines = [f"line {line_id}" for line_id in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\n".join(lines[200:]).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        small_split_rows = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        small_split_rows
        == collect_sorted_rows(read_lines(spark, str(tmp_path)), "line_id", "line")
        == list(enumerate(lines))
    )


def test_materialize_writes_to_session_checkpoint_directory(spark):
    files = materialize(spark.range(1), "ids").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_root_raises_on_cluster_without_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_rescore_is_noop_without_stale_rows(spark, tmp_path, monkeypatch):
    table = VerdictTable(spark, str(tmp_path))
    messages_df = messages(spark, message(1), message(2))
    table.rescore(messages_df, ModelVersion(1, duration_model()))
    scored_counts = []
    original_score_fn = VerdictTable._judge
    paths_before = sorted(tmp_path.rglob("*"))
    monkeypatch.setattr(
        VerdictTable,
        "_judge",
        lambda *args: scored_counts.append(args[1].count()) or original_score_fn(*args),
    )
    table.rescore(messages_df, ModelVersion(1, duration_model()))
    assert scored_counts == [0] and sorted(tmp_path.rglob("*")) == paths_before
