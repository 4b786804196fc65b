"""Late input is never lost, and results are unaffected by job restarts or concurrent writers."""

import os
import time

import pytest
from strayflow.plans.inputs import create_model_store
from strayflow.sources.brokers import FolderBroker
from strayflow.storage.model_store import ModelStore, VersionConflictError, ModelUpdate
from strayflow.storage.paths import StoragePath
from strayflow.streaming.running import AVAILABLE_NOW, start_appending
from tests.builders import duration_model, message, messages, collect_sorted_rows


@pytest.fixture
def broker(tmp_path):
    return FolderBroker(str(tmp_path / "broker"))


@pytest.fixture
def store(spark, tmp_path):
    return create_model_store(spark, str(tmp_path), duration_model())


def test_backdated_file_is_ingested(spark, broker, tmp_path):
    for batch_id, days_old in enumerate([0, 30]):
        broker.append(messages(spark, message(batch_id)))
        for file in tmp_path.glob(f"broker/sending={batch_id}/part-*"):
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        ingested_df = start_appending(
            broker.stream(spark), str(tmp_path / "landed"), AVAILABLE_NOW
        ).result()
    assert collect_sorted_rows(ingested_df, "message_id") == [(0,), (1,)]


def test_update_from_stale_version_is_rejected_or_retried(spark, store):
    concurrent_store = ModelStore(spark, store.location)
    parent_versions = []

    def update_fn(version) -> ModelUpdate:
        parent_versions.append(version.number)
        if len(parent_versions) == 1:
            concurrent_store.commit(version.model)
        return ModelUpdate(version.model, version.progress)

    assert store.update(update_fn).number == 2 and parent_versions == [0, 1]
    with pytest.raises(VersionConflictError):
        concurrent_store.commit(duration_model(), parent=1)


def test_only_one_concurrent_publish_to_same_path_succeeds(
    spark, tmp_path, monkeypatch
):
    root = StoragePath(spark, str(tmp_path))
    original_exists = StoragePath.exists
    root.publish("taken", lambda folder: (folder / "file").write_bytes(b"first"))
    monkeypatch.setattr(
        StoragePath,
        "exists",
        lambda path: not str(path).endswith("/taken") and original_exists(path),
    )
    with pytest.raises(FileExistsError):
        root.publish("taken", lambda folder: (folder / "file").write_bytes(b"second"))
    assert [file.read_bytes() for file in tmp_path.rglob("file")] == [b"first"]
