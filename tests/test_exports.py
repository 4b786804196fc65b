"""Tests for chunked exports to directories and object stores."""

import pytest

from strayflow.jobs.export import export_augmented, upload_records
from strayflow.sinks.objects import ChunkedExport
from tests.builders import make_dataframe, record, collect_sorted_rows

LINES = [record(duration=i % 17, service="é") for i in range(40)]


def stored(spark, texts):
    return make_dataframe(spark, "line_id bigint, line string", list(enumerate(texts)))


@pytest.mark.parametrize("chunk_lines", [1, 3, 1000])
def test_interrupted_upload_stays_uncommitted_and_resumes_without_rewriting_chunks(
    spark, tmp_path, chunk_lines
):
    def upload(num_partitions: int, max_chunks: int | None = None) -> dict:
        lines_df = stored(
            spark, [*(f" {line}\r\n" for line in LINES), "junk", None]
        ).repartition(num_partitions)
        upload_records(
            lines_df, target, str(tmp_path / "rejects"), chunk_lines, max_chunks
        )
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "records").rglob("*")
            if file.is_file()
        }

    target = ChunkedExport(str(tmp_path), "records")
    partial_mtimes = upload(2, max_chunks=2)
    assert (
        len(partial_mtimes) == 4
        and target.chunks() is None
        and target.read(spark).isEmpty()
    )
    # Simulate partially written files left by a crash.
    (min(partial_mtimes).parent / "chunk-000002-dead.txt").write_text("half a li")
    (tmp_path / "records/_COMMITTED-0.json").write_text('[{"number": 0')

    final_mtimes = upload(5)
    assert partial_mtimes.items() <= final_mtimes.items() == upload(3).items()
    assert collect_sorted_rows(target.read(spark)) == [
        (line,) for line in sorted(LINES)
    ]
    for index, chunk in enumerate(target.chunks()):
        assert chunk.number == index and 1 <= chunk.lines <= chunk_lines
        assert (tmp_path / "records" / chunk.name).read_text().count(
            "\n"
        ) == chunk.lines


def test_new_input_overwrites_export_and_empty_input_commits_empty_export(
    spark, tmp_path
):
    target = ChunkedExport(tmp_path.as_uri(), "records")
    for texts in (LINES[:3], LINES[3:6], []):
        upload_records(stored(spark, texts), target, str(tmp_path / "rejects"))
        assert collect_sorted_rows(target.read(spark)) == [(line,) for line in texts]
    assert target.chunks() == []


def test_missing_bucket_fails_before_writing(tmp_path):
    with pytest.raises(FileNotFoundError):
        ChunkedExport(str(tmp_path / "missing"), "records")
    assert not list(tmp_path.iterdir())


def test_export_without_ids_writes_no_intermediate_parquet(spark, tmp_path):
    export = export_augmented(
        stored(spark, [*LINES[:2], "junk"]), str(tmp_path), factor=3, seed=1
    )
    assert export.lines.count() == 6 and collect_sorted_rows(
        export.quarantined, "line_id", "reason"
    ) == [(2, "field_count")]
    assert not list(tmp_path.rglob("*.parquet"))
