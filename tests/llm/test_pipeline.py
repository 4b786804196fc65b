import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from strayflow.llm.frames import stored
from strayflow.llm.packing import assemble_sequences
from strayflow.llm.queries import TOKENIZER_FILE, read_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
)

BENCHMARK_ITEM = generate_text(35, "item")
# The toxic text and the password are synthetic test data.
INJECTED_TEXTS = {
    1000: generate_text(90, "rude") + " scoundrel" * 4,
    1001: generate_text(200, "copied"),
    1002: generate_text(200, "copied") + " again",
    1003: f"{generate_text(40, 'leak')} {BENCHMARK_ITEM}",
    1004: "é password = hunter2hunter2 end",
}


def write_folder(data_dir, texts: dict) -> str:
    ids = pa.array(texts, pa.int64())
    strings = pa.array(texts.values(), pa.string())
    lengths = pa.array(
        [None if text is None else len(text) for text in texts.values()], pa.int64()
    )
    extra_columns = {
        name: pa.nulls(len(texts), pa.string()) for name in CLASHING_COLUMNS
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": strings, "n_chars": lengths, **extra_columns}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1] * 30 + [0] * 170}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    labelled_texts = {
        doc_id: generate_text(100, doc_id) + " scoundrel" * 4 * (doc_id < 30)
        for doc_id in range(200)
    }
    texts = {
        **labelled_texts,
        **INJECTED_TEXTS,
        **dict(
            enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, "long")], start=2000)
        ),
    }
    data_dir = write_folder(tmp_path, texts)
    docs, dropped_ids = read_table(spark, data_dir, "documents"), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs, data_dir), "test")
        assert filtered_df.dtypes == docs.dtypes
        docs, dropped_ids[name] = filtered_df, set(collect_by_id(docs)) - set(
            collect_by_id(filtered_df)
        )
    assert list(dropped_ids.values()) == [{*range(30), 1000}, {1002}, {1003}, set()]
    changed_rows = [row[:3] for row in docs.collect() if row.text != texts[row.doc_id]]
    # One edge-case text is a long run of "a", which matches the secret detection rule for hex strings.
    assert sorted(changed_rows) == [
        (1004, "é password = [SECRET] end", 25),
        (2006, "[SECRET]", 8),
    ]
    assert {
        piece.doc_id for piece in packing_stage(spark, docs, data_dir).collect()
    } == set(collect_by_id(docs))


def test_masked_sequences_can_be_assembled_from_pipeline_output_alone(spark, tmp_path):
    labelled_texts = {
        doc_id: generate_text(100, doc_id) + " scoundrel" * 4 * (doc_id < 30)
        for doc_id in range(200)
    }
    packed_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, {**labelled_texts, **INJECTED_TEXTS})
    )
    piece = collect_by_id(packed_df)[1004]
    sequence = collect_by_id(assemble_sequences(packed_df), "sequence_id")[
        piece.sequence_id
    ]
    ids = np.frombuffer(sequence.ids, "<u4")[piece.offset : piece.offset + piece.length]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert ids.tolist() == [
        *tokenizer.encode("é password = [SECRET] end", add_special_tokens=False).ids,
        2,
    ]
    assert zlib.crc32(ids.tobytes()) == piece.ids_crc32


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, {})).count() == 0
