import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strayflow.llm import packing, tokenizing
from strayflow.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from strayflow.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def packed_sequence_lengths(placements) -> list[int]:
    """Return sequence lengths from ``(sequence_id, offset, length)`` placements, asserting there are no gaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if packs and min(packs) + length <= 24:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    placements = [
        (
            step.first_sequence + i // step.repeat,
            step.first_offset + i % step.repeat * step.length,
            step.length,
        )
        for step in plan_packing(histogram, 24)
        for i in range(step.count)
    ]
    assert sorted(packed_sequence_lengths(placements)) == sorted(packs)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    rng = random.Random(1)
    fragments = [
        *"aZs'.,!<|7 \n\x0b\x1c\x85 ̱́̌̇̊JHIWΣİ",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 0),
        *("".join(rng.choices(fragments, k=12)) for _ in range(600)),
    ]
    packed_df = pack_documents(
        documents(spark, texts), tokenizer_file(name), capacity=96
    )
    recovered = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, capacity=96, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            recovered[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in enumerate(texts):
        assert [
            token_id for _, ids in sorted(recovered[doc_id].items()) for token_id in ids
        ] == reference_token_ids(tokenizer, text), text


def test_query_covers_every_document_with_little_padding(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pieces = packed_pieces(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = set()
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = np.array(reference_token_ids(tokenizer, doc.text), "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.add(
                (doc.doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = packed_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(
    spark, monkeypatch
):
    rows = [(i % 2900, 0, 7 if i % 3 else 1 + i % 20) for i in range(3000)] + [
        (1, 0, 7)
    ] * 5
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long")
    baseline = sorted(pack_pieces(pieces.repartition(3), 20).collect())
    monkeypatch.setattr(packing, "MAX_BROADCAST_PLACEMENTS", 0)
    assert baseline == sorted(pack_pieces(pieces.repartition(7), 20).collect())
    assert sorted(piece[:3] for piece in baseline) == sorted(rows)
    assert (
        max(
            packed_sequence_lengths(
                (piece.sequence_id, piece.offset, piece.length) for piece in baseline
            )
        )
        <= 20
    )


def test_skips_null_doc_ids_and_rejects_oversized_pieces(spark):
    assert (
        pack_documents(documents(spark, [(None, "no id")]), tokenizer_file()).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_pieces(
            spark.createDataFrame([(0, 0, 5)], "doc_id long, start long, length long"),
            4,
        )
