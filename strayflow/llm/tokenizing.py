"""Tokenize documents and split the token ids into pieces that fit the maximum sequence length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strayflow.llm.frames import repartition_texts
from strayflow.llm.texts import TextBuffer, find_indices
from strayflow.llm.vectorized import lengths_to_offsets, lengths_to_segment_ids, ranges
from strayflow.llm.workers import releasing_memory

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 2 << 20
_MAX_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_FIRST_ACCENT_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]

# Preprocessing config of tokenizers that lowercase, drop whitespace and split letters from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the ids into pieces of at most ``max_length``.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). An empty or null text yields one piece containing only ``eos_id``.
    ``tokenizer_file`` is in the JSON format of the ``tokenizers`` library; it is broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_type = (
        WordCachingEncoder
        if _supports_word_caching(json.loads(definition))
        else Encoder
    )
    # Python workers keep broadcast values between tasks, so an encoder stored there retains its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_type(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            for rows, texts in TextBuffer.of(batch["text"]).chunks(_CHUNK_BYTES):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], eos_id)
                doc_tokens = np.diff(bounds) + 1
                piece_counts = -(-doc_tokens // max_length)
                text_idx = lengths_to_segment_ids(piece_counts)
                start = ranges(0, piece_counts) * max_length
                length = np.minimum(doc_tokens[text_idx] - start, max_length)
                pieces = TextBuffer(
                    ids.view(np.uint8), lengths_to_offsets(length) * ID_TYPE.itemsize
                ).to_arrow()
                columns = [
                    batch["doc_id"][rows].take(text_idx),
                    start,
                    length,
                    doc_tokens[text_idx],
                    pieces,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    utf8_docs = repartition_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return utf8_docs.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _supports_word_caching(definition: dict) -> bool:
    """Return whether a word's token ids are independent of its context."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and not definition["model"].get("dropout")
        and all(
            "<|" in token["content"] and not token["normalized"]
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Runs the tokenizer over whole texts."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        strings = texts.to_arrow().cast(pa.string()).to_pylist()
        ids = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in strings
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


class WordCachingEncoder(Encoder):
    """Produces the same ids as ``Encoder``, but runs the tokenizer only on uncached words."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._counts = np.empty(0, np.int32)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        # Special tokens are matched before lowercasing, so a text that may contain one is treated as a single "word".
        may_have_special_token = pc.match_substring(texts.to_arrow(), "<|").to_numpy(
            zero_copy_only=False
        )
        is_verbatim = np.repeat(may_have_special_token, np.diff(texts.bounds))
        # The uppercase and lowercase forms of a letter can compose differently with a following combining accent.
        may_precede_accent = np.roll(texts.data, -1) >= _FIRST_ACCENT_BYTE
        data = np.where(
            is_verbatim | may_precede_accent, texts.data, texts.lowered().data
        )
        word_mask = texts.visible() | is_verbatim
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        words = texts.runs(
            word_mask,
            cuts=punct_idx[
                ((data[punct_idx - 1] - np.uint8(ord("a"))) < 26)
                & ~is_verbatim[punct_idx]
            ],
        )
        encoded = (
            TextBuffer(data[word_mask], lengths_to_offsets(words.lengths))
            .to_arrow()
            .dictionary_encode()
        )
        cache_idx = self._look_up(encoded.dictionary)[encoded.indices.to_numpy()]
        counts = self._counts[cache_idx]
        return (
            self._ids[ranges(lengths_to_offsets(self._counts)[cache_idx], counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_idx = find_indices(words, self._words, missing=-1)
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_words = words.take(miss_idx)
        strings = new_words.cast(pa.string()).to_pylist()
        ids = [self._ids]
        counts = [self._counts]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            word_batch = strings[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(
            counts, dtype=np.int32
        )
        return cache_idx
