import hashlib
import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.llm.external import SpillableStorage
from strayflow.llm.induced_sorting import sort_suffixes
from strayflow.llm.queries import read_table, repeated_passages
from strayflow.llm.repeats import ShardingConfig, remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def brute_force_remove_repeats(texts, window_size: int) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [
            content[offset : offset + window_size]
            for offset in range(len(content) - window_size + 1)
        ]
        for content in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(encoded_texts, windows):
        duplicate_mask = bytearray(len(content))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + window_size] = b"x" * window_size
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def assert_sorted_with_prefixes(
    symbols: list[int], max_lcp: int, storage: SpillableStorage
) -> None:
    suffix_array, lcp_array = sort_suffixes(
        np.array(symbols, np.uint16), max(symbols) + 1, max_lcp, storage
    )
    expected_order = sorted(range(len(symbols)), key=lambda offset: symbols[offset:])
    assert suffix_array.tolist() == expected_order
    expected_lcp = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(expected_order, expected_order[1:])
    ]
    assert lcp_array.tolist() == [0, *(min(length, max_lcp) for length in expected_lcp)]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 9)),
        max_size=8,
    ),
    st.integers(1, 60),
)
def test_induced_sorting_matches_naive_sort(repeats, max_lcp):
    symbols = [*(symbol for phrase, count in repeats for symbol in phrase * count), 0]
    assert_sorted_with_prefixes(symbols, max_lcp, SpillableStorage(block=5))
    assert_sorted_with_prefixes(symbols, max_lcp, SpillableStorage())


def test_on_disk_suffix_sort_handles_deep_recursion_on_fibonacci_word():
    previous, current = [1], [1, 2]
    while len(current) < 1500:
        previous, current = current, current + previous
    assert_sorted_with_prefixes(
        [*current, 0], 400, SpillableStorage(memory_bytes=0, block=64)
    )


def test_suffix_sort_peak_memory_stays_far_below_shard_size():
    text = np.append(np.random.default_rng(0).integers(1, 5, 1_500_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(
        text, 5, 400, SpillableStorage(memory_bytes=8 << 10, block=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < (text.nbytes + suffix_array.nbytes + lcp_array.nbytes) / 20
    assert np.all(
        text[suffix_array[:-1] + lcp_array[1:]] < text[suffix_array[1:] + lcp_array[1:]]
    )
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (400, ShardingConfig()),
        (40, ShardingConfig(12, 20_000, 300, SpillableStorage(1000, 512))),
        (7, ShardingConfig(3)),
    ],
    ids=["usual", "crowded_and_on_disk", "tiny"],
)
def test_remove_repeats_matches_brute_force(spark, size, sharding):
    rng = random.Random(size)
    passages = [
        generate_text(400, seed)[: size + extra]
        for seed, extra in enumerate([-size // 2, -9, -1, 0, 1, size * 2])
    ]
    texts = [
        "".join(
            rng.choice(
                [*passages, passages[0], generate_text(rng.randrange(60), rng.random())]
            )
            for _ in range(4)
        )
        for _ in range(90)
    ]
    split_passage = generate_text(300, "halves")[: size + 1]
    repeat_unit = generate_text(30, "period")[:5]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        split_passage[: size // 2],
        split_passage[size // 2 :],
        split_passage,
        "z" * (size + 1),
        "y" * size,
    ]
    texts += [
        generate_text(9000, "long") + passages[5],
        (repeat_unit * size)[: size + 6],
        generate_text(200, "twice") * 2,
    ]
    actual = collect_by_id(remove_repeats(documents(spark, texts), size, sharding))
    for doc_id, (removed_spans, remaining_bytes) in enumerate(
        brute_force_remove_repeats(texts, size)
    ):
        assert (
            list(map(tuple, actual[doc_id].removed)),
            bytes(actual[doc_id].kept),
        ) == (removed_spans, remaining_bytes)


def test_remove_repeats_handles_null_ids_and_duplicate_rows(spark):
    assert remove_repeats(documents(spark, [(None, "no id")])).count() == 0
    rows = remove_repeats(documents(spark, [(1, generate_text(300, 1))] * 2)).collect()
    assert [bytes(row.kept) for row in rows] == [b"", b""]


def test_repeated_passages_query_hashes_deduplicated_text(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    actual = collect_by_id(repeated_passages(spark, data_dir))
    for doc, (removed_spans, remaining_bytes) in zip(
        docs, brute_force_remove_repeats([doc.text for doc in docs], 400)
    ):
        num_bytes = len(doc.text.encode())
        assert actual[doc.doc_id][1:] == (
            num_bytes,
            num_bytes - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
