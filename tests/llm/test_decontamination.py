import random

import numpy as np
import pytest

from strayflow.llm import decontamination
from strayflow.llm.decontamination import MatchCriteria, drop_contaminated, find_leaks
from strayflow.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def normalize_text(text) -> str:
    cleaned = "".join(
        character.lower()[0] if character.isalnum() else " " for character in text or ""
    )
    return " ".join(cleaned.split()) + " " * (
        cleaned.endswith(" ") and not cleaned.isspace()
    )


def matching_edit_distances(item: str, text: str, criteria) -> list[int]:
    """Return the edit distance of each matching item substring, using a full alignment at every offset and length."""
    item_codes, text_codes = (
        np.array(list(map(ord, string)), int) for string in (item, text)
    )
    starts = np.arange(len(item))
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item), len(text) + 1), np.int16)
    distances = []
    for length in range(1, len(item) + 1):
        substitution_costs = costs[:, :-1] + (
            text_codes != item_codes[starts + length - 1, None]
        )
        costs = costs + 1
        costs[:, 1:] = np.minimum(costs[:, 1:], substitution_costs)
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        edits = costs.min(axis=1)
        if length >= min(criteria.window, len(item)):
            distances += edits[edits <= length * criteria.error_rate + 1e-9].tolist()
        max_lengths = len(item) - starts
        can_match = (max_lengths > length) & (
            edits <= max_lengths * criteria.error_rate + 1e-9
        )
        starts = starts[can_match]
        costs = costs[can_match]
        if not len(starts):
            break
    return distances


def brute_force_leaks(texts, benchmark, criteria) -> dict:
    leaks = {}
    for item_id, item in enumerate(normalize_text(item).strip() for item in benchmark):
        for doc_id, text in enumerate(texts):
            if len(item) >= criteria.min_length and (
                edits := matching_edit_distances(item, normalize_text(text), criteria)
            ):
                leaks[doc_id, item_id] = min(edits)
    return leaks


def add_typos(text: str, num_edits: int, rng) -> str:
    """Simulate typos with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "tolerance",
    [MatchCriteria(), MatchCriteria(0.15, 4, 40, 20), MatchCriteria(0.0, 12, 50, 12)],
)
def test_find_leaks_matches_brute_force_alignment(spark, tolerance, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 64)
    rng = random.Random(2)
    benchmark = [generate_text(size, size) for size in (7, 15, 30, 55)] + [
        "ab " * 20,
        "too short",
        "",
        None,
    ]
    quotes = [
        add_typos(rng.choice(benchmark[:4]), rng.randrange(28), rng) for _ in range(120)
    ]
    texts = [
        generate_text(rng.randrange(3) * 5, quote)
        + quote
        + generate_text(rng.randrange(2), quote)
        for quote in quotes
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        benchmark[1][:40],
        benchmark[1][40:],
        benchmark[2].upper().replace(" ", " | "),
    ]
    rows_by_id = collect_by_id(
        find_leaks(documents(spark, texts, 1), items(spark, benchmark), tolerance)
    )
    expected = brute_force_leaks(texts, benchmark, tolerance)
    assert len(rows_by_id) == len(texts) and 10 < len(expected) < 120
    assert {
        (doc_id, leak.item_id): leak.edits
        for doc_id, row in rows_by_id.items()
        for leak in row.leaks
    } == expected


@pytest.mark.parametrize(
    "tolerance", [MatchCriteria(), MatchCriteria(q=10), MatchCriteria(q=10, window=100)]
)
def test_excerpts_are_found_at_every_offset(spark, tolerance):
    rng = random.Random(4)
    item = generate_text(45, "item")
    size = tolerance.window
    exact = [item[start : start + size] for start in range(len(item) - size + 1)]
    edited = [
        add_typos(
            item[start : start + size + rng.randrange(40)], rng.randrange(14), rng
        )
        for start in range(120)
    ]
    texts = [
        f"{generate_text(3, quote)} {quote} {generate_text(2, quote)}"
        for quote in exact + edited
    ]
    rows_by_id = collect_by_id(
        find_leaks(documents(spark, texts, 1), items(spark, [item]), tolerance)
    )
    assert all(rows_by_id[doc_id].leaks for doc_id in range(len(exact)))
    leaks = {
        (doc_id, leak.item_id): leak.edits
        for doc_id, row in rows_by_id.items()
        for leak in row.leaks
    }
    assert leaks == brute_force_leaks(texts, [item], tolerance)


def test_drops_thirteen_word_quotes_and_keeps_four_word_quotes(spark):
    item = words(60, "item")
    long_quotes, short_quotes = (
        [" ".join(item[i : i + size]) for i in range(len(item) - size + 1)]
        for size in (13, 4)
    )
    clean_df = drop_contaminated(
        documents(spark, long_quotes + short_quotes), items(spark, [" ".join(item)])
    )
    assert sorted(row.text for row in clean_df.collect()) == sorted(short_quotes)


def test_detects_long_match_when_every_window_exceeds_edit_limit(spark):
    item = "".join(words(40, "item"))[:75]
    # Deliberately corrupt the middle of the item.
    [row] = find_leaks(
        documents(spark, [item[:35] + "7" * 6 + item[41:]]), items(spark, [item])
    ).collect()
    assert list(map(tuple, row.leaks)) == [(0, 6, 0, 75)]


def test_locates_leak_at_end_of_very_long_text(spark):
    item = generate_text(40, "item")
    prefix = "😀 " + generate_text(150_000, "lead") + "... "
    benchmark = items(spark, [(7, item), (7, item), (None, item)])
    [row] = find_leaks(documents(spark, [prefix + item + "!"]), benchmark).collect()
    assert list(map(tuple, row.leaks)) == [(7, 0, len(prefix), len(prefix + item))]


@pytest.mark.parametrize("page_bytes", [1 << 20, 400])
def test_filtering_preserves_clean_rows_for_any_page_size(spark, page_bytes):
    benchmark = [generate_text(25, seed) for seed in range(5)]
    docs = documents(
        spark,
        [
            None,
            generate_text(50, "clean"),
            " ".join(benchmark),
            benchmark[3],
            (1, generate_text(50, "clean")),
        ],
    )
    clean_df = drop_contaminated(docs, items(spark, benchmark), page_bytes=page_bytes)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 1, 1]
    leaks_df = find_leaks(docs, items(spark, benchmark), page_bytes=page_bytes)
    leaks = dict(leaks_df.select("doc_id", "leaks.item_id").collect())
    assert leaks == {0: [], 1: [], 2: [0, 1, 2, 3, 4], 3: [3]}


def test_handles_empty_inputs_and_rejects_invalid_criteria(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), items(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_leaks(documents(spark, []), items(spark, [generate_text(30, 0)])).count()
        == 0
    )
    with pytest.raises(ValueError, match="share a q-gram"):
        MatchCriteria(error_rate=0.2, q=10)


def test_query_flags_quoted_items_with_few_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    benchmark = [
        normalize_text(item.text).strip()
        for item in read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = {
        doc.doc_id: normalize_text(doc.text)
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in benchmark)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 2
    )
