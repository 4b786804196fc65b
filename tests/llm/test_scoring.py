import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strayflow.llm.queries import language_model_scores, read_table
from strayflow.llm.scoring import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def bit_contexts(text, depth: int):
    """Yield (bit prefix within the byte, preceding bytes reversed, bit) for each bit of the text and its end marker."""
    content = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(content)):
        bits = f"{content[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                content[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


class ReferenceContextTreeWeighting:
    """Reference context-tree weighting that processes one bit at a time and predicts from root probability ratios."""

    def __init__(self) -> None:
        self.counts = defaultdict(lambda: [0, 0])
        self.estimates = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def log_chance(
        self, bit_prefix: str, context: bytes, bit: int, learn: bool
    ) -> float:
        log_ratio = None
        for level in reversed(range(len(context) + 1)):
            node = bit_prefix, context[:level]
            estimate = self.estimates[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children = self.children[node] + (log_ratio or 0)
            weighted = (
                estimate
                if log_ratio is None
                else np.logaddexp(estimate, children) - math.log(2)
            )
            log_ratio = weighted - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.estimates[node], self.children[node], self.weighted[node] = (
                    estimate,
                    children,
                    weighted,
                )
        return log_ratio


def reference_unigram_stats(texts, held_out) -> list[tuple]:
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    scores = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        for doc_tokens in tokens
    ]
    return [
        (len(doc_tokens), sum(token in counts for token in doc_tokens), total, score)
        for doc_tokens, score in zip(tokens, scores)
    ]


@pytest.mark.parametrize("depth", [0, 5])
def test_scores_match_reference_context_tree_weighting(spark, depth):
    texts = [
        *(text and text[:300] for text in EDGE_CASE_TEXTS),
        *(generate_text(25, seed % 9).title() for seed in range(14)),
    ]
    actual = collect_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") % 3 == 2, depth)
    )
    reference_model = ReferenceContextTreeWeighting()
    for doc_id, text in enumerate(texts):
        for bit_context in bit_contexts(text, depth) if doc_id % 3 != 2 else ():
            reference_model.log_chance(*bit_context, learn=True)
    for doc_id, expected_stats in enumerate(
        reference_unigram_stats(
            texts, [doc_id % 3 == 2 for doc_id in range(len(texts))]
        )
    ):
        log_probs = [
            reference_model.log_chance(*bit_context, learn=False)
            for bit_context in bit_contexts(texts[doc_id], depth)
        ]
        assert actual[doc_id].score == pytest.approx(
            sum(log_probs) / math.log(10), rel=1e-8
        )
        assert actual[doc_id].bits_per_byte == pytest.approx(
            -8 * np.mean(log_probs) / math.log(2), rel=1e-8
        )
        assert actual[doc_id][2:6] == pytest.approx(expected_stats)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = documents(
        spark, [None, generate_text(200_000, 0), (0, None), (None, "no id")]
    )
    rows = score_documents(docs_df, F.lit(True), depth=1).collect()
    assert sorted(row[2:6] for row in rows) == [
        (1, 0, 0, 0),
        (1, 0, 0, 0),
        (200_001, 0, 0, 0),
    ]
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * 3)
    assert score_documents(documents(spark, []), depth=1).count() == 0


def test_scores_query_matches_unigram_stats_and_generalizes_to_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    actual = collect_by_id(language_model_scores(spark, data_dir))
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    for doc, is_held_out, expected_stats in zip(
        docs, held_out, reference_unigram_stats([doc.text for doc in docs], held_out)
    ):
        assert actual[doc.doc_id][1:6] == pytest.approx((is_held_out, *expected_stats))
    assert (
        np.median([row.bits_per_byte for row in actual.values() if row.held_out]) < 3.2
    )
