import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.llm import near_duplicates
from strayflow.llm.components import connected_components
from strayflow.llm.frames import CheckpointStore
from strayflow.llm.near_duplicates import drop_near_duplicates, similarity_classes
from strayflow.llm.parity import BlockKeys, ShingleSets
from strayflow.llm.queries import near_duplicate_classes, read_table
from strayflow.llm.texts import TextBuffer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def shingles(text, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted([components[left], components[right]])
        components = (
            {
                node: low if label == high else label
                for node, label in components.items()
            }
            if low < high
            else components
        )
    return components


def brute_force_near_duplicates(
    docs: dict, width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    components = reference_connected_components(
        docs,
        (
            pair
            for pair in combinations(docs, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in docs
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 70),
    st.integers(0, 70),
    st.sampled_from([30, 50, 80, 95, 100]),
)
def test_similar_sets_share_required_block_keys_and_sketch_distance_is_lower_bound(
    overlap, left_only, right_only, percent
):
    texts = [
        " ".join(map(str, range(-left_only, overlap))),
        " ".join(map(str, range(overlap + right_only))),
    ]
    shingle_sets = ShingleSets.of_texts(TextBuffer.of(pa.array(texts)), width=1)
    assert (
        np.bitwise_count(np.bitwise_xor(*shingle_sets.folded_sketches())).sum()
        <= left_only + right_only
    )
    if 100 * overlap >= percent * (overlap + left_only + right_only):
        blocks = BlockKeys.of(shingle_sets, percent)
        sketches = zip(
            map(set, np.split(blocks.keys, blocks.counts.cumsum())), blocks.needed
        )
        assert any(
            len(left[0] & right[0]) >= max(left[1], right[1])
            for left, right in combinations(sketches, 2)
        )


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(5, 80, 2000), (2, 50, 500_000)]
)
def test_similarity_classes_match_brute_force(spark, width, percent, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    rng = random.Random(0)
    chain_words = words(400, "ribbon")
    boilerplate = generate_text(100, "boilerplate")
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "ab ab",
        "É",
        "é",
        "AB\tab\nab\x0bab\rab",
        "a b",
        "a b",
    ]
    texts += [
        " ".join(chain_words[start : start + 94])
        for start in [*range(0, 200, 10), 201, 211]
    ]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(9, 40), seed)}"
        for seed in range(120)
    ]
    texts += [generate_text(60, "copied")] * 80 + [
        generate_text(20_000, "long"),
        generate_text(16_001, "long"),
        generate_text(12_000, "long"),
    ]
    for size in (6, 12, 33, 68, 131, 260):
        for _ in range(12):
            tokens = words(size, size)
            for pos in rng.sample(range(size), rng.randint(1, 1 + size // 35)):
                tokens[pos] = str(rng.random())
            texts.append(" ".join(tokens))
    docs = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    classes_df = similarity_classes(
        documents(spark, list(docs.items())), width, percent
    )
    assert sorted(map(tuple, classes_df.collect())) == brute_force_near_duplicates(
        docs, width, percent
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 600)),
        (7000, 7000),
        (900, 200),
    ]
    with CheckpointStore(spark, "test") as checkpoints:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "left long, right long"), checkpoints
            ).collect()
        )
    assert actual == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 600), 900], 200),
    }


def test_deduplication_keeps_lowest_id_per_class_and_all_blank_texts(spark):
    docs = documents(
        spark,
        [
            None,
            None,
            "",
            generate_text(80, 1),
            generate_text(80, 1),
            generate_text(78, 1),
            (2, ""),
            (None, "x"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, 1, 2, 2, 3]


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = {
        doc.doc_id: doc.text
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    assert sorted(
        map(tuple, near_duplicate_classes(spark, data_dir).collect())
    ) == brute_force_near_duplicates(docs)
