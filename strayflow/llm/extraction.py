"""Extract the main text of web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

A bidirectional LSTM processes a page as a sequence of leaf blocks and uses full-page context to classify each as main
content or boilerplate. No manual labels are needed: it is trained on sampled pages whose markup identifies the main
content, and on synthetic pages that place the sampled text in other layouts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm import lstm
from strayflow.llm.block_features import BlockFeatureExtractor
from strayflow.llm.frames import sample_by_hash
from strayflow.llm.layouts import SyntheticPage
from strayflow.llm.markup import Page, parse_page
from strayflow.llm.texts import TextBuffer
from strayflow.operators.partitions import spread

_MAX_TRAINING_BLOCKS = 400
_MAX_TEMPLATE_BLOCKS = 12


def train_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 100_000,
    templates: int = 6000,
    epochs: int = 6,
    seed: int = 0,
) -> lstm.Parameters:
    """Train the block labeller on pages sampled by id hash, plus ``templates`` synthetic pages.

    The sample has at most ``max_pages`` pages of up to ``max_page_bytes`` each; these limits apply only to training.
    If no sampled page is usable, the model is trained on synthetic pages alone.
    """
    eligible_df = pages.filter(F.octet_length("html").between(1, max_page_bytes))
    sample_df = sample_by_hash(
        eligible_df, "page_id", max_pages, pages.count(), seed
    ).select(F.make_valid_utf8("html"))
    sample = [parse_page(html) for html, in sample_df.collect()]

    feature_extractor = BlockFeatureExtractor()
    rng = random.Random(seed)
    labelled = [
        (page, feature_extractor.declared_labels(page))
        for page in sample
        if len(page.blocks) <= _MAX_TRAINING_BLOCKS
    ]
    labelled = [(page, labels) for page, labels in labelled if labels.any()]
    page_texts = [
        [block.text for block in page.blocks if not block.linked_share]
        for page in sample
    ]
    page_texts = [blocks for blocks in page_texts if blocks] or [
        ["Some words that stand in for a paragraph. " * 6]
    ]
    filler_texts = [text for blocks in page_texts for text in blocks]
    for _ in range(templates):
        blocks = rng.choice(page_texts)
        synthetic_page = SyntheticPage(
            rng.choices(blocks, k=rng.randint(1, _MAX_TEMPLATE_BLOCKS)),
            filler_texts,
            rng,
        )
        labelled.append(
            (parse_page(synthetic_page.markup), np.array(synthetic_page.labels))
        )
    examples = [
        (feature_extractor.features([page]).astype(np.float16), labels)
        for page, labels in labelled
    ]
    return lstm.train(examples, epochs, seed)


def extract_main_text(pages: DataFrame, model_params: lstm.Parameters) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's ``html``, one block per line.

    Every block of every page is classified, and extraction needs no shuffle. Pages that are null, empty or have no
    main content produce an empty string. Ids and URLs are passed through, including nulls and duplicates.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_extractor = BlockFeatureExtractor()
        for batch in batches:
            for row_slice, _ in TextBuffer.of(batch["html"]).chunks():
                parsed_pages = [
                    parse_page(html or "")
                    for html in batch["html"][row_slice].to_pylist()
                ]
                texts = pa.array(
                    extract_page_texts(parsed_pages, model_params, feature_extractor),
                    pa.string(),
                )
                yield batch[row_slice].drop_columns("html").append_column("text", texts)

    html_df = spread(
        pages.select(
            F.col("page_id").cast("long"),
            "url",
            F.make_valid_utf8("html").alias("html"),
        )
    )
    return html_df.mapInArrow(extract, "page_id long, url string, text string")


def extract_page_texts(
    pages: Sequence[Page],
    model_params: lstm.Parameters,
    feature_extractor: BlockFeatureExtractor,
) -> list[str]:
    lengths = np.array([len(page.blocks) for page in pages])
    is_main = iter(
        lstm.BiLstmPass(model_params, feature_extractor.features(pages), lengths).logits
        > 0
        if lengths.any()
        else ()
    )
    return [
        "\n".join(block.text for block in page.blocks if next(is_main))
        for page in pages
    ]
