"""Extract tag path, hashed bag-of-words and layout features for each leaf block of a page."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from strayflow.llm.markup import BLOCK_TAGS, Page, parse_attributes
from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import lengths_to_segment_ids

# Tags, roles and class or id tokens that sites commonly use to identify page regions.
REGION_NAMES = {
    "article": "article main content entry post story".split(),
    "header": "header masthead topbar".split(),
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager".split(),
    "sidebar": "aside sidebar side complementary widget related recommended popular trending share social".split(),
    "notice": "dialog notice cookie cookies consent gdpr popup modal alert disclaimer".split(),
    "advert": "ad ads advert advertisement advertising banner promo sponsor sponsored".split(),
    "form": "form button newsletter subscribe signup login search".split(),
    "comments": "comments comment replies reply respond responses discussion".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
}
# Tokens that mark a class name as a state or topic rather than a region, as in "has-sidebar" or "tag-advertising".
_QUALIFIERS = frozenset(
    "has with without no open closed enabled disabled tag category".split()
)
_WORD_HASH_BUCKETS = {
    name: 1 << i for i, names in enumerate(REGION_NAMES.values()) for name in names
}
_TAG_BITS = {tag: 1 << len(REGION_NAMES) + i for i, tag in enumerate(BLOCK_TAGS)}
_NAMED_BITS = len(REGION_NAMES) + len(BLOCK_TAGS)
_PATH_BITS = 64
_ARTICLE = _WORD_HASH_BUCKETS["article"]
_ANY_REGION = (1 << len(REGION_NAMES)) - 1
_WORD_BUCKETS = 32
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_CACHE_ENTRIES = 50_000


class BlockFeatureExtractor:
    """Extracts block features, caching start tag bitmasks because the same tags repeat across a site's pages."""

    def __init__(self) -> None:
        self._known: dict[tuple[str, str], int] = {}

    def features(self, pages: Sequence[Page]) -> np.ndarray:
        """Return a feature matrix with one row per block across all pages. Requires at least one block."""
        path_masks, layout_features = [], []
        for page in pages:
            own_masks, inherited_masks = self._paths(page)
            for block in page.blocks:
                path_masks.append(
                    (
                        inherited_masks[block.element],
                        own_masks[page.elements[block.element].parent],
                        own_masks[block.element],
                    )
                )
            layout_features += _extract_layout_features(page)
        path_bits = np.unpackbits(
            np.array(path_masks, np.uint64).view(np.uint8), axis=1
        )
        word_features = _word_vectors(
            [block.text for page in pages for block in page.blocks]
        )
        return np.hstack(
            [path_bits, word_features, np.array(layout_features)], dtype=np.float32
        )

    def declared_labels(self, page: Page) -> np.ndarray:
        """Flag the blocks that the page's markup places inside an ``article`` element and in no other region."""
        inherited_masks = self._paths(page)[1]
        article_mask = _ARTICLE | _TAG_BITS["article"]
        return np.array(
            [
                inherited_masks[block.element] & (_ANY_REGION | article_mask)
                == article_mask
                for block in page.blocks
            ],
            bool,
        )

    def _paths(self, page: Page) -> tuple[list[int], list[int]]:
        """Return each element's own tag and attribute bitmask, and its union with the bitmasks of its ancestors."""
        own_masks, inherited_masks = [0], [0]
        for element in page.elements[1:]:
            mask = self._names(element.tag, element.raw_attributes)
            if (
                inherited_masks[element.parent] & _TAG_BITS["article"]
                or mask & _ARTICLE
            ):
                # A header inside an article holds its headline, so don't treat it as the site header.
                mask &= ~_WORD_HASH_BUCKETS["header"]
            own_masks.append(mask)
            inherited_masks.append(inherited_masks[element.parent] | mask)
        return own_masks, inherited_masks

    def _names(self, tag: str, raw_attributes: str) -> int:
        if (tag, raw_attributes) not in self._known:
            if len(self._known) >= _MAX_CACHE_ENTRIES:
                self._known.clear()
            attributes = parse_attributes(raw_attributes)
            mask = _TAG_BITS[tag] | _WORD_HASH_BUCKETS.get(tag, 0)
            for token in _tokenize_attributes(attributes):
                hash_bit = 1 << _NAMED_BITS + zlib.crc32(token.encode()) % (
                    _PATH_BITS - _NAMED_BITS
                )
                mask |= _WORD_HASH_BUCKETS.get(token, hash_bit)
            if "hidden" in attributes or "display:none" in attributes.get(
                "style", ""
            ).replace(" ", ""):
                mask |= _WORD_HASH_BUCKETS["notice"]
            self._known[tag, raw_attributes] = 0 if tag in ("html", "body") else mask
        return self._known[tag, raw_attributes]


def _tokenize_attributes(attributes: dict[str, str]) -> list[str]:
    """Split class, id and role names into lower-case tokens, skipping names that contain a qualifier."""
    names = " ".join(
        attributes.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    tokenized_names = (
        [token.lower() for token in _NAME_PARTS.findall(name)] for name in names
    )
    return [
        token
        for tokens in tokenized_names
        if _QUALIFIERS.isdisjoint(tokens)
        for token in tokens
    ]


def _extract_layout_features(page: Page) -> list[tuple]:
    elements = page.elements
    # A block's container is the parent of its element, or the element itself if it contains multiple blocks.
    block_counts = Counter(block.element for block in page.blocks)
    containers = [
        (
            block.element
            if block_counts[block.element] > 1
            else elements[block.element].parent
        )
        for block in page.blocks
    ]
    non_link_chars = [0.0] * len(elements)
    for block, container in zip(page.blocks, containers):
        non_link_chars[container] += len(block.text) * (1 - block.linked_share)
    total_chars = sum(non_link_chars) + 1
    main_container = non_link_chars.index(max(non_link_chars))
    in_main_container = [main_container == 0]
    for index, element in enumerate(elements[1:], start=1):
        in_main_container.append(
            index == main_container or in_main_container[element.parent]
        )

    features = []
    for block, container, next_block in zip(
        page.blocks, containers, [*page.blocks[1:], None]
    ):
        element = elements[block.element]
        levels_opened, levels_closed = (
            element.depth - block.shared_depth,
            element.depth - (next_block.shared_depth if next_block else 0),
        )
        features.append(
            (
                min(math.log1p(len(block.text)), 7) / 3 - 1,
                block.linked_share,
                non_link_chars[container] / total_chars,
                container == main_container,
                in_main_container[block.element],
                block.text[-1] in ".!?",
                page.title.startswith(block.text),
                *(levels_opened > threshold for threshold in (1, 2, 3)),
                *(levels_closed > threshold for threshold in (1, 2, 3)),
            )
        )
    return features


def _word_vectors(block_texts: list[str]) -> np.ndarray:
    buffer = TextBuffer.of(pa.array(block_texts, pa.large_string())).lowered()
    words = buffer.words()
    word_counts = np.diff(words.bounds)
    buckets = (
        buffer.hashes(words.starts, words.lengths) % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    bucket_counts = np.bincount(
        lengths_to_segment_ids(word_counts) * _WORD_BUCKETS + buckets,
        minlength=len(block_texts) * _WORD_BUCKETS,
    )
    return bucket_counts.reshape(len(block_texts), -1) / (word_counts[:, None] + 4)
