"""Find and mask credentials in text using only Spark SQL expressions.

Two kinds of detector report spans. Regex rules match known secret formats. The entropy scan needs no format: it slides
a window over every run of one character class and reports the run if any window has high entropy. Each row is
processed independently, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.frames import select_id_and_text, drop_null_ids, let

_SUM_BLOCK = 256
_PAGE_CHARACTERS = 512


@dataclass(frozen=True)
class Rule:
    """Detects leftmost, non-overlapping matches of ``pattern``. ``group`` captures the secret and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits`` of entropy per character.

    The run must also contain a match of the regular expression ``requires``.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    requires: str = ""

    @property
    def candidates(self) -> Rule:
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return Rule(self.kind, f"{char_pattern}{{{self.window},}}")


def entropy_threshold(
    alphabet_size: int, window: int, miss_rate: float = 0.001
) -> float:
    """Return the entropy, in bits per character, reached by all but ``miss_rate`` of uniformly random windows."""

    def integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for count in range(1, min(total, max_part) + 1):
            yield from (
                (count, *rest) for rest in integer_partitions(total - count, count)
            )

    def entropy(counts: tuple[int, ...]) -> float:
        return sum(count / window * math.log2(window / count) for count in counts)

    def probability(counts: tuple[int, ...]) -> float:
        symmetry_factor = math.prod(
            map(math.factorial, [*counts, *Counter(counts).values()])
        )
        return (
            math.perm(alphabet_size, len(counts))
            * math.factorial(window)
            / (symmetry_factor * alphabet_size**window)
        )

    ranked = sorted(integer_partitions(window, window), key=entropy)
    return next(
        entropy(counts)
        for counts, cdf in zip(ranked, accumulate(map(probability, ranked)))
        if cdf > miss_rate
    )


def _build_key_class(kind: str, alphabet: str, window: int = 16) -> CharacterClass:
    """Build a class requiring a digit followed by a letter, since entropy cannot tell keys from words at this length."""
    return CharacterClass(
        kind,
        alphabet,
        window,
        entropy_threshold(len(alphabet), window),
        requires="[0-9][A-Za-z]",
    )


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
    _build_key_class("entropy_lower", string.ascii_lowercase + string.digits),
    _build_key_class("entropy_base32", string.ascii_uppercase + "234567"),
    _build_key_class("entropy_upper", string.ascii_uppercase + string.digits),
    _build_key_class("entropy_mixed", string.ascii_letters + string.digits),
)
# Strings that look random but are harmless.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",
    r"^[A-Z_/-]+$",
    # Words with numbers, unless digits and lowercase letters alternate repeatedly within one part.
    r"^(?!.*[0-9][a-z]++[0-9]++[a-z])[_/-]*+(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+[_/-]*+)++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567",
    r"^sha(256|384|512)-",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by rule and by entropy. The regular expressions in ``allow_list`` suppress only entropy findings.

    A rule's span covers just the secret. With ``whole_matches`` it also covers the matched prefix, such as ``token=``.
    """

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column) -> Column:
        """Return an array of ``(kind, start, end)``, sorted by start and then by detector.

        Offsets are zero-based code points and ``end`` is exclusive. Spans from different rules may overlap.
        An entropy span contained in an earlier span is dropped.
        """
        text = F.coalesce(text, F.lit(""))
        detectors = [(rule, _min_length_predicate(rule)) for rule in self.rules]
        detectors += [
            (char_class.candidates, self._looks_random(char_class))
            for char_class in self.classes
        ]
        detector_spans = [
            _find_rule_spans(text, rule, order, predicate, self.whole_matches)
            for order, (rule, predicate) in enumerate(detectors)
        ]

        def drop_contained_spans(spans: Column) -> Column:
            def filter_by_max_end(max_ends: Column) -> Column:
                def should_keep(span: Column, i: Column) -> Column:
                    prev_max_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                    return (span["order"] < len(self.rules)) | (
                        span["end"] > prev_max_end
                    )

                return F.filter(spans, should_keep)

            return F.when(
                F.size(spans) > 1,
                let(_prefix_scan(spans["end"], F.greatest), filter_by_max_end),
            ).otherwise(spans)

        spans = let(F.sort_array(F.concat(*detector_spans)), drop_contained_spans)
        return F.transform(
            spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def _looks_random(self, char_class: CharacterClass) -> Callable[[Column], Column]:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )
        threshold = char_class.min_bits - 1e-9
        return lambda run: (
            run.rlike(char_class.requires)
            & ~run.rlike(allow_pattern)
            & (max_window_entropy(run, char_class) >= threshold)
        )


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` in each full text. Null and empty texts have none; duplicate rows are kept."""
    return select_id_and_text(docs).select(
        "doc_id", scanner.spans(F.col("text")).alias("secrets")
    )


def mask_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask`` and update ``length_column`` to match.

    Rows without secrets, including those with a null text, are unchanged.
    """
    text = F.col("text")
    temp_col = "masked" + "_" * max(map(len, docs.columns))
    masked = let(
        scanner.spans(text),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    updates = {"text": F.coalesce(temp_col, text)}
    if length_column:
        updates[length_column] = F.coalesce(F.length(temp_col), length_column)
    return (
        drop_null_ids(docs)
        .withColumn(temp_col, masked)
        .withColumns(updates)
        .drop(temp_col)
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run at least one window long.

    If ``mass`` is the sum of ``c * log2(c)`` over a window's character counts, its entropy is
    ``log2(window) - mass / window``. Each step changes two counts, so only two terms of that sum need updating.
    """
    window = char_class.window
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(char_class.alphabet)).alias("counts"),
        F.lit(0.0).alias("mass"),
        F.lit(math.inf).alias("least"),
    )

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        removed_mass = F.when(
            outgoing >= 0, F.get(term_deltas, F.get(counts, outgoing) - 1)
        ).otherwise(0.0)
        mass = (
            state["mass"]
            - removed_mass
            + F.get(
                term_deltas,
                F.get(counts, incoming) - (incoming == outgoing).cast("int"),
            )
        )
        new_counts = F.transform(
            counts,
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        min_mass = F.when(step["full"], F.least(state["least"], mass)).otherwise(
            state["least"]
        )
        return F.struct(
            new_counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    codes = F.transform(
        F.split(run, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)) - 1,
    )
    return F.aggregate(
        let(codes, build_steps),
        initial_state,
        slide_window,
        lambda state: math.log2(window) - state["least"] / window,
    )


def _min_length_predicate(rule: Rule) -> Callable[[Column], Column]:
    return lambda secret: F.length(secret) >= rule.min_length


def _find_rule_spans(
    text: Column,
    rule: Rule,
    order: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Return the spans of a rule's secrets that satisfy ``predicate``, or of the whole matches containing them.

    Spark returns regex matches without their offsets, so offsets are computed as a cumulative sum of match and gap
    lengths. This runs only for the few texts that contain an accepted secret.
    """

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "order": F.lit(order),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def get_match_length(length: Column, match: Column) -> Column:
        return F.when(length.isNotNull(), F.length(match))

    def locate_spans(lengths: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(lengths))
        ends = _cumulative_sum(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        span_lengths = (
            F.zip_with(lengths, matches, get_match_length) if whole_matches else lengths
        )
        accepted = F.filter(
            F.zip_with(ends, span_lengths, build_span),
            lambda span: span["start"].isNotNull(),
        )
        return F.when(
            F.exists(lengths, lambda length: length.isNotNull()), accepted
        ).otherwise(F.array())

    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    return let(
        F.transform(
            secrets, lambda secret: F.when(predicate(secret), F.length(secret))
        ),
        locate_spans,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the sorted ``spans`` with ``mask``. Overlapping or adjacent spans share one mask."""

    def extract_gaps(pages: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                F.floor(offset / _PAGE_CHARACTERS).cast("int")
                for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substring(page_text, start % _PAGE_CHARACTERS + 1, end - start)

        def get_preceding_gap(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span["start"] > start), slice_text(start, span["start"])
            )

        return F.array_append(
            F.transform(spans, get_preceding_gap),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    max_ends_expr = _prefix_scan(
        F.transform(spans, lambda span: span["end"]), F.greatest
    )
    # Spark counts code points from the start of a string, so split long texts into pages for random access.
    pages_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)
    gaps = let(
        pages_expr,
        lambda pages: let(
            max_ends_expr, lambda max_ends: extract_gaps(pages, max_ends)
        ),
    )
    return F.array_join(gaps, mask)


def _cumulative_sum(numbers: Column) -> Column:
    return _prefix_scan(numbers, lambda left, right: left + right)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive scan of a non-empty, non-negative array. Works in blocks, as each append copies the array."""

    def append_total(totals: Column, value: Column) -> Column:
        return F.array_append(totals, combine(F.element_at(totals, -1), value))

    def scan_from_zero(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), append_total)

    def scan_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
        return F.transform(
            block_starts,
            lambda start: F.slice(
                scan_from_zero(F.slice(values, start, _SUM_BLOCK)), 2, _SUM_BLOCK
            ),
        )

    def propagate_carries(blocks: Column) -> Column:
        carries = F.slice(
            scan_from_zero(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        return F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.transform(
                block, lambda total: combine(carry, total)
            ),
        )

    return F.flatten(let(let(numbers, scan_blocks), propagate_carries))
