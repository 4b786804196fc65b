import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strayflow.llm.queries import read_table, secret_findings
from strayflow.llm.secrets import (
    CHARACTER_CLASSES,
    SecretScanner,
    mask_secrets,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
)

# All keys, tokens and passwords in this file are fake test data.
RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc1HnG5sJf"
UPPER_HEX = "9F3A7C1E5B8D2046AC71E9"
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_rule_spans(text, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(3)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "ZZ99ZZ99ZZ",
        "0123cdef89ab",
        "x",
    ]
    return ["".join(rng.choices([*fragments, RANDOM_KEY], k=30)) for _ in range(count)]


def test_rule_spans_match_reference_regex_search(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(300),
        "token:token:abcdefg",
        "é secret=abcdef " * 3000,
    ]
    findings = collect_by_id(scan_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span)
            for span in findings[doc_id].secrets
            if span.kind in REFERENCE_SECRET_RULES
        ] == find_rule_spans(text)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(5)
    window_size = characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[-rng.randint(1, 40) :], k=window_size + extra
            )
        )
        for extra in range(60)
    ]
    for row in (
        documents(spark, texts)
        .select("text", max_window_entropy(F.col("text"), characters).alias("bits"))
        .collect()
    ):
        window_counts = [
            Counter(row.text[offset : offset + window_size]).values()
            for offset in range(len(row.text) - window_size + 1)
        ]
        max_entropy = max(
            -sum(
                count / window_size * math.log2(count / window_size) for count in counts
            )
            for counts in window_counts
        )
        assert row.bits == pytest.approx(max_entropy, abs=1e-9)


def test_entropy_scan_flags_random_strings_unless_allow_listed(spark):
    benign_text = (
        "3f2b8c1e-9d47-4a65-b0c3-7e1f5a9d2c84 QuickBrownFoxJumpsOverLazyDogs 90817263549081726354 "
        + "ab" * 11
    )
    texts = [
        f"😀 {RANDOM_KEY}.",
        f"id {UPPER_HEX}",
        benign_text,
        f"{RANDOM_KEY}EXAMPLE",
        f"token={RANDOM_KEY}",
    ]
    findings = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in scan_secrets(documents(spark, texts)).collect()
    }
    assert findings == {
        0: [("entropy_base64", 2, 30)],
        1: [("entropy_hex", 3, 25)],
        2: [],
        3: [],
        4: [("assign", 6, 34)],
    }
    unfiltered_findings = collect_by_id(
        scan_secrets(documents(spark, texts), SecretScanner(allow_list=()))
    )
    assert unfiltered_findings[2].secrets and unfiltered_findings[3].secrets


def test_random_keys_are_fully_masked_for_each_alphabet(spark):
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    digits = string.digits
    alphabets = [
        lower + digits,
        upper + "234567",
        upper + digits,
        lower + upper + digits,
    ]
    rng = random.Random(7)
    min_recall_by_length = {16: 0.88, 20: 0.95, 24: 0.98, 32: 0.99}
    cases = [
        (alphabet, length) for alphabet in alphabets for length in min_recall_by_length
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in cases
        for _ in range(1000)
    ]
    masked = mask_secrets(
        documents(spark, [f"use {key} here" for key in keys]), mask="§"
    ).collect()
    masked_counts = Counter(
        cases[row.doc_id // 1000] for row in masked if row.text == "use § here"
    )
    assert not {
        case: masked_counts[case]
        for case in cases
        if masked_counts[case] < 1000 * min_recall_by_length[case[1]]
    }


def test_scan_ignores_long_words_and_reports_multipart_key_once(spark):
    benign_text = "uncopyrightablewords UNCOPYRIGHTABLEWORDS XMLHttpRequestHandler base64encodedstring INVOICE2024061795"
    key = "k3x9q7m2w5z8r4t6b1-J5QX7MZ2WK4TB6RD3H-p8d2v6n4c9g3y7s5f1"
    findings = collect_by_id(scan_secrets(documents(spark, [benign_text, key])))
    assert not findings[0].secrets and list(map(tuple, findings[1].secrets)) == [
        ("entropy_base64", 0, len(key))
    ]


def test_masking_replaces_only_detected_spans_and_preserves_other_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(100),
        "é secret=abcdef " * 600,
        RANDOM_KEY,
    ]
    docs_df = documents(spark, texts)
    findings = collect_by_id(scan_secrets(docs_df))
    masked = collect_by_id(mask_secrets(docs_df, mask="§"))
    assert (
        list(masked[0].asDict()) == docs_df.columns
        and masked[0].text is None
        and masked[0].secrets == "secrets"
    )
    for doc_id, text in list(enumerate(texts))[1:]:
        secret_offsets = {
            offset
            for span in findings[doc_id].secrets
            for offset in range(span.start, span.end)
        }
        char_masked_text = "".join(
            "§" if offset in secret_offsets else character
            for offset, character in enumerate(text)
        )
        assert masked[doc_id].text == re.sub("§+", "§", char_masked_text)


def test_masking_handles_multi_megabyte_text_with_long_tokens(spark):
    benign_text = "é😀 " * 500_000 + "Word" * 100_000 + " "
    text = benign_text + RANDOM_KEY * 2000 + " token=abcdef" * 50_000
    [row] = mask_secrets(documents(spark, [text]), mask="§").collect()
    assert row.text == benign_text + "§" + " token=§" * 50_000


def test_findings_query_hashes_rule_spans_without_python_udfs_or_shuffle(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    findings_df = secret_findings(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings_df))
    findings = collect_by_id(findings_df)
    for doc in read_table(spark, data_dir, "documents").collect():
        spans, row = find_rule_spans(doc.text, whole_matches=True), findings[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_SECRET_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in findings.values())


def test_findings_query_reports_full_assignment_span_and_filters_on_value_length(
    spark, tmp_path
):
    expected = {
        '😀 Token = "abcdef"': "assign:2:17",
        "password=abcde": "",
        "secret:" + "ab" * 12: "assign:0:31,hex:7:31",
        "b" * 23 + "apikey=AKIA" + "Z" * 16: "hex:0:24,assign:23:50,access:30:50",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    findings = collect_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert (findings[doc_id].spans, findings[doc_id].base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_handles_empty_input_duplicate_rows_and_null_ids(spark):
    assert (
        scan_secrets(documents(spark, [])).count()
        == mask_secrets(documents(spark, [])).count()
        == 0
    )
    assert (
        scan_secrets(
            documents(spark, [(1, RANDOM_KEY), (1, RANDOM_KEY), (None, RANDOM_KEY)])
        ).count()
        == 2
    )
