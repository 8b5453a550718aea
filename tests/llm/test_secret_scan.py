"""All credentials in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from riskframe.llm.secret_scan import find_secrets, peak_entropy
from tests.llm.samples import sort_rows, make_documents, edge_case_rows, random_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q8ZrT1vX0pLm3Kd9WyB7nHs2Ue"


def find_reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (regex, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows, **options):
    result = find_secrets(
        make_documents(spark, rows, clashing=True), **options
    ).collect()
    return [(row.doc_id, [tuple(span)[:3] for span in row.secrets]) for row in result]


def test_known_patterns_match_python_regex_results(spark):
    parts = ["Token", "api_key", "ſecret", ": ", "=", '"', " "]
    parts += ["AKIA", "Q7" * 4, "0a1b2c3d", "😀", "\n"]
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(parts, k=200))) for n in range(300)]
    rows += [(300, "token: token: abcdefgh")]
    rows += [(301, f"{random_text(1, 50_000)} {'é passwd=hunter2 ' * 700}")]
    rows += edge_case_rows("secret = 'hunter2'")
    assert sort_rows(scan(spark, rows, classes=())) == sort_rows(
        (n, find_reference_spans(text)) for n, text in rows
    )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("abcdef"[: 1 + n % 6], k=8 + n))) for n in range(60)
    ]
    result = make_documents(spark, rows).select(
        "text", peak_entropy(col("text"), "abcdef", 8)
    )
    for text, peak in result.collect():
        expected = max(
            entropy(text[start : start + 8]) for start in range(len(text) - 7)
        )
        assert peak == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_unknown_key_formats_even_when_padded(spark):
    rows = [
        (1, f"é {RANDOM_KEY}."),
        (2, "x" * 500 + RANDOM_KEY),
        (3, "9F3A7C1E5B2D8046AFC3"),
    ]
    assert sort_rows(scan(spark, rows)) == [
        (1, [("entropy_base64", 2, 28)]),
        (2, [("entropy_base64", 0, 526)]),
        (3, [("entropy_hex", 0, 20), ("entropy_base64", 0, 20)]),
    ]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    benign_text = (
        "3f2b8c1e-9a47-4d05-b6e3-71c0a5d9f482 QuickBrownFoxJumpsOverLazy 31415926535897932384620 "
        f"usr/lib/python3/config-keymap {RANDOM_KEY}EXAMPLE"
    )
    assert scan(spark, [(1, benign_text)]) == [(1, [])]
    assert len(scan(spark, [(1, benign_text)], allow_list=())[0][1]) == 5
    assert scan(spark, [(1, "password=changeme")]) == [(1, [("assign", 9, 17)])]


def test_empty_table(spark):
    assert scan(spark, []) == []
