import hashlib
import random

import pytest
from riskframe.llm.corpus import Corpus
from riskframe.llm.line_dedup import (
    remove_repeated_lines,
    find_candidate_duplicate_lines,
)
from tests.llm import brute_force
from tests.llm.samples import sort_rows, make_documents, edge_case_rows, random_text

NOTICE = "all rights are reserved"


def cut(spark, rows, **options):
    result = remove_repeated_lines(
        make_documents(spark, rows, clashing=True), **options
    )
    return sort_rows(result.select("doc_id", "text", "n_lines", "n_dropped").collect())


def test_deduplication_requires_three_documents_and_twenty_characters(spark):
    short_line = "é" * 19
    two_doc_line = "in two documents, thrice"
    rows = [
        (1, f"{NOTICE}\n{short_line}\n{NOTICE}"),
        (2, f" {NOTICE.upper()}\r\n{short_line}\n{two_doc_line}\n"),
        (3, f"{two_doc_line}\n{NOTICE}\n{short_line}\n{NOTICE}\n{two_doc_line}"),
    ]
    assert cut(spark, rows) == [
        (1, rows[0][1], 3, 0),
        (2, f"{short_line}\n{two_doc_line}\n", 4, 1),
        (3, f"{two_doc_line}\n{short_line}\n{two_doc_line}", 5, 2),
    ]


@pytest.mark.parametrize(
    ("keep", "owner", "size"), [("first", min, 1 << 20), ("last", max, 8)]
)
def test_skew_and_edge_cases_match_brute_force_across_filter_sizes(
    spark, as_if_large, keep, owner, size
):
    rng = random.Random(1)
    lines = [random_text(n, n % 7) for n in range(900)]
    rows = [(n, "\n".join([*rng.choices(lines, k=6), NOTICE])) for n in range(300)]
    rows += [
        (500, "\n".join(lines * 40)),
        *edge_case_rows(f"{NOTICE}\n{random_text('odd', 9)}"),
    ]
    result = cut(spark, rows, keep=keep, max_filter_bytes=size)
    assert result == sort_rows(brute_force.repeated_lines(rows, owner))


def test_candidate_filter_has_low_false_positive_rate(spark):
    unique_lines = [random_text(n, 6) for n in range(3000)]
    rows = [(n, "\n".join([*unique_lines[n::300], NOTICE])) for n in range(300)]
    texts = Corpus.of(make_documents(spark, rows), "text", "doc_id").rows
    assert (
        300
        <= find_candidate_duplicate_lines(texts, 20, 1 << 20).count()
        < 300 + 0.03 * 3000
    )


def test_broadcast_filter_with_one_bit_per_line_excludes_most_unique_lines(spark):
    unique_lines = [random_text(n, 6) for n in range(24_000)]
    rows = [(n, "\n".join([*unique_lines[n::300], NOTICE])) for n in range(300)]
    texts = Corpus.of(make_documents(spark, rows), "text", "doc_id").rows
    candidate_count = find_candidate_duplicate_lines(
        texts, 20, len(unique_lines) // 8
    ).count()
    assert 300 <= candidate_count < 300 + 0.1 * len(unique_lines)


def test_handles_empty_input_and_null_text(spark):
    assert cut(spark, []) == []
    assert cut(spark, [(1, None)]) == [(1, None, 1, 0)]
