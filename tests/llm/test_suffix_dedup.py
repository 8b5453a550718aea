import pytest
from riskframe.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import sort_rows, make_documents, edge_case_rows, random_text

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_repeated_words", "n_removed_words")


def assert_matches_brute_force(spark, rows, min_words):
    result = remove_repeated_passages(
        make_documents(spark, rows, clashing=True), min_words
    )
    assert sort_rows(result.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force.repeated_passages(rows, min_words)
    )


def test_keeps_first_occurrence_and_reports_code_point_offsets(spark):
    rows = [(2, "😀 a b\nc d é"), (1, "x a  b c d"), (3, "a b c x")]
    result = remove_repeated_passages(make_documents(spark, rows), min_words=4)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert [rows_by_id[n].text for n in (1, 2, 3)] == ["x a  b c d", "😀 é", "a b c x"]
    assert [rows_by_id[n].repeated_spans for n in (1, 2, 3)] == [
        [(2, 10)],
        [(2, 9)],
        [],
    ]
    assert [rows_by_id[n].removed_spans for n in (1, 2, 3)] == [[], [(2, 9)], []]


@pytest.mark.parametrize(("length", "vocabulary"), [(2, 40), (9, 3), (14, 2)])
def test_small_vocabularies_match_brute_force_across_blocks(
    spark, as_if_large, length, vocabulary
):
    assert_matches_brute_force(
        spark, [(n, random_text(n, 5 * n, vocabulary)) for n in range(40)], length
    )


@pytest.mark.parametrize("length", [50, 120])
def test_frequent_passage_and_edge_cases_match_brute_force(spark, as_if_large, length):
    shared = random_text("a", 130)
    at_threshold = random_text("b", length)
    below_threshold = random_text("c", length - 1)
    rows = [
        (n, f"{random_text(n, n)} {shared} {random_text(-n - 0.5, 9)}")
        for n in range(150)
    ]
    rows += [
        (200 + n, f"u{n} {at_threshold} v{n} {below_threshold} x{n}") for n in range(2)
    ]
    rows += [
        (300, "echo " * 400),
        (301, f"{random_text('long', 30_000)} {at_threshold}"),
    ]
    assert_matches_brute_force(
        spark, rows + edge_case_rows(random_text("odd", 140)), length
    )


def test_empty_table_preserves_columns(spark):
    result = remove_repeated_passages(make_documents(spark, [], clashing=True))
    assert result.collect() == []
    assert result.columns[:4] == ["doc_id", "text", "id", "version"]
