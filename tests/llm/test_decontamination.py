import hashlib

import pytest
from riskframe.llm.decontamination import measure_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def compute_contamination(spark, rows, items):
    benchmark = with_conflicting_columns(
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )
    return measure_contamination(
        make_documents(spark, rows, clashing=True), benchmark
    ).select(*RESULT_COLUMNS)


def assert_matches_brute_force(spark, rows, items):
    expected = brute_force.contamination(rows, items)
    assert sort_rows(compute_contamination(spark, rows, items).collect()) == sort_rows(
        expected
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = random_text("item", 13)
    rows = [
        (1, f"{random_text(1, 247)} {item.upper().replace(' ', ', ')}"),
        (2, f"{random_text(2, 248)} {item}"),
        (3, item.rsplit(" ", 1)[0]),
    ]
    assert sort_rows(
        compute_contamination(spark, rows, [(9, item), (10, item)]).collect()
    ) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
    ]


@pytest.mark.parametrize("lengths", [(13, 20, 60), (8, 12, 30), (0, 3, 5, 6, 14)])
def test_small_vocabulary_matches_brute_force(spark, lengths):
    items = [
        (n, random_text(f"item{n}", length, 2)) for n, length in enumerate(lengths * 2)
    ]
    rows = [(n, random_text(n, n * n, 2)) for n in range(30)]
    assert_matches_brute_force(spark, rows, items)


def test_edge_cases_match_brute_force_without_broadcast(spark, as_if_large):
    item = random_text("item", 30)
    items = [(1, item), (1, item), (None, random_text("x", 13))]
    items += [(2, None), (3, "?!"), (4, "Zwölf"), (5, "é")]
    rows = [
        *edge_case_rows(item),
        (1, random_text("x", 14)),
        (2, f"{random_text('long', 100_000)} {item}"),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_empty_tables(spark):
    assert compute_contamination(spark, [], [(1, "a b")]).collect() == []
    assert compute_contamination(spark, [(1, "a b")], []).collect() == [
        (1, 2, 0, [], False)
    ]
