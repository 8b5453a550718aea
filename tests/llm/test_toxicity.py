"""The insults in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from riskframe.llm.toxicity import ToxicityModel
from riskframe.runtime import create_small_df
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "zlatsch", "fümpel"]


def make_toxic_text(seed):
    words = random_text(seed, 80, 300).split() + INSULTS
    random.Random(seed).shuffle(words)
    return " ".join(words)


def make_label_df(spark, pairs):
    records = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return with_conflicting_columns(
        create_small_df(spark, records, "doc_id long, toxic int")
    )


def score_by_doc_id(spark, model, rows):
    scored_rows = model.score(make_documents(spark, rows, clashing=True)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    return {row.doc_id: row for row in scored_rows}


def fit(spark):
    rows = [(n, f"{random_text(n, 10 + n, 300)} grobnest") for n in range(150)]
    rows += [(200 + n, make_toxic_text(n)) for n in range(30)]
    labels = [(n, int(n >= 200)) for n, _ in rows]
    labels += [
        (200, 0),
        (200, 1),
        (None, 1),
        (900, 0),
        (901, None),
        (903, 0),
        (902, 7),
        (999, 1),
    ]
    docs = make_documents(spark, rows + edge_case_rows("w1 w2"), clashing=True)
    return ToxicityModel.fit(docs, make_label_df(spark, labels), max_examples=100)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_fit_produces_same_model_without_broadcasting_labels(spark, model, as_if_large):
    assert fit(spark) == model


def test_model_save_load_round_trip(model, store):
    model.save(store)
    assert ToxicityModel.load(store) == model


def test_detects_insults_case_insensitively_as_whole_words(spark, model):
    rows = [
        (1, make_toxic_text("new")),
        (2, make_toxic_text("loud").upper().replace(" ", "—")),
    ]
    rows += [(3, random_text("new", 80, 300)), (4, "grobnest ungrobnik " * 30)]
    predictions = score_by_doc_id(spark, model, rows)
    assert [predictions[n].score >= 0.5 for n in (1, 2, 3, 4)] == [
        True,
        True,
        False,
        False,
    ]


def test_scores_long_text_without_truncation(spark, model):
    long_text = random_text("long", 10_000 * model.window_words, 300)
    predictions = score_by_doc_id(
        spark, model, [(1, long_text), (2, f"{long_text} {make_toxic_text('end')}")]
    )
    assert (predictions[1].n_windows, predictions[1].n_flagged) == (10_000, 0)
    assert predictions[2].n_flagged >= 1 and predictions[2].score > predictions[1].score


def test_edge_case_rows_score_as_non_toxic(spark, model):
    predictions = score_by_doc_id(spark, model, edge_case_rows("w1 w2"))
    assert max(row.score for row in predictions.values()) < 0.5
    assert predictions[900].score == predictions[901].score
    assert score_by_doc_id(spark, model, []) == {}


@pytest.mark.parametrize("rows", [[], [(1, "calm words")]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, rows):
    model = ToxicityModel.fit(
        make_documents(spark, rows), make_label_df(spark, [(1, 0)])
    )
    predictions = score_by_doc_id(spark, model, [(1, make_toxic_text(1)), (2, None)])
    assert max(row.score for row in predictions.values()) < 0.5
