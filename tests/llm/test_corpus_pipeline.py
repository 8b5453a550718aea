import pytest

import corpus_pipeline
from tests.llm.samples import make_documents, edge_case_rows, random_text


def test_resumed_run_skips_completed_stages(spark, tiny_dir, tmp_path, monkeypatch):
    calls = []

    def stage(session, docs, data_dir):
        calls.append(data_dir)
        if len(calls) == 2:
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    assert not corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).isEmpty()
    assert len(calls) == 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, small_dir, name, stage):
    rows = [*edge_case_rows("w1 w2"), (1, random_text("long", 60_000))]
    docs = make_documents(spark, rows, clashing=True).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, small_dir)
    assert result.count() == (5 if name == "simhash_near_dedup" else len(rows))
    assert (
        name == "bpe_encoding"
        or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert stage(spark, docs.limit(0), small_dir).collect() == []
