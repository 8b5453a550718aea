"""Tests for request parsing and scoring. All malformed request bodies are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest

from riskframe.jobs import serving
from riskframe.ml.model import Member, Node, RiskModel
from riskframe.plans.requests import batch_scoring_job
from tests.helpers import (
    add_table_file,
    load,
    physical_plan,
    make_request,
    rows,
    table,
)


def parse_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            body, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
        number, code = record.get("n"), record.get("code")
    except (ValueError, AttributeError):
        return None, None, "body"
    if isinstance(number, str) and re.fullmatch("-?[0-9]+", number):
        number = Decimal(number)
    is_bigint = (
        isinstance(number, Decimal) and abs(number) < 2**63 and number == int(number)
    )
    fields = {
        "n": int(number) if is_bigint else None,
        "code": "?" if code is None else code if isinstance(code, str) else None,
    }
    return (
        *fields.values(),
        ",".join(name for name in fields if fields[name] is None) or None,
    )


def test_filtering_on_accepted_does_not_reparse_json(spark, tiny_dir):
    parsed_df = serving.parse_and_validate_requests(
        spark.read.parquet(f"{tiny_dir}/score_requests.parquet")
    )
    parse_count = physical_plan(parsed_df).count("from_json")
    assert physical_plan(parsed_df.filter("accepted")).count("from_json") == parse_count


def test_batch_scores_valid_requests_once_and_quarantines_invalid(spark, store):
    split_node = Node(
        2, feature="number_inpatient", threshold=2.0, left_node=1, right_node=2
    )
    model = RiskModel([Member(0.0, [[split_node, Node(1, 0.0), Node(1, 40.0)]])])
    bad_request = make_request(3, age=57)
    requests = [
        make_request(1),
        make_request(1),
        make_request(2, number_inpatient="2"),
        bad_request,
        bad_request,
    ]
    for _ in range(2):
        responses_df = serving.run_batch_scoring(
            table(spark, "score_requests", requests), model, store
        )
    assert rows(responses_df) == [(1, 0.0, 0.5), (2, 1.0, 1.0)]
    rejected = rows(
        store.read("rejected_requests"), "request_id", "errors", "rejected_body"
    )
    assert rejected == [(3, "age", bad_request["body"])]


def test_scoring_raises_without_saved_model(spark, tiny_dir, tmp_path):
    with pytest.raises(LookupError, match="no saved model"):
        batch_scoring_job(spark, str(tmp_path))
    add_table_file(tmp_path, "saved_model", load(tiny_dir, "saved_model")[:0])
    with pytest.raises(LookupError, match="no saved model"):
        batch_scoring_job(spark, str(tmp_path))
