"""Test reports against hand-calculated expected values on a small synthetic dataset.

The data includes ties, nulls and duplicates. Expected values are independent of the library code.
"""

import json
from datetime import timedelta

import pytest

from riskframe.plans.catalog import PLANS
from tests.helpers import (
    START,
    add_table_file,
    make_df,
    make_message,
    make_request,
    rows,
    make_stay,
    table,
)

DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")


def coded(*codes):
    return dict(zip(DIAGNOSIS_COLUMNS, codes))


# Encounter 1 is duplicated. Patient 7 has two encounters.
# Encounter 4 has a null patient_nbr and a discharge disposition indicating death.
STAYS = [
    *[
        make_stay(
            1,
            patient_nbr=9,
            weight="[0-25)",
            insulin="Up",
            **coded("38.1", "38.1", "?"),
        )
    ]
    * 2,
    make_stay(2, patient_nbr=7, race="Asian", weight=">200", readmitted="<30")
    | coded("V22", None, "?"),
    make_stay(
        3,
        patient_nbr=7,
        gender="Female",
        num_procedures=None,
        **coded(None, "V22", "V22"),
    ),
    make_stay(
        4,
        patient_nbr=None,
        race=None,
        discharge_disposition_id=11,
        readmitted=None,
        **coded("8", None, None),
    ),
]
DICTIONARY = [
    ("V22", "b a", "twice"),
    ("V22", "b a", "twice"),
    ("V220", "A, b a", None),
    ("0381", "fever", "padded"),
    ("038", None, "blank"),
    ("381", None, "wrong hit"),
    (None, "no code", None),
]
# Columns: model_id, encounter_id, probability, label.
# Encounter 99 has no match in STAYS, and the last two rows are invalid (null probability or label).
SCORES = [
    (1, 1, 0.75, 1),
    (1, 1, 0.75, 1),
    (1, 2, 0.5, 1),
    (1, 4, 1.0, 0),
    (1, 99, 1.0, 1),
]
SCORES += [(2, 1, 1.0, 1), (2, 4, 0.0, 0), (2, 2, None, 1), (2, 3, 0.5, None)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def make_caller_request(caller, *args, **overrides):
        return {**make_request(*args, **overrides), "caller": caller}

    known_codes = coded("V22", "V22", "?")
    requests = [
        *[make_caller_request("app", 1, hour=3, race="other", **known_codes)] * 2,
        make_caller_request("app", 2, hour=1, race="other", **coded("V22", None, None)),
        make_caller_request("app", 3, **known_codes),
        *[
            make_caller_request(
                "app", 4, hour=5, age=None, num_procedures=1.5, race="rejected"
            )
        ]
        * 2,
        make_caller_request("app", 5, hour=2, age=None),
        {**make_caller_request(None, 6), "body": json.dumps([])},
    ]
    feed = [
        *[make_message(1, 1, **coded("V22", "8", None))] * 2,
        make_message(2, 1, **known_codes),
    ]
    model_runs = [{"model_id": n, "family": "f", "trained_at": START} for n in (2, 1)]
    scores_schema = (
        "model_id bigint, encounter_id bigint, probability double, label int"
    )
    dictionary_schema = "diagnosis string, long_text string, short_text string"
    tables = {
        "encounters": table(spark, "encounters", STAYS),
        "encounter_feed": table(spark, "encounter_feed", feed),
        "score_requests": table(spark, "score_requests", requests),
        "model_runs": table(spark, "model_runs", model_runs),
        "model_scores": make_df(spark, scores_schema, SCORES),
        "diagnosis_codes": make_df(spark, dictionary_schema, DICTIONARY),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, df in tables.items():
        add_table_file(data_dir, table_name, df.toArrow())
    return lambda plan_name, *columns: rows(
        PLANS[plan_name](spark, str(data_dir)), *columns
    )


def timestamp_at(hour):
    return START + timedelta(hours=hour)


EXPECTED = {
    "select_mini_features": [
        (1, "38.1", "38.1", "?", 1, 4, "[60-70)", 12, 0),
        (2, "V22", None, "?", 1, 4, "[60-70)", 12, 1),
        (3, None, "V22", "V22", 1, 4, "[60-70)", 12, 0),
    ],
    "first_repeated_key": [(7, 2)],
    "repeated_key_summary": [
        ("encounter_id", 0, 4, 1, 1, 2),
        ("patient_nbr", 1, 2, 2, 2, 2),
    ],
    "repeat_patients": [(7, 2, 2, 2, 3), (9, 2, 1, 1, 1)],
    "distinct_values": [
        ("age", "[60-70)"),
        ("gender", "Female"),
        ("gender", "Male"),
        ("race", "Asian"),
        ("race", "Other"),
    ],
    "code_universe": [("38.1",), ("8",), ("?",), ("V22",)],
    "ranked_code_descriptions": [
        ("38.1", "381", 4, 1, None, "wrong hit"),
        ("8", "8", 1, 4, None, None),
        ("?", "", 3, 2, None, None),
        *[("V22", "V22", 3, 3, "b a", "twice")] * 2,
    ],
    "padded_code_matches": [
        ("38.1", 4, "381", "0381", True, True),
        ("8", 1, "8", "008", False, False),
        ("?", 3, "", "", False, False),
        ("V22", 3, "V22", "V22", True, True),
    ],
    "code_group_descriptions": [
        ("038", "fever", 2),
        ("381", None, 1),
        ("V22", "b a", 2),
    ],
    "code_group_top_terms": [("038", "fever", 1, None), ("V22", "a b", 3, 3)],
    "annotated_code_dictionary": [
        ("038", None, "blank", "038", "fever", "fever"),
        ("0381", "fever", "padded", "038", "fever", "fever"),
        ("381", None, "wrong hit", "381", None, None),
        *[("V22", "b a", "twice", "V22", "b a", "a b")] * 2,
        ("V220", "A, b a", None, "V22", "b a", "a b"),
    ],
    "encounter_code_groups": [
        *[(1, "38.1", "38.", None)] * 2,
        (2, "V22", "V22", "b a"),
        (3, None, None, None),
        (4, "8", "8", None),
    ],
    "weight_by_age_audit": [
        ("Female", "[60-70)", 1, 0, 0, 0.0, None, None, None),
        ("Male", "[60-70)", 4, 3, 2, 0.75, 12.5, 75.0, 200.0),
    ],
    "feature_vectors": [
        (1, [1, 1, 0, 2, 1, 4, 5, 30, 1, 12, 0, 0, 1, 0, 0, 0, 6, 1, 0], 0),
        (2, [0, 1, 0, 2, 1, 4, 5, 30, 1, 12, 0, 0, 1, 1, 2, 0, 6, 0, 0], 1),
        (3, [1, 0, 0, 2, 1, 4, 5, 30, None, 12, 0, 0, 1, 2, 1, 1, 6, 0, 1], 0),
    ],
    "unknown_code_mapping": [
        (1, 1, "V22", "UNK", "UNK", 2),
        (2, 1, "V22", "V22", "?", 0),
    ],
    "unseen_request_categories": [
        ("diag_2", "?", 1, 1 / 3, timestamp_at(1)),
        ("race", "other", 2, 2 / 3, timestamp_at(1)),
    ],
    "request_errors": [
        ("?", "body", "malformed", 1, timestamp_at(0), timestamp_at(0)),
        ("app", "age", "missing", 2, timestamp_at(2), timestamp_at(5)),
        ("app", "num_procedures", "wrong_type", 1, timestamp_at(5), timestamp_at(5)),
    ],
    "paired_run_comparison": [("f", 1, 2, 2, 2 / 3, 1.0, True)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_output_matches_expected(run, name):
    assert run(name) == EXPECTED[name]


def test_filters_preserve_duplicates(run):
    assert run("filter_known", "encounter_id") == [(1,), (1,), (2,)]
    assert run("patient_history", "encounter_id", "race") == [
        (2, "Asian"),
        (3, "Other"),
    ]


def test_deaths_are_included_in_demographics_but_excluded_from_medication_stats(run):
    features = ("gender", "on_insulin", "race")
    assert [row for row in run("exploration_report_job") if row[0] in features] == [
        ("gender", "Female", 1, 0, 0.0),
        ("gender", "Male", 3, 2, 2 / 3),
        ("on_insulin", "0", 2, 1, 0.5),
        ("on_insulin", "1", 2, 0, 0.0),
        ("race", "Asian", 1, 1, 1.0),
        ("race", "Other", 3, 0, 0.0),
    ]


def test_duplicate_encounters_do_not_fan_out_scores(run):
    assert [row for row in run("metrics_by_subgroup") if row[1] != "age"] == [
        (1, "gender", "Male", 4, 2 / 3, 2 / 3, 0.75, 0.75, 0.34375),
        (1, "race", "Asian", 1, 0.0, 0.0, 0.5, 1.0, 0.25),
        (1, "race", "Other", 2, 1.0, 1.0, 0.75, 1.0, 0.0625),
        (2, "gender", "Male", 2, 1.0, 1.0, 0.5, 0.5, 0.0),
        (2, "race", "Other", 1, 1.0, 1.0, 1.0, 1.0, 0.0),
    ]
