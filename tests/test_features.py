import math

import numpy as np
import pytest

from riskframe.jobs import features, vocabularies
from riskframe.operators import codes, splits
from riskframe.operators.gates import DataQualityError
from riskframe.operators.rates import compute_outcome_rate
from riskframe.plans import features as plans
from riskframe.plans.codes import approx_patients_per_code
from riskframe.plans.common_sql import EXPIRED, LABEL, unpivot_sql
from riskframe.readmission import DIAGNOSES, STAY_COLUMNS
from tests.helpers import (
    assert_df_equal,
    add_table_file,
    make_df,
    load,
    rows,
    run_sql,
    make_stay,
    table,
)

HISTORY = [
    make_stay(1, discharge_disposition_id=11),
    make_stay(2, gender="M", insulin="Maybe"),
    make_stay(
        3, insulin="Up", glyburide_metformin="Steady", readmitted=">30", diag_2=None
    ),
    make_stay(
        3, insulin="Up", glyburide_metformin="Steady", readmitted=">30", diag_2=None
    ),
    make_stay(4, discharge_disposition_id=20, readmitted="<30"),
]
SURVIVOR_LABELS_SQL = f"SELECT DISTINCT encounter_id, {LABEL} AS label FROM encounters WHERE NOT {EXPIRED}"


def test_excluded_stays_count_as_history_and_are_written_to_audit_tables(spark, store):
    for _ in range(2):
        features_df = features.publish_features(
            table(spark, "encounters", HISTORY), store
        )
    derived_columns = [
        "number_of_diabetes_medications",
        "prior_readmissions",
        "readmitted_dummy",
    ]
    assert rows(features_df, "encounter_id", "diag_2", *derived_columns) == [
        (3, None, 2, 2, 1)
    ]
    quarantined = rows(store.read("quarantined_stays"), "encounter_id", "broken_rules")
    assert quarantined == [(2, ["gender:allowed", "insulin:allowed"])]
    assert rows(store.read("expired_stays"), "encounter_id") == [(1,), (4,)]
    assert rows(store.read("expired_outcomes").where("NOT passed")) == [
        (20, 1, 1, 4, False)
    ]


@pytest.mark.parametrize(
    "faulty, named", [(HISTORY[1], "insulin:allowed"), (HISTORY[4], "death")]
)
def test_strict_mode_raises_without_publishing(spark, store, faulty, named):
    with pytest.raises(DataQualityError, match=named):
        features.publish_features(
            table(spark, "encounters", [make_stay(9), faulty]), store, strict=True
        )
    assert store.names() == []


def test_strict_medication_flags_report_invalid_value(spark):
    with pytest.raises(DataQualityError, match="insulin Maybe"):
        features.with_medication_flags(table(spark, "encounters", HISTORY), strict=True)


def test_cohort_split_preserves_all_rows_and_columns(spark, store):
    stays = [*HISTORY, make_stay(5, discharge_disposition_id=None)]
    survivors_df, expired_df = features.split_cohorts(
        table(spark, "encounters", stays), store
    )
    assert (
        survivors_df.columns
        == expired_df.columns
        == [*STAY_COLUMNS, "readmitted_dummy"]
    )
    assert rows(survivors_df, "encounter_id") == [(2,), (3,), (3,), (5,)]
    assert rows(expired_df, "encounter_id") == [(1,), (4,)]


def test_outcome_rate_overall_and_by_group(spark):
    labels = [0, 0, 0, 1, 0, 1, 1]
    stays = make_df(
        spark, "who string, y int, g string", zip("mapassp", labels, "aababbb")
    )
    assert rows(compute_outcome_rate(stays, "who", "y")) == [(7, 3, 3 / 7)]
    assert rows(compute_outcome_rate(stays, "who", "y", ["g"])) == [
        ("a", 3, 1, 1 / 3),
        ("b", 4, 2, 0.5),
    ]
    assert rows(compute_outcome_rate(stays.limit(0), "who", "y")) == [(0, 0, None)]


def test_counts_codes_by_slot(spark):
    stays = make_df(spark, "a string, b string", [("x", "x"), ("x", "?"), (None, "y")])
    counts_df = codes.code_frequencies(stays, ["a", "b"])
    assert rows(counts_df) == [("?", 0, 1, 1), ("x", 2, 1, 3), ("y", 0, 1, 1)]


def test_zero_padding_joins_short_code_to_correct_description(spark):
    entries = [("381", "wrong", None), ("0381", "right", None)]
    dictionary_df = make_df(
        spark, "diagnosis string, long_text string, short_text string", entries
    )
    codes_df = make_df(spark, "diag string", [("38.1",)])
    assert rows(codes.join_code_descriptions(codes_df, dictionary_df), "long_text") == [
        ("wrong",)
    ]
    assert rows(
        codes.join_code_descriptions(codes_df, dictionary_df, pad=True), "long_text"
    ) == [("right",)]


def test_approx_patient_counts_are_within_tolerance_and_ignore_duplicates(
    spark, small_dir
):
    exact_counts_sql = f"""
        SELECT category AS diag, count(*) AS total_ct,
               count(DISTINCT patient_nbr) AS approx_patients
        FROM {unpivot_sql("encounters", DIAGNOSES, "patient_nbr")}
        WHERE category IS NOT NULL GROUP BY category
    """
    assert_df_equal(
        approx_patients_per_code(spark, small_dir), run_sql(small_dir, exact_counts_sql)
    )
    large_df = spark.range(200_000).selectExpr(
        "nullif(id, 0) AS who", "if(id = 0, 'a', 'b') AS code"
    )
    counts, counts_with_duplicates = (
        dict(
            rows(codes.approx_entities_per_code(df, ["code"], "who", "n"), "diag", "n")
        )
        for df in (large_df.coalesce(1), large_df.union(large_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert counts == {"a": 0, "b": pytest.approx(200_000, rel=0.03)}


def test_vocabularies_round_trip_through_csv(spark, store):
    edge_cases = [
        "",
        " a ",
        'say "x", y',
        "#1",
        "race",
        "back\\slash\\",
        "l1\nl2",
        "l1\r\nl2",
        "\r",
    ]
    edge_cases += ["null", "é😀", '"', '""', "\t", "a\0b", "\ufeffx"]
    for races in (["stale"], [*edge_cases, None]):
        stays = [make_stay(i, race=race, diag_1=race) for i, race in enumerate(races)]
        vocabularies.export_vocabularies(
            table(spark, "encounters", stays), store, codes=4
        )
    vocabularies_df = vocabularies.read_vocabularies(store)
    assert rows(vocabularies_df.where("vocabulary = 'race'"), "entry_no", "entry") == [
        *enumerate(sorted(edge_cases), start=1)
    ]
    top_codes = rows(
        vocabularies_df.where("vocabulary = 'diag'"), "entry_no", "entry", "total_ct"
    )
    assert top_codes == [(1, "613.02", 17), (2, "V22", 17), (3, "", 1), (4, "\t", 1)]


def assert_approx_fraction(expected_fraction, flags):
    assert (
        abs(flags.sum() - expected_fraction * len(flags))
        <= 2 * math.sqrt(len(flags)) + 1
    )


def test_holdout_assigns_one_third_of_each_subset_to_test(spark, small_dir):
    split_df = plans.holdout_split(spark, small_dir)
    assert_df_equal(split_df.drop("side"), run_sql(small_dir, SURVIVOR_LABELS_SQL))
    result = split_df.toPandas()
    below_median = result.encounter_id < result.encounter_id.median()
    for subset in (
        result,
        result[result.label == 1],
        result[below_median],
        result[result.encounter_id % 3 == 0],
    ):
        assert_approx_fraction(0.33, subset.side == "test")


def test_patient_holdout_assigns_each_patient_to_one_split(spark, small_dir):
    result = plans.patient_holdout_split(spark, small_dir).toPandas()
    assert result.patient_nbr.notna().all() and result.encounter_id.is_unique
    splits_by_patient = result.groupby("patient_nbr").side
    assert (splits_by_patient.nunique() == 1).all()
    assert_approx_fraction(0.33, splits_by_patient.first() == "test")


def test_stratified_folds_are_balanced_per_label(spark, small_dir):
    folds_df = plans.stratified_folds(spark, small_dir)
    assert_df_equal(folds_df.drop("fold"), run_sql(small_dir, SURVIVOR_LABELS_SQL))
    sizes = folds_df.toPandas().groupby(["label", "fold"]).size().unstack()
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 12


def test_folds_are_balanced_with_sparse_ids(spark):
    sparse_ids_df = spark.range(5000).selectExpr("xxhash64(id) AS id", "0 AS y")
    folds = splits.with_fold(sparse_ids_df, "id", "y").toPandas().fold
    for fold in range(5):
        assert_approx_fraction(0.2, folds == fold)


def test_noise_feature_is_uniform_and_uncorrelated(spark, small_dir):
    result = splits.with_train_test_split(
        plans.noise_feature(spark, small_dir), "encounter_id"
    ).toPandas()
    standard_error = 1 / math.sqrt(len(result))
    assert result.noise.between(0, 1, inclusive="left").all()
    assert (
        np.abs(np.sort(result.noise) - np.linspace(0, 1, len(result))).max()
        < 2.5 * standard_error
    )
    for column in (result.readmitted_dummy, result.encounter_id, result.side == "test"):
        assert abs(result.noise.corr(column)) < 5 * standard_error


@pytest.mark.parametrize(
    "plan",
    [
        plans.holdout_split,
        plans.patient_holdout_split,
        plans.stratified_folds,
        plans.noise_feature,
    ],
)
def test_random_assignments_are_independent_of_row_order_and_file_layout(
    spark, tiny_dir, tmp_path, plan
):
    stays = load(tiny_dir, "encounters")
    for chunk in (stays[::-1][:700], stays[::-1][700:], stays[:50]):
        add_table_file(tmp_path, "encounters", chunk)
    assert rows(plan(spark, str(tmp_path))) == rows(plan(spark, tiny_dir))
