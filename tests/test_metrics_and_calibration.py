import math
import random
from fractions import Fraction

import numpy as np
import pytest

from riskframe.operators import metrics
from riskframe.plans import calibration as plans
from riskframe.plans.common_sql import VALID_SCORES
from tests.helpers import make_df, rows, run_sql, session_settings

SCORE_SCHEMA = "run int, probability double, label int"
CLASS_SCORE_SCHEMA = "probabilities array<double>, label int"


def minimax_fit(counts, positive_counts):
    """Compute the isotonic fit using the closed-form max-min of interval means."""

    def interval_mean(low, high):
        return Fraction(
            sum(positive_counts[low : high + 1]), sum(counts[low : high + 1])
        )

    indices = range(len(counts))
    return [
        max(
            min(interval_mean(low, high) for high in indices[i:])
            for low in indices[: i + 1]
        )
        for i in indices
    ]


def hull_blocks(scores):
    """Yield isotonic blocks by repeatedly taking the longest prefix with the minimum mean."""
    points = scores.groupby("probability").label.agg(["size", "sum"])
    while len(points):
        totals = points.cumsum()
        means = (totals["sum"] / totals["size"]).to_numpy()
        end = np.flatnonzero(means == means.min())[-1]
        yield points.index[0], points.index[end], *totals.iloc[end], means[end]
        points = points.iloc[end + 1 :]


@pytest.fixture(scope="module")
def logged_runs(small_dir):
    return run_sql(small_dir, f"FROM {VALID_SCORES}").to_pandas().groupby("model_id")


def test_invalid_scores_are_dropped_and_half_probability_predicts_negative(spark):
    invalid_scores = [
        (None, 1),
        (math.nan, 1),
        (1.01, 1),
        (-0.1, 0),
        (0.7, None),
        (0.7, 2),
    ]
    scores = [(1, *score) for score in [*invalid_scores, (0.5, 1), (0.0, 0)]] + [
        (2, 1.0, 1)
    ]
    valid_df = metrics.filter_valid_scores(make_df(spark, SCORE_SCHEMA, scores))
    assert rows(metrics.classification_metrics(valid_df, ["run"])) == [
        (1, 2, 1, 0, 1, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0, 1, 1.0, 1.0),
    ]


def test_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = random.Random(4)
    scores = [
        (1, rng.choice([0.5, rng.random()]), rng.randrange(2)) for _ in range(400)
    ]
    negatives, positives = ([p for _, p, y in scores if y == label] for label in (0, 1))
    expected = np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])
    auc_df = metrics.roc_auc(
        make_df(spark, SCORE_SCHEMA, [*scores, (2, 0.3, 1)]), ["run"]
    )
    assert rows(auc_df, "run", "auc") == [(1, pytest.approx(expected)), (2, None)]
    assert metrics.roc_auc(
        make_df(spark, SCORE_SCHEMA, scores)
    ).first().auc == pytest.approx(expected)


def test_score_equal_to_threshold_predicts_negative(spark):
    scores_df = make_df(
        spark, SCORE_SCHEMA, [(1, percent / 100, 1) for percent in range(101)]
    )
    sweep_df = metrics.threshold_sweep(scores_df, ["run"])
    assert rows(sweep_df, "threshold_pct", "tp") == [(k, 100 - k) for k in range(101)]


def test_approximate_bins_have_bounded_rank_error_and_exact_stats(
    spark, small_dir, logged_runs
):
    bins = (
        plans.approx_equal_mass_bins(spark, small_dir).toPandas().sort_values("bin_no")
    )
    assert len(bins) == 15 * len(logged_runs)
    for model_id, scores in logged_runs:
        p = scores.probability
        n = len(scores)
        lower_edge = -1.0
        for k, bin_row in enumerate(
            bins[bins.model_id == model_id].itertuples(), start=1
        ):
            upper_edge = bin_row.upper_edge
            tolerance = 0.001 * n + 1
            assert (p == upper_edge).any() and upper_edge >= lower_edge
            assert (
                (p < upper_edge).sum() - tolerance
                <= k * n / 15
                <= (p <= upper_edge).sum() + tolerance
            )
            bin_scores = scores[(p > lower_edge) & (p <= upper_edge)]
            expected = (
                k,
                len(bin_scores),
                bin_scores.probability.mean(),
                bin_scores.label.mean(),
            )
            actual = (
                bin_row.bin_no,
                bin_row.scored,
                bin_row.mean_probability,
                bin_row.positive_rate,
            )
            assert actual == pytest.approx(expected, nan_ok=True)
            lower_edge = upper_edge
        assert lower_edge == p.max()


@pytest.mark.parametrize("slices", [1, 70])
def test_isotonic_fit_is_exact_regardless_of_partition_count(
    spark, small_dir, logged_runs, as_if_large, slices
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        actual = rows(plans.isotonic_fit(spark, small_dir))
    assert actual == [
        (model_id, block_no, *block)
        for model_id, scores in logged_runs
        for block_no, block in enumerate(hull_blocks(scores), start=1)
    ]


def test_cross_fold_brier_score_matches_per_fold_fit(
    spark, small_dir, logged_runs, as_if_large
):
    expected = []
    for model_id, scores in logged_runs:
        for fold, holdout in scores.groupby(scores.encounter_id % 5):
            blocks = hull_blocks(scores.drop(holdout.index))
            knots = {edge: block[-1] for block in blocks for edge in block[:2]}
            calibrated = np.interp(
                holdout.probability, list(knots), list(knots.values())
            )
            brier_scores = [
                np.mean((p - holdout.label) ** 2)
                for p in (holdout.probability, calibrated)
            ]
            expected.append(
                pytest.approx((model_id, fold, len(holdout), *brier_scores), rel=1e-9)
            )
    assert rows(plans.cross_fold_isotonic(spark, small_dir)) == expected
