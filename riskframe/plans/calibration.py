"""Calibration metrics and isotonic recalibration for logged model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from riskframe.operators import calibration, isotonic
from riskframe.operators.metrics import filter_valid_scores
from riskframe.operators.splits import FOLDS
from riskframe.readmission import STAY_KEY
from riskframe.sources.tables import read_table

_RUN_KEY = ["model_id"]


def top_label_ece(
    spark: SparkSession, data_dir: str, bins: int | None = None
) -> DataFrame:
    """Compute each run's top-label expected calibration error with 5 and 10 bins.

    ``bins`` overrides the default bin counts.
    """
    bin_counts = (bins,) if bins else (5, 10)
    return calibration.top_label_ece(
        _read_class_scores(spark, data_dir), _RUN_KEY, bin_counts=bin_counts
    )


def debiased_calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration error over all classes, corrected for sampling noise."""
    return calibration.debiased_calibration_error(
        _read_class_scores(spark, data_dir), _RUN_KEY
    )


def decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates in probability bins of width 0.1."""
    return calibration.decile_calibration(_read_valid_scores(spark, data_dir), _RUN_KEY)


def reliability_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute the points of each run's reliability diagram."""
    return calibration.reliability_curve(
        _read_valid_scores(spark, data_dir), _RUN_KEY, bins
    )


def approx_equal_mass_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate equal-mass calibration table for each run without sorting its scores."""
    return calibration.approx_equal_mass_bins(
        _read_valid_scores(spark, data_dir), _RUN_KEY
    )


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression of observed outcome on predicted probability for each run."""
    return isotonic.isotonic_blocks(_read_valid_scores(spark, data_dir), _RUN_KEY)


def cross_fold_isotonic(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate how much isotonic calibration would improve each run's Brier score."""
    fold_scores = _read_valid_scores(spark, data_dir).withColumn(
        "fold", pmod(STAY_KEY, lit(folds))
    )
    return isotonic.cross_fold_brier(fold_scores, folds, _RUN_KEY)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _read_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.usable_class_scores(read_table(spark, data_dir, "class_scores"))
