"""Readmission rates and their confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.flags import differs_from
from riskframe.functions.text import code_group
from riskframe.jobs.exploration import build_exploration_report
from riskframe.jobs.features import with_weight_features
from riskframe.operators import bootstrap
from riskframe.operators.codes import (
    GROUP_COLUMN,
    GROUP_DESCRIPTION_COLUMN,
    get_group_descriptions,
)
from riskframe.operators.history import with_prior_count
from riskframe.operators.rates import compute_outcome_rate
from riskframe.operators.splits import SEED
from riskframe.readmission import (
    DEMOGRAPHICS,
    DISPOSITION,
    LABEL,
    PATIENT_KEY,
    PRIOR_STAYS,
    STAY_KEY,
    UNKNOWN,
    readmission_label,
    expired,
)
from riskframe.sources.tables import read_table


def overall_outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate across all stays."""
    return compute_outcome_rate(
        _read_labelled_stays(spark, data_dir), PATIENT_KEY, LABEL
    )


def rate_by_prior_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate of survivors by number of prior stays."""
    stays = _read_labelled_stays(spark, data_dir).select(
        STAY_KEY, PATIENT_KEY, DISPOSITION, LABEL
    )
    stays_with_counts = with_prior_count(
        stays.dropna(subset=PATIENT_KEY), PATIENT_KEY, STAY_KEY, PRIOR_STAYS
    )
    return compute_outcome_rate(
        stays_with_counts.filter(~expired()), PATIENT_KEY, LABEL, [PRIOR_STAYS]
    )


def rate_by_gender_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by gender and weight midpoint for the few stays with a known weight."""
    stays_with_weight = _read_labelled_stays(spark, data_dir).filter(
        differs_from("weight", UNKNOWN)
    )
    return compute_outcome_rate(
        with_weight_features(stays_with_weight),
        PATIENT_KEY,
        LABEL,
        ["gender", "weight_parsed"],
    )


def rate_by_code_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate of survivors by primary diagnosis group, with group descriptions."""
    survivors = _read_labelled_stays(spark, data_dir).filter(~expired())
    rates = compute_outcome_rate(
        survivors.withColumn(GROUP_COLUMN, code_group("diag_1")),
        PATIENT_KEY,
        LABEL,
        [GROUP_COLUMN],
    )
    descriptions = get_group_descriptions(
        read_table(spark, data_dir, "diagnosis_codes")
    )
    enriched_rates = rates.join(descriptions, GROUP_COLUMN, "left")
    return enriched_rates.select(
        GROUP_COLUMN, GROUP_DESCRIPTION_COLUMN, "stays", "positives", "readmitted_rate"
    )


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readmission rate by demographics, medicines, medicine count and diagnosis count."""
    return build_exploration_report(read_table(spark, data_dir, "encounters"))


def bootstrap_rate_by_race(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the readmission rate by race."""
    intervals = bootstrap.bootstrap_rate_intervals(
        _read_labelled_stays(spark, data_dir), LABEL, ["race"], seed=seed
    )
    return intervals.withColumnRenamed("rate", "readmitted_rate")


def bootstrap_rate_differences(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Test for significant differences in readmission rate between demographic groups."""
    return bootstrap.rate_differences(
        _read_labelled_stays(spark, data_dir), LABEL, DEMOGRAPHICS, seed=seed
    )


def _read_labelled_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters").withColumn(
        LABEL, readmission_label()
    )
