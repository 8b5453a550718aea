"""Exploratory data analysis reports on hospital stays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when

from riskframe.functions.flags import usage_flag
from riskframe.jobs.features import with_weight_features
from riskframe.operators.rates import compute_outcome_rates_by_dimension, roll_up_rates
from riskframe.readmission import (
    DEMOGRAPHICS,
    GIVEN,
    LABEL,
    MEDICINE_COUNT,
    MEDICINES,
    NOT_GIVEN,
    PATIENT_KEY,
    readmission_label,
    expired,
    medicine_count,
)


def build_exploration_report(stays: DataFrame) -> DataFrame:
    """Compute outcome rates by demographics, medicine, usage flag, and medicine/diagnosis counts.

    Demographics cover all stays; the other dimensions exclude deaths. Rates by usage flag are
    rolled up from the rates by medicine, so the input is scanned only once.
    """
    labelled = stays.withColumns(
        {
            MEDICINE_COUNT: medicine_count(),
            LABEL: readmission_label(),
            "expired": expired(),
        }
    )
    dimensions = [*DEMOGRAPHICS, *MEDICINES, MEDICINE_COUNT, "number_diagnoses"]
    rates = compute_outcome_rates_by_dimension(
        labelled, PATIENT_KEY, LABEL, dimensions, by=["expired"]
    )
    dimension = col("dimension")
    flag = when(dimension.isin(*MEDICINES), usage_flag("category", NOT_GIVEN, GIVEN))
    groupings = array(
        struct("dimension", "category"),
        struct(
            expr("'on_' || dimension AS dimension"),
            flag.cast("string").alias("category"),
        ),
    )
    filtered_rates = rates.filter(dimension.isin(*DEMOGRAPHICS) | ~col("expired"))
    exploded = filtered_rates.select(inline(groupings), "stays", "positives").filter(
        "category IS NOT NULL"
    )
    return roll_up_rates(exploded, ["dimension", "category"])


def build_weight_audit(stays: DataFrame) -> DataFrame:
    """Profile weight by gender and age band: completeness, min/mean/max and count below 25."""
    return (
        with_weight_features(stays.dropna(subset=["gender", "age"]))
        .groupBy("gender", "age")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(weight_parsed) AS weighed"),
            expr("count_if(weight_parsed < 25) AS under_25"),
            expr("count(weight_parsed) / count(*) AS weighed_share"),
            expr("min(weight_parsed) AS min_weight"),
            expr("avg(weight_parsed) AS mean_weight"),
            expr("max(weight_parsed) AS max_weight"),
        )
    )
