"""Outcome rates: overall, by group, and across multiple dimensions at once.

``stays`` counts the rows with a non-null entity, ``positives`` counts all rows labelled 1, and
``readmitted_rate`` is ``positives / stays``. Rows with a null grouping value are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from riskframe.operators.reshape import aggregate_by_each_column


def compute_outcome_rate(
    df: DataFrame, entity: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rate for each combination of the ``by`` columns, or overall if there are none."""
    grouped = df.dropna(subset=list(by)).groupBy(*by) if by else df
    return with_rate(grouped.agg(*_count_aggregates(entity, label)))


def compute_outcome_rates_by_dimension(
    df: DataFrame,
    entity: str,
    label: str,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the rate for each ``category`` of each ``dimension`` in a single scan."""
    aggregates = _count_aggregates(entity, label)
    counts = aggregate_by_each_column(
        df, dimensions, aggregates, "dimension", by, inputs=[entity, label]
    )
    return with_rate(counts.filter("category IS NOT NULL"))


def roll_up_rates(rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up rates into coarser groups without rescanning the raw rows."""
    aggregates = [expr("sum(stays) AS stays"), expr("sum(positives) AS positives")]
    return with_rate(rates.groupBy(*by).agg(*aggregates))


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``readmitted_rate`` as ``positives / stays``, or null when ``stays`` is 0."""
    return counts.withColumn("readmitted_rate", expr("try_divide(positives, stays)"))


def _count_aggregates(entity: str, label: str) -> list[Column]:
    return [count(entity).alias("stays"), count_if(col(label) == 1).alias("positives")]
