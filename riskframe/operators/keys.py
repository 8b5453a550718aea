"""Duplicate key detection and key profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key`` with their ``row_count``."""
    return (
        _count_rows_by_key(df, key).filter(col(key).isNotNull()).filter("row_count > 1")
    )


def first_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest key from :func:`find_duplicate_keys`, or no rows if there is none."""
    return find_duplicate_keys(df, key).orderBy(key).limit(1)


def find_repeated_entities(df: DataFrame, entity: str, event: str) -> DataFrame:
    """Return entities with multiple rows, counting distinct events to help identify duplicates."""
    return (
        df.filter(col(entity).isNotNull())
        .groupBy(entity)
        .agg(
            count("*").alias("row_count"),
            count_distinct(event).alias("distinct_events"),
            F.min(event).alias(f"first_{event}"),
            F.max(event).alias(f"last_{event}"),
        )
        .filter("row_count > 1")
    )


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per candidate key with exact null, distinct and duplicate counts."""

    def profile_key(key: str) -> DataFrame:
        is_null = col(key).isNull()
        group_sizes = _count_rows_by_key(df, key).select(
            when(is_null, col("row_count")).alias("nulls"),
            when(~is_null, col("row_count")).alias("size"),
        )
        return group_sizes.selectExpr(
            "coalesce(sum(nulls), 0) AS null_rows",
            "count(size) AS distinct_keys",
            "count_if(size > 1) AS repeated_keys",
            "coalesce(sum(size - 1), 0) AS surplus_rows",
            "coalesce(max(size), 0) AS largest_group",
        ).select(lit(key).alias("key_name"), "*")

    return reduce(DataFrame.unionByName, map(profile_key, keys))


def _count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(expr("count(*) AS row_count"))
