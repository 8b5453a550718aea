"""Handle versioned, late-arriving and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct


def get_latest_versions(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``; nulls sort as oldest.

    Spark keeps only each key's top row per task before the shuffle, so hot keys stay cheap.
    """
    newest_first = Window.partitionBy(key).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_newer_versions(
    updates: DataFrame, stored: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert into a table with one row per key: new keys and newer versions.

    ``previous`` holds the stored row that each one replaces, or null for a new key. Stale and
    duplicate updates are dropped, so batches can be applied idempotently and in any order.
    """
    previous_rows = stored.select(key, struct("*").alias("previous"))
    stored_version = struct(
        *(col("previous")[column].alias(column) for column in version_cols)
    )
    return (
        get_latest_versions(updates, key, version_cols)
        .join(previous_rows.withColumn("_version", stored_version), key, "left")
        .filter(col("_version").isNull() | (struct(*version_cols) > col("_version")))
        .select(*updates.columns, "previous")
    )
