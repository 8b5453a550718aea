"""Exact ranks and running totals within groups that are too large for one task.

A window function sends a whole group to one task. Here rows are range-partitioned into evenly
sized slices instead. Windows run within a slice, and only per-slice totals are exchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from riskframe.runtime import checkpoint_to_shared_dir

SLICE_COLUMN = "_slice"


def with_range_slice(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a range partition ID that is non-decreasing in ``order`` per group.

    Tied rows share a slice, so aggregate ties first. Range boundaries are resampled whenever the
    result is computed; checkpoint it if it is read more than once.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def get_max_slices(spark: SparkSession) -> int:
    """Return the number of slices :func:`with_range_slice` creates before AQE coalesces them."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_count or 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def sum_before(column: Column | str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window; 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: Column | str,
) -> DataFrame:
    """Add each group's exclusive running sum (``before``) and ``total`` of ``weight``."""
    sliced = checkpoint_to_shared_dir(with_range_slice(df, by, order))
    keys = [*by, SLICE_COLUMN]
    group_window = Window.partitionBy(*by)
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    slice_offsets = (
        sliced.groupBy(*keys)
        .agg(F.sum(weight).alias("_inside"))
        .select(
            struct(*keys).alias("_part"),
            sum_before("_inside", group_window.orderBy(SLICE_COLUMN)).alias("_earlier"),
            (F.sum("_inside").over(group_window) - col("_inside")).alias("_outside"),
        )
        .filter("_outside != 0")
    )
    slice_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = sliced.select(
        *df.columns,
        struct(*keys).alias("_part"),
        sum_before(weight, slice_window).alias("before"),
        F.sum(weight).over(unbounded_window).alias("total"),
    )
    return local_totals.join(broadcast(slice_offsets), "_part", "left").select(
        *df.columns,
        expr("before + coalesce(_earlier, 0) AS before"),
        expr("total + coalesce(_outside, 0) AS total"),
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based rank within each group, sorted by ``order``, which must have no ties."""
    ranked = with_running_total(df, by, order, lit(1))
    return ranked.select(*df.columns, (col("before") + 1).cast("int").alias(name))
