"""Detect hot keys that have too many rows for one task.

Sampling only affects how work is partitioned across tasks. It never changes the result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from riskframe.operators.ordering import get_max_slices

# Session setting: a key with fewer rows than this is never worth splitting.
HOT_KEY_ROWS_SETTING = "riskframe.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# Session setting: the maximum average number of rows per task when sizing a shuffle.
TASK_ROWS_SETTING = "riskframe.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

_PARTITIONS_PER_CORE = 8
_ROWS_PER_PARTITION = 2_000_000
_MAX_PARTITIONS = 32_768
SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class KeySample:
    """A sample from a table of ``total`` rows, ``SAMPLES_PER_PARTITION`` per target partition.

    The number of partitions is capped, which bounds the sample at about a million narrow rows.
    """

    rows: list[Row]
    total: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "KeySample":
        """Sample the key columns. The sample is empty if the whole table fits in one task."""
        spark = df.sparkSession
        row_count = df.count()
        min_hot_key_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
        )
        if row_count <= min_hot_key_rows:
            return cls([], row_count)
        cores = spark.sparkContext.defaultParallelism
        target_partitions = max(
            _PARTITIONS_PER_CORE * cores, row_count / _ROWS_PER_PARTITION
        )
        num_partitions = min(
            target_partitions, row_count / min_hot_key_rows, _MAX_PARTITIONS
        )
        fraction = min(1.0, SAMPLES_PER_PARTITION * num_partitions / row_count)
        return cls(df.select(*columns).sample(fraction, seed=0).collect(), row_count)

    def hot_values(self, column: str) -> dict:
        """Map each non-null value that fills at least one partition to its partition count."""
        counts = Counter(row[column] for row in self.rows if row[column] is not None)
        return {
            value: n // SAMPLES_PER_PARTITION
            for value, n in counts.items()
            if n >= SAMPLES_PER_PARTITION
        }


def repartition_for_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` for a downstream window or aggregation of about ``row_count`` rows.

    Spark coalesces small partitions of such a shuffle but never splits large ones, so with a fixed
    partition count every task grows with the table. No-op if the session has enough partitions.
    """
    spark = df.sparkSession
    num_tasks = row_count / int(
        spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
    )
    if num_tasks <= get_max_slices(spark):
        return df
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(num_tasks / cores), *keys)
