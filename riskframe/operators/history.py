"""Per-entity event history: prior event counts and events that follow a terminal event."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    lag,
    lit,
    when,
)

from riskframe.operators.joins import Lookup
from riskframe.operators.ordering import SLICE_COLUMN, sum_before
from riskframe.operators.skew import (
    SAMPLES_PER_PARTITION,
    KeySample,
    repartition_for_row_count,
)


def with_prior_count(
    df: DataFrame, entity_col: str, event_col: str, output_col: str
) -> DataFrame:
    """Deduplicate events and add the count of the same entity's events with a smaller id.

    ``event_col`` must be numeric and non-null; rows with the same id are treated as duplicates.
    The count is null for null entities. Deduplication and counting share a single shuffle. To
    handle skew, an entity too large for one task is range-partitioned by event id, and each range
    is offset by the event count of the preceding ranges. The task count scales with table size.
    """
    sample = KeySample.of(df, [entity_col, event_col])
    events_df = _deduplicate_hot_events(df, event_col, sample)
    hot_entities = sample.hot_values(entity_col)
    entity = col(entity_col)
    null_entity_slice = when(entity.isNull(), F.hash(event_col))
    if not hot_entities:
        slice_id = null_entity_slice.otherwise(0)
        counted_df = _count_in_slices(
            events_df, entity_col, event_col, slice_id, output_col, sample.total
        )
        return counted_df.select(*df.columns, output_col)

    event_ids = sorted(
        {
            float(row[event_col])
            for row in sample.rows
            if row[entity_col] in hot_entities
        }
    )
    boundaries = [-math.inf, *event_ids[::SAMPLES_PER_PARTITION], math.inf]
    bucketed_df = Bucketizer(
        splits=boundaries, inputCol=event_col, outputCol="_range"
    ).transform(events_df)
    is_hot = entity.isin(list(hot_entities))
    slice_id = null_entity_slice.when(is_hot, col("_range").cast("int")).otherwise(0)
    offsets_df = (
        bucketed_df.filter(is_hot)
        .groupBy(entity_col, slice_id.alias(SLICE_COLUMN))
        .agg(count_distinct(event_col).alias("_events"))
        .withColumn(
            "_earlier",
            sum_before("_events", Window.partitionBy(entity_col).orderBy(SLICE_COLUMN)),
        )
    )
    return (
        _count_in_slices(
            bucketed_df, entity_col, event_col, slice_id, output_col, sample.total
        )
        .join(offsets_df, [entity_col, SLICE_COLUMN], "left")
        .select(
            *df.columns,
            (col(output_col) + coalesce("_earlier", lit(0))).alias(output_col)
        )
    )


def find_events_after_terminal(
    df: DataFrame, entity_col: str, event_col: str, is_terminal: Column
) -> DataFrame:
    """Find entities with events after their first terminal event, such as stays after a death.

    Returns the entity, its first terminal event (``ending``), the count of distinct
    ``later_events`` and the ``next_event``.
    """
    non_null_df = df.filter(col(entity_col).isNotNull())
    terminal_df = (
        non_null_df.filter(is_terminal)
        .groupBy(entity_col)
        .agg(F.min(event_col).alias("ending"))
    )
    return (
        Lookup.of(terminal_df)
        .join(non_null_df.select(entity_col, event_col), [entity_col], "inner")
        .filter(col(event_col) > col("ending"))
        .groupBy(entity_col, "ending")
        .agg(
            count_distinct(event_col).alias("later_events"),
            F.min(event_col).alias("next_event"),
        )
    )


def _deduplicate_hot_events(
    df: DataFrame, event_col: str, sample: KeySample
) -> DataFrame:
    """Deduplicate events with enough duplicates to fill a task, ahead of the main shuffle."""
    hot_events = list(sample.hot_values(event_col))
    if not hot_events:
        return df
    is_hot = col(event_col).isin(hot_events)
    return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())


def _count_in_slices(
    df: DataFrame,
    entity_col: str,
    event_col: str,
    slice_id: Column,
    output_col: str,
    row_count: int,
) -> DataFrame:
    event_window = Window.partitionBy(entity_col, SLICE_COLUMN).orderBy(event_col)
    prior_count = dense_rank().over(event_window).cast("bigint") - 1
    return (
        repartition_for_row_count(
            df.withColumn(SLICE_COLUMN, slice_id), [entity_col, SLICE_COLUMN], row_count
        )
        .withColumns(
            {
                output_col: when(col(entity_col).isNotNull(), prior_count),
                "_is_copy": lag(event_col)
                .over(event_window)
                .eqNullSafe(col(event_col)),
            }
        )
        .filter("NOT _is_copy")
    )
