"""Streaming validation, drift monitoring and readmission rates for the hospital stay feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, expr, window
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.clock import utc_date, utc_midnight
from riskframe.operators.drift import counts_against_baseline
from riskframe.operators.rates import with_rate
from riskframe.operators.reshape import aggregate_by_each_column, value_counts
from riskframe.operators.rules import broken_rules
from riskframe.readmission import (
    DEMOGRAPHICS,
    LABEL,
    MONITORED_COLUMNS,
    PATIENT_KEY,
    SCHEMA_RULES,
    STAY_KEY,
    VERSION_COLUMNS,
    readmission_label,
)
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.store import TableStore
from riskframe.sources.tables import SCHEMAS
from riskframe.streaming.corrections import net_changes
from riskframe.streaming.running import (
    StreamOptions,
    append_to_files,
    deduplicate_stream,
    start_update_sink,
)

_VALIDATED_TABLE = "checked_messages"


def start_validation(
    feed_df: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Deduplicate and validate the feed, appending each message as clean or quarantined.

    :func:`read_clean_messages` and :func:`read_quarantined_messages` read partitions of the same
    sink, so they stay consistent across restarts.
    """
    validated_df = (
        deduplicate_stream(feed_df, "feed_id")
        .withColumn("broken_rules", broken_rules(SCHEMA_RULES))
        .withColumn(
            "status", expr("if(size(broken_rules) = 0, 'clean', 'quarantined')")
        )
    )
    return append_to_files(validated_df, store, _VALIDATED_TABLE, options, "status")


def read_validated_messages(store: TableStore) -> DataFrame:
    """Read all messages validated so far, with their ``status`` and ``broken_rules``."""
    schema = f"{SCHEMAS['encounter_feed']}, broken_rules array<string>, status string"
    return store.spark.read.schema(schema).parquet(f"{store.root}/{_VALIDATED_TABLE}")


def read_clean_messages(store: TableStore) -> DataFrame:
    """Read the messages that passed schema validation."""
    return (
        read_validated_messages(store)
        .filter("status = 'clean'")
        .drop("status", "broken_rules")
    )


def read_quarantined_messages(store: TableStore) -> DataFrame:
    """Read the messages that failed schema validation, with their ``broken_rules``."""
    return (
        read_validated_messages(store).filter("status = 'quarantined'").drop("status")
    )


def start_drift_monitor(
    feed_df: DataFrame,
    baseline_df: DataFrame,
    store: TableStore,
    options: StreamOptions = StreamOptions(),
    window_days: int = 7,
) -> StreamingQuery:
    """Update :func:`window_drift` for sliding windows of ``window_days`` starting each UTC midnight.

    The stream counts values per day and rolls those counts up into windows, which avoids copying
    each message into all of its windows. Only windows containing an updated day are recomputed.
    """
    monitored_df = feed_df.select("feed_id", "recorded_at", *MONITORED_COLUMNS)
    deduplicated_df = deduplicate_stream(monitored_df, "feed_id")
    by_day_df = deduplicated_df.withColumn("day", window("recorded_at", "1 day"))
    counts_df = value_counts(by_day_df, MONITORED_COLUMNS, by=["day"]).withColumn(
        "day", utc_date("day.start")
    )
    daily_table = KeyedTable(store, "daily_counts", ["day", "column_name", "value"])
    drift_table = window_drift(store)

    def explode_windows(daily_counts_df: DataFrame) -> DataFrame:
        exploded_df = daily_counts_df.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS days_back"
        )
        return exploded_df.withColumn(
            "window_start", utc_midnight(date_sub("day", "days_back"))
        )

    def update_drift(updates_df: DataFrame) -> None:
        # Null categories count towards daily totals; wrap them in an array to get a non-null upsert key.
        updates_df = checkpoint_to_shared_dir(
            updates_df.withColumn("value", array("category"))
        )
        daily_table.upsert(updates_df)
        window_counts_df = (
            explode_windows(daily_table.read())
            .join(
                explode_windows(updates_df).select("window_start").distinct(),
                "window_start",
            )
            .groupBy("window_start", "column_name", "category")
            .agg(expr("sum(row_count) AS row_count"))
        )
        drift_df = counts_against_baseline(
            window_counts_df, baseline_df, ["window_start"]
        )
        drift_table.upsert(drift_df.withColumnRenamed("total_rows", "messages"))

    return start_update_sink(counts_df, store, drift_table.name, options, update_drift)


def window_drift(store: TableStore) -> KeyedTable:
    """Return the table of PSI values per monitored column and non-empty window."""
    return KeyedTable(store, "window_drift", ["window_start", "column_name"])


def start_outcome_rates(
    feed_df: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Update readmission rates using only each stay's latest version; see :func:`read_outcome_rates`."""
    labelled_df = feed_df.withColumns(
        {"named": col(PATIENT_KEY).isNotNull(), LABEL: readmission_label()}
    )
    versions_df = labelled_df.select(
        STAY_KEY, *VERSION_COLUMNS, *DEMOGRAPHICS, "named", LABEL
    )
    count_columns = ["versions", "stays", "positives"]
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]

    def update_rates(batch_df: DataFrame) -> None:
        deltas_df = net_changes(
            batch_df, store, "stay_versions", STAY_KEY, VERSION_COLUMNS
        ).selectExpr(
            *DEMOGRAPHICS,
            "weight AS versions",
            "weight * int(named) AS stays",
            f"weight * {LABEL} AS positives",
        )
        totals_df = aggregate_by_each_column(
            deltas_df, DEMOGRAPHICS, sum_exprs, "dimension", inputs=count_columns
        )
        if "outcome_rates" in store:
            previous_df = store.read("outcome_rates").select(totals_df.columns)
            totals_df = (
                totals_df.unionByName(previous_df)
                .groupBy("dimension", "category")
                .agg(*sum_exprs)
            )
        nonempty_groups_df = totals_df.filter("category IS NOT NULL AND versions > 0")
        store.replace("outcome_rates", with_rate(nonempty_groups_df))

    return start_update_sink(versions_df, store, "outcome_rates", options, update_rates)


def read_outcome_rates(store: TableStore) -> DataFrame:
    """Read the readmission rate for each race, gender and age band."""
    return store.read("outcome_rates").drop("versions")
