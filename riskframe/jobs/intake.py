"""Ingest a delivery of CSV files and validate it against historical data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.jobs import validation
from riskframe.jobs.ingest import load_stay_export
from riskframe.operators.reshape import value_counts
from riskframe.readmission import MONITORED_COLUMNS, SCHEMA_RULES, STAY_KEY
from riskframe.runtime import run_concurrently, checkpoint_to_shared_dir
from riskframe.sources.store import TableStore


def run_intake(
    delivery_csv: str, history: DataFrame, store: TableStore, strict: bool = False
) -> DataFrame:
    """Load the files, save a baseline from ``history``, and publish and return ``intake_report``.

    Both ``source`` values, ``delivery`` and ``history``, are checked for schema violations, drift
    from the saved baseline, and deaths marked as readmitted. Output is published regardless of
    the results; with ``strict``, the first check to fail, in that order, then raises.
    """
    rules = [*SCHEMA_RULES, validation.RETURN_AFTER_DEATH]

    def profile_history() -> DataFrame:
        """Save the baseline and return its value counts for reuse in the history drift check."""
        keyed_stays = history.dropna(subset=STAY_KEY)
        counts = checkpoint_to_shared_dir(value_counts(keyed_stays, MONITORED_COLUMNS))
        validation.save_baseline(keyed_stays, store, counts)
        return counts.withColumn("identified", col("row_count"))

    def validate_source(
        source: str, stays: DataFrame, counts: DataFrame | None = None
    ) -> DataFrame:
        report = validation.check_stays(
            stays, store.read("drift_baseline"), rules, counts
        )
        return report.select(lit(source).alias("source"), "*")

    with store.transaction():
        steps = [partial(load_stay_export, delivery_csv, store), profile_history]
        delivery, history_counts = run_concurrently(store.spark, steps)
        combined_report = validate_source("delivery", delivery).union(
            validate_source("history", history, history_counts)
        )
        report = store.replace("intake_report", combined_report)
    if strict:
        validation.require_each_in_turn(report, ["source"])
    return report
