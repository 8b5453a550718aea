"""Plans that maintain the population baseline and measure drift in newer stays."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import validation
from riskframe.operators import drift
from riskframe.plans.inputs import read_stays
from riskframe.readmission import MONITORED_COLUMNS, PATIENT_KEY, STAY_KEY, STAY_COLUMNS
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_baseline, read_table


def drift_baseline_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stays_dir: str | None = None,
) -> DataFrame:
    """Save the distributions of the monitored columns as the baseline for later drift checks."""
    stays = read_stays(spark, data_dir, stays_dir)
    return validation.save_baseline(stays, TableStore(spark, output_dir))


def drift_baseline_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Merge the feed batches into the baseline without rereading the original stays."""
    baseline = read_baseline(spark, data_dir, baseline_dir)
    feed = read_table(spark, data_dir, "encounter_feed")
    return validation.merge_into_baseline(baseline, feed, TableStore(spark, output_dir))


def drift_gate(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    baseline_dir: str | None = None,
    stays_dir: str | None = None,
) -> DataFrame:
    """Compare the stays with the baseline before modelling; raise on drift if ``strict``."""
    stays = read_stays(spark, data_dir, stays_dir)
    report = drift.drift_report(
        stays, read_baseline(spark, data_dir, baseline_dir), MONITORED_COLUMNS
    )
    if strict:
        drift.require_stable(report)
    return report


def drift_gate_by_batch(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Check each feed batch against the drift threshold; raise on drift if ``strict``."""
    feed = read_table(spark, data_dir, "encounter_feed")
    report = validation.drift_by_delivery(
        feed, read_baseline(spark, data_dir, baseline_dir)
    )
    if strict:
        drift.require_stable(report, ["batch_id"])
    return report


def psi_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the PSI between the export and the feed by monitored column and category."""
    export = read_table(spark, data_dir, "encounters")
    return drift.compare_values(
        export, read_table(spark, data_dir, "encounter_feed"), MONITORED_COLUMNS
    )


def column_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every non-key column for drift between the export and the feed."""
    columns = [
        column for column in STAY_COLUMNS if column not in (STAY_KEY, PATIENT_KEY)
    ]
    export = read_table(spark, data_dir, "encounters")
    return drift.compare_columns(
        export, read_table(spark, data_dir, "encounter_feed"), columns
    )
