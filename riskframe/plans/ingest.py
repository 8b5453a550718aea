"""Plans that ingest source files and incrementally update the stored stays."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import ingest
from riskframe.jobs.intake import run_intake
from riskframe.readmission import DECLARED_TYPES
from riskframe.sources.delimited import (
    check_csv_columns,
    check_stored_csv_columns,
    read_binary_files,
)
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table


def ingest_encounter_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stays_csv: str | None = None,
) -> DataFrame:
    """Load incoming CSV files into one typed table and quarantine malformed lines.

    Files are read from ``stays_csv`` if given, otherwise from the ``extract_files`` table.
    """
    store = TableStore(spark, output_dir)
    if stays_csv:
        return ingest.load_stay_export(stays_csv, store)
    return ingest.load_stay_files(read_table(spark, data_dir, "extract_files"), store)


def file_intake_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stays_csv: str | None = None,
    history_csv: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load incoming CSV files, save a baseline of historical stays, and check both sets for drift.

    Incoming files are read from ``stays_csv``, which defaults to ``<data_dir>/delivery``.
    Historical stays come from ``history_csv`` if given, otherwise from the ``encounters`` table.
    Downstream jobs use ``output_dir`` as their ``stays_dir`` and ``baseline_dir``.
    """
    store = TableStore(spark, output_dir)
    if history_csv:
        table_names = ("history_stays", "quarantined_history_lines")
        history = ingest.load_stay_export(history_csv, store, *table_names)
    else:
        history = read_table(spark, data_dir, "encounters")
    return run_intake(stays_csv or f"{data_dir}/delivery", history, store, strict)


def ingest_code_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = ingest.DICTIONARY_ENCODING,
    files_path: str | None = None,
) -> DataFrame:
    """Load the diagnosis dictionary from tab-separated files in a legacy encoding.

    Files are read from ``files_path`` if given, otherwise from the ``dictionary_files`` table.
    """
    if files_path:
        files = read_binary_files(spark, files_path)
    else:
        files = read_table(spark, data_dir, "dictionary_files")
    return ingest.load_dictionary(files, TableStore(spark, output_dir), encoding)


def file_schema_check(
    spark: SparkSession, data_dir: str, stays_csv: str | None = None
) -> DataFrame:
    """Validate each incoming file against the declared schema to identify sources of bad data."""
    if stays_csv:
        return check_stored_csv_columns(spark, stays_csv, DECLARED_TYPES)
    return check_csv_columns(
        read_table(spark, data_dir, "extract_files"), DECLARED_TYPES
    )


def encounter_upsert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected stays from the feed into the stored stays table."""
    export = read_table(spark, data_dir, "encounters")
    stays_table = ingest.get_or_create_current_stays(
        export, TableStore(spark, output_dir)
    )
    ingest.merge_messages(stays_table, read_table(spark, data_dir, "encounter_feed"))
    return stays_table.read()


def incremental_prior_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored prior-stay counts from the feed and return the changed rows."""
    export = read_table(spark, data_dir, "encounters")
    prior_counts = ingest.get_or_create_prior_counts(
        export, TableStore(spark, output_dir)
    )
    return ingest.refresh_prior_counts(
        prior_counts, read_table(spark, data_dir, "encounter_feed")
    )
