"""Data quality plans that validate stays against the declared rules and key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.jobs import validation
from riskframe.jobs.exploration import build_weight_audit
from riskframe.operators import keys, rules
from riskframe.operators.history import find_events_after_terminal
from riskframe.readmission import (
    DECLARED_TYPES,
    PATIENT_KEY,
    STAY_KEY,
    STAY_RULES,
    STAY_TYPES,
    expired,
    is_valid_stay,
    medicine_count,
)
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources.delimited import parse_csv, read_csv
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_baseline, read_table, table_path


def validation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    stays_csv: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Validate input files against the declared schema and the population baseline.

    Reads the files at ``stays_csv`` if given, otherwise the ``extract_files`` table. The full
    report is always written. With ``strict``, any failed check then raises an error.
    """
    if stays_csv:
        parsed = read_csv(spark, stays_csv, STAY_TYPES)
    else:
        parsed = parse_csv(read_table(spark, data_dir, "extract_files"), STAY_TYPES)
    stays = checkpoint_to_shared_dir(parsed.select("reason", *DECLARED_TYPES)).filter(
        "reason IS NULL"
    )
    baseline = read_baseline(spark, data_dir, baseline_dir)
    report = validation.validate(stays, baseline, TableStore(spark, output_dir))
    if strict:
        validation.require_valid(report)
    return report.drop("checked_rows")


def stored_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared column of the stored stays is present, correctly typed and populated."""
    raw_stays = spark.read.parquet(table_path(data_dir, "encounters"))
    return rules.build_column_report(raw_stays, DECLARED_TYPES)


def schema_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each schema, medicine and uniqueness rule."""
    return rules.build_rule_report(
        read_table(spark, data_dir, "encounters"), STAY_RULES, unique=[STAY_KEY]
    )


def failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid values of each stay so that they can be corrected at the source."""
    stays = read_table(spark, data_dir, "encounters")
    failures = rules.failing_values(
        stays.filter(~is_valid_stay(medicine_count())), STAY_RULES, STAY_KEY
    )
    return failures.unionByName(rules.find_uniqueness_violations(stays, STAY_KEY))


def repeated_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stay and patient keys for nulls and duplicates."""
    return keys.profile_keys(
        read_table(spark, data_dir, "encounters"), [STAY_KEY, PATIENT_KEY]
    )


def repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with multiple rows, distinguishing repeat stays from duplicate records."""
    patients = keys.find_repeated_entities(
        read_table(spark, data_dir, "encounters"), PATIENT_KEY, STAY_KEY
    )
    return patients.withColumnRenamed("distinct_events", "distinct_stays")


def first_repeated_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest duplicated patient key as an example to investigate."""
    return keys.first_repeated_key(
        read_table(spark, data_dir, "encounters"), PATIENT_KEY
    )


def patient_history(
    spark: SparkSession, data_dir: str, patient: int | None = None
) -> DataFrame:
    """Return all rows for ``patient``, which defaults to the lowest duplicated patient key."""
    if patient is None:
        first_duplicate = first_repeated_key(spark, data_dir).first()
        patient = first_duplicate and first_duplicate[PATIENT_KEY]
    return read_table(spark, data_dir, "encounters").filter(col(PATIENT_KEY) == patient)


def expired_outcome_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that no stay ending in death is marked as readmitted; raise on violations if ``strict``."""
    report = validation.expired_outcomes(read_table(spark, data_dir, "encounters"))
    if strict:
        validation.require_no_return_after_death(report)
    return report


def stays_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who have further stays after one that ended in death."""
    violations = find_events_after_terminal(
        read_table(spark, data_dir, "encounters"), PATIENT_KEY, STAY_KEY, expired()
    )
    return violations.toDF(
        PATIENT_KEY, "death_encounter_id", "later_stays", "next_encounter_id"
    )


def weight_by_age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weight completeness and implausible values by gender and age."""
    return build_weight_audit(read_table(spark, data_dir, "encounters"))
