"""Plans for batch scoring, request validation and request monitoring."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.clock import utc_date
from riskframe.jobs import serving
from riskframe.operators.drift import drift_report
from riskframe.operators.encoding import unseen_categories
from riskframe.readmission import CATEGORICAL_FEATURES, FEATURES, MONITORED_COLUMNS
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_baseline, read_model, read_table


def batch_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid requests with the saved model and quarantine invalid ones."""
    model = read_model(spark, data_dir, model_dir)
    return serving.run_batch_scoring(
        _read_requests(spark, data_dir), model, TableStore(spark, output_dir)
    )


def conform_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests into typed features, with validation errors for rejected requests."""
    parsed = serving.parse_and_validate_requests(_read_requests(spark, data_dir))
    return parsed.select("request_id", "accepted", "errors", *FEATURES).distinct()


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation errors by caller, field and reason."""
    return serving.count_errors_by_caller(_read_requests(spark, data_dir))


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear in valid requests but not in the historical stays."""
    columns = ["sent_at", *CATEGORICAL_FEATURES]
    valid_requests = serving.get_valid_requests(
        _read_requests(spark, data_dir), columns
    )
    history = read_table(spark, data_dir, "encounters")
    return unseen_categories(
        valid_requests, history, CATEGORICAL_FEATURES, "sent_at"
    ).selectExpr(
        "column_name AS feature",
        "category",
        "row_count AS requests",
        "ratio AS share",
        "first_seen AS first_sent_at",
    )


def request_drift(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Measure the drift of valid requests from the baseline for each UTC day."""
    valid_requests = serving.get_valid_requests(
        _read_requests(spark, data_dir), ["sent_at", *MONITORED_COLUMNS]
    )
    requests_with_date = valid_requests.withColumn("sent_date", utc_date("sent_at"))
    baseline = read_baseline(spark, data_dir, baseline_dir)
    report = drift_report(
        requests_with_date, baseline, MONITORED_COLUMNS, by=["sent_date"]
    )
    return report.withColumnRenamed("total_rows", "requests")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")
