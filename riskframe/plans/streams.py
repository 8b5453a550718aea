"""Streaming jobs that read the input tables as file streams.

By default, each job processes the available files and returns its result table. Rerunning with
the same ``output_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_baseline, read_model, stream_table
from riskframe.streaming import requests, scores, stays
from riskframe.streaming.running import StreamOptions


def stream_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score or reject each incoming request exactly once."""
    store = TableStore(spark, output_dir)
    request_stream = stream_table(spark, data_dir, "score_requests")
    model = read_model(spark, data_dir, model_dir)
    requests.start_scoring(request_stream, model, store, options).awaitTermination()
    return requests.read_responses(store).drop("sent_at")


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track hourly request volume, rejections and predicted risk."""
    store = TableStore(spark, output_dir)
    request_stream = stream_table(spark, data_dir, "score_requests")
    model = read_model(spark, data_dir, model_dir)
    requests.start_traffic_monitor(
        request_stream, model, store, options
    ).awaitTermination()
    return requests.hourly_traffic(store).read()


def stream_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Accept valid messages, quarantine invalid ones and count both per batch."""
    store = TableStore(spark, output_dir)
    feed = stream_table(spark, data_dir, "encounter_feed")
    stays.start_validation(feed, store, options).awaitTermination()
    batches = stays.read_validated_messages(store).groupBy("batch_id")
    return batches.agg(
        expr("count(*) AS messages"),
        expr("count_if(status = 'clean') AS accepted"),
        expr("count_if(status = 'quarantined') AS quarantined"),
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Monitor incoming stays for drift from the baseline over a seven-day sliding window."""
    store = TableStore(spark, output_dir)
    feed = stream_table(spark, data_dir, "encounter_feed")
    baseline = read_baseline(spark, data_dir, baseline_dir)
    stays.start_drift_monitor(feed, baseline, store, options).awaitTermination()
    return stays.window_drift(store).read()


def stream_outcome_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update readmission rates by race, gender and age as new and corrected stays arrive."""
    store = TableStore(spark, output_dir)
    feed = stream_table(spark, data_dir, "encounter_feed")
    stays.start_outcome_rates(feed, store, options).awaitTermination()
    return stays.read_outcome_rates(store)


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update each model's classification metrics and Brier score as outcomes arrive."""
    store = TableStore(spark, output_dir)
    score_stream = stream_table(spark, data_dir, "model_scores")
    scores.start_model_metrics(score_stream, store, options).awaitTermination()
    return scores.model_metrics(store).read()
