"""Streaming request scoring and traffic monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from riskframe.jobs.serving import score_requests
from riskframe.ml.model import RiskModel
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.store import TableStore
from riskframe.streaming.running import (
    StreamOptions,
    append_to_files,
    deduplicate_stream,
    start_update_sink,
)

_RESPONSES_TABLE = "stream_answers"
_RESPONSE_SCHEMA = """
    request_id bigint, sent_at timestamp, accepted boolean, errors string,
    prediction double, predicted_probability double
"""


def start_scoring(
    requests_df: DataFrame,
    model: RiskModel,
    store: TableStore,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write exactly one prediction or rejection per request; see :func:`read_responses`."""
    return append_to_files(
        _score_unique_requests(requests_df, model), store, _RESPONSES_TABLE, options
    )


def read_responses(store: TableStore) -> DataFrame:
    """Read the predictions and rejections written so far."""
    return store.spark.read.schema(_RESPONSE_SCHEMA).parquet(
        f"{store.root}/{_RESPONSES_TABLE}"
    )


def start_traffic_monitor(
    requests_df: DataFrame,
    model: RiskModel,
    store: TableStore,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Incrementally update :func:`hourly_traffic`. Late requests update their event-time window."""
    hourly_df = (
        _score_unique_requests(requests_df, model)
        .groupBy(window("sent_at", "1 hour"))
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(NOT accepted) AS rejected"),
            expr("count_if(prediction = 1) AS flagged"),
            expr("avg(predicted_probability) AS mean_probability"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    table = hourly_traffic(store)
    return start_update_sink(hourly_df, store, table.name, options, table.upsert)


def hourly_traffic(store: TableStore) -> KeyedTable:
    """Return the table of request volume, rejections and predicted risk per UTC hour."""
    return KeyedTable(store, "hourly_traffic", ["hour_start"])


def _score_unique_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    # Deduplicate first so the shuffle balances parsing across tasks, even for a single-file micro-batch.
    payloads_df = requests_df.select("request_id", "sent_at", "body")
    return score_requests(
        deduplicate_stream(payloads_df, "request_id"), model, ["sent_at"]
    )
