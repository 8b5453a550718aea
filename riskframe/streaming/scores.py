"""Per-model evaluation metrics over a stream of labelled predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.metrics import (
    CONFUSION,
    SQUARED_ERROR,
    confusion_counts,
    is_valid_score,
    with_precision_recall,
)
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.store import TableStore
from riskframe.streaming.running import StreamOptions, start_update_sink


def start_model_metrics(
    scores_df: DataFrame, store: TableStore, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Incrementally update :func:`model_metrics`. The state holds only a few sums per model."""
    aggregates_df = (
        scores_df.withColumn("label", when(is_valid_score(), col("label")))
        .groupBy("model_id")
        .agg(
            expr("count_if(label IS NULL) AS skipped"),
            *confusion_counts(),
            expr(f"avg({SQUARED_ERROR}) AS brier"),
        )
    )
    metrics_df = with_precision_recall(aggregates_df).select(
        "model_id", "skipped", *CONFUSION, "precision", "recall", "brier"
    )
    table = model_metrics(store)
    return start_update_sink(metrics_df, store, table.name, options, table.upsert)


def model_metrics(store: TableStore) -> KeyedTable:
    """Return each model's confusion matrix, precision, recall, Brier score and skipped row count."""
    return KeyedTable(store, "model_metrics", ["model_id"])
