"""Request validation and scoring, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, when

from riskframe.ml.model import RiskModel
from riskframe.ml.scoring import score
from riskframe.operators.metrics import predicted_class
from riskframe.operators.records import conform
from riskframe.readmission import REQUEST_DEFAULTS, REQUEST_TYPES, UNKNOWN
from riskframe.runtime import repartition_if_small
from riskframe.sources.store import TableStore


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's JSON ``body`` into typed features and add the validation result."""
    return conform(
        repartition_if_small(requests), "body", REQUEST_TYPES, REQUEST_DEFAULTS
    )


def get_valid_requests(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the id and given columns of valid requests, without duplicates.

    Deduplication runs after parsing to avoid shuffling the request bodies.
    """
    return (
        parse_and_validate_requests(requests)
        .filter("accepted")
        .select("request_id", *columns)
        .distinct()
    )


def score_requests(
    requests: DataFrame, model: RiskModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the validation result and scores for every row. Rejected requests get null scores.

    ``keep`` lists additional columns to pass through, which may include ``rejected_body``.
    """
    validated = parse_and_validate_requests(requests).withColumn(
        "rejected_body", expr("if(accepted, NULL, body)")
    )
    passthrough_columns = ["request_id", *keep, "accepted", "errors"]
    return score(validated, model, passthrough_columns).select(
        *passthrough_columns,
        when(col("accepted"), predicted_class().cast("double")).alias("prediction"),
        when(col("accepted"), col("probability")).alias("predicted_probability"),
    )


def run_batch_scoring(
    requests: DataFrame, model: RiskModel, store: TableStore
) -> DataFrame:
    """Score requests, overwrite ``answers`` and ``rejected_requests``, and return ``answers``."""
    context_columns = ["sent_at", "caller", "rejected_body"]
    columns_by_table = {
        "answers": ["request_id", "prediction", "predicted_probability"],
        "rejected_requests": ["request_id", "errors", *context_columns],
    }
    target_table = expr("if(accepted, 'answers', 'rejected_requests')")
    store.route(
        score_requests(requests, model, context_columns).dropDuplicates(["request_id"]),
        target_table,
        columns_by_table,
    )
    return store.read("answers")


def count_errors_by_caller(requests: DataFrame) -> DataFrame:
    """Count rejected requests by caller, field and reason, with the first and last send times."""
    rejected = (
        parse_and_validate_requests(requests)
        .filter("NOT accepted")
        .fillna(UNKNOWN, subset=["caller"])
    )
    return (
        rejected.select("request_id", "sent_at", "caller", inline("faults"))
        .distinct()
        .groupBy("caller", "field", "reason")
        .agg(
            expr("count(*) AS requests"),
            expr("min(sent_at) AS first_sent_at"),
            expr("max(sent_at) AS last_sent_at"),
        )
    )
