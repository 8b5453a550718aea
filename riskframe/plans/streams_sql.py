"""DuckDB SQL reference queries for the streaming plans' results after all input is processed."""

from riskframe.plans.common_sql import (
    BRIER,
    CONFUSION,
    CURRENT_MESSAGES,
    MEETS_SCHEMA,
    MESSAGES,
    RATE_AGGREGATES,
    IS_VALID_SCORE,
    unpivot_sql,
    psi_against_baseline,
)
from riskframe.plans.requests_sql import PREDICTIONS, VALIDATED_REQUESTS
from riskframe.readmission import DEMOGRAPHICS

_REQUESTS_WITH_PREDICTIONS = (
    f"{VALIDATED_REQUESTS} LEFT JOIN ({PREDICTIONS}) USING (request_id)"
)

RESPONSES = f"""
    SELECT request_id, accepted, errors, prediction, predicted_probability FROM {_REQUESTS_WITH_PREDICTIONS}
"""

HOURLY_TRAFFIC = f"""
    SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
           count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (prediction = 1) AS flagged,
           avg(predicted_probability) AS mean_probability
    FROM {_REQUESTS_WITH_PREDICTIONS} GROUP BY hour_start
"""

BATCH_VALIDATION_COUNTS = f"""
    SELECT batch_id, count(*) AS messages, count(*) FILTER ({MEETS_SCHEMA}) AS accepted,
           messages - accepted AS quarantined
    FROM {MESSAGES} GROUP BY batch_id
"""

_WINDOWED_MESSAGES = f"""(
    SELECT *, to_timestamp((floor(epoch(recorded_at) / 86400) - unnest(range(7))) * 86400)
              AS window_start
    FROM {MESSAGES}
)"""

WINDOW_DRIFT = f"""
    SELECT window_start, column_name, total AS messages, psi, drifted
    FROM {psi_against_baseline(_WINDOWED_MESSAGES, "window_start")}
"""

CURRENT_RATES = f"""
    SELECT column_name AS dimension, category, {RATE_AGGREGATES}
    FROM {unpivot_sql(CURRENT_MESSAGES, DEMOGRAPHICS, "patient_nbr, readmitted")}
    WHERE category IS NOT NULL GROUP BY column_name, category
"""

RUNNING_METRICS = f"""
    SELECT model_id, count(*) FILTER (label IS NULL) AS skipped, {CONFUSION}, {BRIER} AS brier
    FROM (SELECT model_id, probability, if({IS_VALID_SCORE}, label, NULL) AS label FROM model_scores)
    GROUP BY model_id
"""
