"""DuckDB SQL equivalents of the plans that apply the saved model."""

from riskframe.plans.calibration_sql import debiased_calibration_error_sql
from riskframe.plans.common_sql import (
    BRIER,
    CONFUSION,
    FEATURE_ROWS,
    leaf_values_sql,
    saved_model_scores,
)

STAY_RISKS = f"""
    WITH stays AS MATERIALIZED {FEATURE_ROWS}
    SELECT encounter_id, readmitted_dummy AS label,
           raw_probability, predicted_probability, prediction
    FROM {saved_model_scores("stays", "encounter_id")} JOIN stays USING (encounter_id)
"""

_CLASS_PROBABILITIES = (
    "(SELECT *, [1 - probability, probability] AS probabilities FROM staged)"
)

SAVED_MODEL_AUDIT = f"""
    WITH staged AS MATERIALIZED (
        SELECT label, unnest(['raw', 'calibrated']) AS stage,
               round(unnest([raw_probability, predicted_probability]), 9) AS probability
        FROM ({STAY_RISKS}))
    SELECT counts.*, calibration_error
    FROM (SELECT stage, count(*) AS scored, {CONFUSION}, {BRIER} AS brier
          FROM staged GROUP BY stage) counts
    JOIN ({debiased_calibration_error_sql(_CLASS_PROBABILITIES, "stage")}) USING (stage)
"""

LEARNING_CURVE = f"""
    WITH stays AS MATERIALIZED {FEATURE_ROWS},
    first_member AS (SELECT * FROM saved_model ORDER BY member_id LIMIT 1),
    margins AS (
        SELECT tree_no::INT AS tree_count, readmitted_dummy AS label,
               round(base_margin + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no), 9)
                   AS margin
        FROM {leaf_values_sql("stays", "encounter_id", "first_member")}
        JOIN stays ON id = encounter_id JOIN first_member USING (member_id))
    SELECT tree_count,
           (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc,
           avg(ln(1 + exp(if(label = 1, -margin, margin)))) AS log_loss
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM margins
          WINDOW rising AS (PARTITION BY tree_count ORDER BY margin))
    GROUP BY tree_count
"""
