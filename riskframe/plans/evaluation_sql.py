"""DuckDB SQL equivalents of the evaluation plans."""

from riskframe.plans.common_sql import BRIER, CONFUSION, VALID_SCORES, unpivot_sql
from riskframe.readmission import DEMOGRAPHICS

CLASSIFICATION_METRICS = f"""
    SELECT model_id, count(*) AS scored, {CONFUSION} FROM {VALID_SCORES} GROUP BY model_id
"""

ROC_AUC = f"""
    SELECT model_id, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM {VALID_SCORES}
          WINDOW rising AS (PARTITION BY model_id ORDER BY probability))
    GROUP BY model_id
"""

THRESHOLD_SWEEP = f"""
    SELECT model_id, threshold_pct, {CONFUSION.replace("0.5", "threshold_pct / 100")}
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {VALID_SCORES})
    GROUP BY model_id, threshold_pct
"""

BRIER_SCORES = f"""
    SELECT model_id, count(*) AS scored, {BRIER} AS brier, avg(label) AS positive_rate,
           1 - brier / nullif(positive_rate * (1 - positive_rate), 0) AS skill
    FROM {VALID_SCORES} GROUP BY model_id
"""

SUBGROUP_METRICS = f"""
    SELECT * EXCLUDE (tn, fp, fn, tp) FROM (
        SELECT model_id, column_name AS dimension, category, count(*) AS scored, {CONFUSION},
               avg(probability) AS mean_probability, avg(label) AS positive_rate, {BRIER} AS brier
        FROM {VALID_SCORES}
        JOIN (SELECT DISTINCT * FROM {unpivot_sql("encounters", DEMOGRAPHICS, "encounter_id")})
        USING (encounter_id)
        WHERE category IS NOT NULL GROUP BY model_id, column_name, category)
"""

_CHALLENGER_CTES = f"""
    runs AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY family ORDER BY trained_at, model_id) AS turn
        FROM model_runs JOIN ({CLASSIFICATION_METRICS}) USING (model_id)),
    champions AS MATERIALIZED (
        SELECT family, record ->> 'model_hash' AS champion_hash,
               try_cast(record ->> 'precision' AS DOUBLE) AS champion_precision
        FROM (SELECT family, try_cast(record_json AS JSON) AS record FROM champion_records)
        WHERE json_type(record, '$.model_hash') = 'VARCHAR'
          AND json_type(record, '$.precision') = 'VARCHAR' AND isfinite(champion_precision))
"""

CHAMPION_DECISIONS = f"""
    WITH {_CHALLENGER_CTES}
    SELECT model_id, family, runs.precision AS challenger_precision, champion_precision,
           CASE WHEN champion_precision IS NULL THEN 'no_champion'
                WHEN champion_precision - challenger_precision > -0.0001 THEN 'keep'
                ELSE 'promote' END AS decision,
           if(decision = 'keep', champion_hash, model_hash) AS winner_hash
    FROM runs LEFT JOIN champions USING (family)
"""

CURRENT_CHAMPIONS = f"""
    WITH RECURSIVE {_CHALLENGER_CTES},
    reigns(family, turn, model_hash, best, model_id, promotions) AS (
        SELECT family, 0::BIGINT, champion_hash, champion_precision, NULL::BIGINT, 0::BIGINT
        FROM champions FULL JOIN (SELECT DISTINCT family FROM runs) USING (family)
        UNION ALL
        SELECT runs.family, runs.turn, if(wins, runs.model_hash, reigns.model_hash),
               if(wins, runs.precision, best), if(wins, runs.model_id, reigns.model_id),
               promotions + wins::INT
        FROM reigns JOIN runs ON runs.family = reigns.family AND runs.turn = reigns.turn + 1,
             LATERAL (SELECT coalesce(NOT best - runs.precision > -0.0001, true) AS wins))
    SELECT family, model_hash, best AS "precision", model_id, promotions FROM reigns
    QUALIFY turn = max(turn) OVER (PARTITION BY family)
"""

PAIRED_RUNS = f"""
    WITH per_stay AS (
        SELECT * FROM model_runs JOIN (
            SELECT model_id, encounter_id, {CONFUSION} FROM {VALID_SCORES} GROUP BY model_id, encounter_id
        ) USING (model_id))
    SELECT family, a.model_id AS earlier_id, b.model_id AS later_id, count(*) AS shared_stays,
           coalesce(sum(a.tp) / nullif(sum(a.tp + a.fp), 0), 0) AS earlier_precision,
           coalesce(sum(b.tp) / nullif(sum(b.tp + b.fp), 0), 0) AS later_precision,
           NOT earlier_precision - later_precision > -0.0001 AS later_wins
    FROM per_stay a JOIN per_stay b USING (family, encounter_id)
    WHERE (a.trained_at, a.model_id) < (b.trained_at, b.model_id)
    GROUP BY family, a.model_id, b.model_id
"""
