"""DuckDB reference queries for the calibration plans."""

from riskframe.plans.common_sql import VALID_SCORES

_CLASS_SCORES = """(
    SELECT * FROM class_scores
    WHERE label BETWEEN 0 AND len(probabilities) - 1
      AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = len(probabilities)
)"""


def debiased_calibration_error_sql(scores: str, group: str) -> str:
    """Build SQL for debiased calibration error per ``group`` of ``probabilities`` and ``label``."""
    return f"""
        WITH marginals AS (
            SELECT {group}, len(probabilities)::INT AS classes, label,
                   generate_subscripts(probabilities, 1) - 1 AS class_no, unnest(probabilities) AS p
            FROM {scores}),
        tiled AS (
            SELECT *, count(*) OVER one_class AS n, count(DISTINCT p) OVER one_class AS levels,
                   ntile(15) OVER (one_class ORDER BY p) AS tile
            FROM marginals WINDOW one_class AS (PARTITION BY {group}, classes, class_no)),
        placed AS (
            SELECT *, bool_and(levels < n / 4) OVER (PARTITION BY {group}, classes) AS discrete,
                   min(tile) OVER (PARTITION BY {group}, classes, class_no, p) AS first_tile
            FROM tiled),
        bins AS (
            SELECT {group}, classes, class_no, n, discrete, if(discrete, p, first_tile) AS bin,
                   count(*) AS m, avg(p) AS mean_p, avg((label = class_no)::INT) AS y
            FROM placed GROUP BY ALL),
        sums AS (
            SELECT {group}, classes, class_no, n, discrete,
                   sum(if(m < 2, 0, m / n * (pow(mean_p - y, 2) - y * (1 - y) / (m - 1)))) AS gap
            FROM bins GROUP BY ALL)
        SELECT {group}, classes, n AS scored, discrete,
               sqrt(avg(greatest(gap, 0))) AS calibration_error
        FROM sums GROUP BY ALL
    """


DEBIASED_CALIBRATION_ERROR = debiased_calibration_error_sql(_CLASS_SCORES, "model_id")

TOP_LABEL_ECE = f"""
    WITH judged AS (
        SELECT model_id, unnest([5, 10]) AS bins, list_max(probabilities) AS confidence,
               (list_position(probabilities, confidence) - 1 = label)::INT AS correct
        FROM {_CLASS_SCORES}),
    binned AS (
        SELECT model_id, bins,
               len(list_filter(range(bins + 1), lambda i: i * (1 / bins) < confidence)) AS bin_no,
               count(*) AS m, abs(avg(confidence) - avg(correct)) AS gap
        FROM judged GROUP BY ALL)
    SELECT model_id, bins, sum(m)::BIGINT AS scored, sum(if(bin_no = 0, 0, m * gap)) / sum(m) AS ece
    FROM binned GROUP BY ALL
"""

DECILE_CALIBRATION = f"""
    WITH deciles AS (
        SELECT model_id, floor(probability * 100 / 10)::INT AS decile, count(*) AS scored,
               sum(label)::BIGINT AS positives, avg(probability) AS confidence,
               avg(label) AS positive_rate
        FROM {VALID_SCORES} GROUP BY ALL)
    SELECT *, share * abs(positive_rate - confidence) AS calibration_metric,
           sum(calibration_metric) OVER (PARTITION BY model_id) AS total_metric
    FROM (SELECT *, scored / sum(scored) OVER (PARTITION BY model_id) AS share FROM deciles)
"""

RELIABILITY_CURVE = f"""
    SELECT model_id,
           len(list_filter(range(1, 10), lambda i: i * 0.1::DOUBLE < probability))::INT AS bin_no,
           count(*) AS scored, avg(probability) AS mean_probability, avg(label) AS positive_rate
    FROM {VALID_SCORES} GROUP BY ALL
"""
