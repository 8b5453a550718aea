"""Shared DuckDB SQL fragments."""

from collections.abc import Iterable, Sequence

from riskframe.readmission import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MEDICINES,
    MONITORED_COLUMNS,
    RECORDED_FEATURES,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(table: str, columns: Sequence[str], id_expr: str = "1 AS one") -> str:
    """Build a subquery unpivoting ``columns`` to ``id_expr``, ``column_name`` and ``category``."""
    select_template = f"SELECT {id_expr}, '{{0}}' AS column_name, {{0}}::VARCHAR AS category FROM {table}"
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


LABEL = "(readmitted IS DISTINCT FROM 'NO')::INT"
EXPIRED = "coalesce(discharge_disposition_id IN (11, 19, 20, 21), false)"
USE_FLAG = "CASE WHEN {0} = 'No' THEN 0 WHEN {0} IN ('Down', 'Up', 'Steady') THEN 1 END"

RATE_AGGREGATES = f"""
    count(patient_nbr) AS stays,
    coalesce(sum({LABEL}), 0)::BIGINT AS positives,
    positives / nullif(stays, 0) AS readmitted_rate
"""

WEIGHT_MIDPOINT = """
    CASE WHEN weight = '>200' THEN 200
         WHEN regexp_full_match(weight[2:-2], '[0-9]{1,9}(-[0-9]{1,9})*')
         THEN list_avg(try_cast(string_split(weight[2:-2], '-') AS DOUBLE[])) END
"""

# Allowed-value and NOT NULL constraints of the declared schema.
ALLOWED_VALUE_CHECKS = {
    "gender": "gender IN ('Female', 'Male', 'Unknown/Invalid')",
    "readmitted": "readmitted IN ('<30', '>30', 'NO')",
    "admission_type_id": "admission_type_id BETWEEN 1 AND 8",
    "discharge_disposition_id": "discharge_disposition_id BETWEEN 1 AND 29",
    "admission_source_id": "admission_source_id BETWEEN 1 AND 26",
    "time_in_hospital": "time_in_hospital > 0",
}
NOT_NULL_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "race",
    "age",
    "weight",
    *ALLOWED_VALUE_CHECKS,
)
MEETS_SCHEMA = f"({format_each('{0} IS NOT NULL', NOT_NULL_COLUMNS, ' AND ')} AND {' AND '.join(ALLOWED_VALUE_CHECKS.values())})"

PRIOR_COUNT = """
    if(patient_nbr IS NULL, NULL, rank() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) - 1)
"""

FEATURE_ROWS = f"""(
    SELECT encounter_id, patient_nbr, {", ".join(RECORDED_FEATURES)},
           ({format_each(USE_FLAG, MEDICINES, " + ")})::BIGINT AS number_of_diabetes_medications,
           prior_readmissions, {LABEL} AS readmitted_dummy
    FROM (SELECT *, {PRIOR_COUNT} AS prior_readmissions FROM (SELECT DISTINCT * FROM encounters))
    WHERE NOT {EXPIRED} AND {MEETS_SCHEMA} AND number_of_diabetes_medications IS NOT NULL
)"""

MESSAGES = "(SELECT DISTINCT * FROM encounter_feed)"
CURRENT_MESSAGES = """(
    SELECT * FROM encounter_feed
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY recorded_at DESC, feed_id DESC) = 1
)"""

IS_VALID_SCORE = (
    "probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND label IN (0, 1)"
)
VALID_SCORES = f"(SELECT * FROM model_scores WHERE {IS_VALID_SCORE})"
CONFUSION = """
    count(*) FILTER (label = 0 AND probability <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (label = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
"""
BRIER = "avg(pow(probability - label, 2))"


def psi_against_baseline(relation: str, group_by: str | None = None) -> str:
    """Build a subquery of ``total``, ``psi`` and ``drifted`` per monitored column and group."""
    group_key = group_by or "everyone"
    totals_sql = f"SELECT {group_by or '1 AS everyone'}, count(*) AS total FROM observed GROUP BY {group_by or '()'}"
    return f"""(
        WITH observed AS MATERIALIZED (SELECT *, 1 AS everyone FROM {relation}),
        cells AS {unpivot_sql("observed", MONITORED_COLUMNS, group_key)},
        totals AS (SELECT *, unnest({list(MONITORED_COLUMNS)}) AS column_name FROM ({totals_sql})),
        expected AS (SELECT {group_key}, column_name, category, ratio AS old_share
                     FROM totals JOIN drift_baseline USING (column_name)),
        found AS (SELECT {group_key}, column_name, category, count(*) / any_value(total) AS new_share
                  FROM cells JOIN totals USING ({group_key}, column_name)
                  WHERE category IS NOT NULL GROUP BY ALL),
        pairs AS (SELECT {group_key}, column_name,
                         coalesce(old_share, 0.0001) AS a, coalesce(new_share, 0.0001) AS b
                  FROM expected FULL JOIN found USING ({group_key}, column_name, category))
        SELECT {group_key}, column_name, total,
               coalesce(sum((a - b) * ln(a / b)), 0) AS psi, psi > 0.1 AS drifted
        FROM totals LEFT JOIN pairs USING ({group_key}, column_name)
        GROUP BY {group_key}, column_name, total
    )"""


def leaf_values_sql(relation: str, key: str, members_table: str = "saved_model") -> str:
    """Build a subquery of the ``leaf_value`` for each row ``id``, ``member_id`` and ``tree_no``."""
    when_template = "WHEN '{0}' THEN inputs.{0}"
    numeric_features = [
        feature for feature in FEATURES if feature not in CATEGORICAL_FEATURES
    ]
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT * FROM {relation}),
        nodes AS MATERIALIZED (
            SELECT member_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
                   unnest(tree, max_depth := 2)
            FROM (SELECT member_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
                  FROM {members_table})),
        walk AS (
            SELECT {key} AS id, member_id, tree_no, node_no FROM inputs, nodes WHERE node_no = 0
            UNION ALL
            SELECT id, member_id, tree_no,
                   CASE WHEN CASE feature {format_each(when_template, CATEGORICAL_FEATURES, " ")} END IN categories
                          OR CASE feature {format_each(when_template, numeric_features, " ")} END < threshold
                        THEN left_node ELSE right_node END
            FROM walk JOIN nodes USING (member_id, tree_no, node_no) JOIN inputs ON {key} = id
            WHERE feature IS NOT NULL)
        SELECT id, member_id, tree_no, leaf_value
        FROM walk JOIN nodes USING (member_id, tree_no, node_no) WHERE feature IS NULL
    )"""


def saved_model_scores(relation: str, key: str) -> str:
    """Build a subquery of raw and calibrated probabilities and the predicted class per ``key``."""
    return f"""(
        WITH raw AS (
            SELECT id, member_id, 1 / (1 + exp(-any_value(base_margin) - sum(leaf_value))) AS score
            FROM {leaf_values_sql(relation, key)} JOIN saved_model USING (member_id) GROUP BY ALL),
        points AS (SELECT member_id, unnest(knots, recursive := true) FROM saved_model),
        mapped AS (
            SELECT id, score, coalesce(
                below.calibrated + (above.calibrated - below.calibrated)
                    * (score - below.raw_score) / (above.raw_score - below.raw_score),
                below.calibrated, above.calibrated) AS mapped_score
            FROM raw
            ASOF LEFT JOIN points below
                ON raw.member_id = below.member_id AND score >= below.raw_score
            ASOF LEFT JOIN points above
                ON raw.member_id = above.member_id AND score < above.raw_score)
        SELECT id AS {key}, avg(score) AS raw_probability,
               avg(mapped_score) AS predicted_probability,
               (predicted_probability > 0.5)::DOUBLE AS prediction
        FROM mapped GROUP BY id
    )"""
