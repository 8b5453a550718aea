"""DuckDB SQL equivalents of the drift plans."""

from collections.abc import Sequence

from riskframe.plans.common_sql import MESSAGES, unpivot_sql, psi_against_baseline
from riskframe.readmission import MONITORED_COLUMNS, STAY_COLUMNS


def _profile_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
        SELECT column_name, category, count(*) AS row_count,
               count(*) / (SELECT count(*) FROM {table}) AS ratio
        FROM {unpivot_sql(table, columns)} WHERE category IS NOT NULL GROUP BY column_name, category
    """


def _psi_detail_sql(columns: Sequence[str]) -> str:
    return f"""
        SELECT column_name, category,
               coalesce(a.row_count, 0) AS count_old, coalesce(b.row_count, 0) AS count_new,
               coalesce(a.ratio, 0.0001) AS ratio_old, coalesce(b.ratio, 0.0001) AS ratio_new,
               ratio_old - ratio_new AS diff, ln(ratio_old / ratio_new) AS log_diff,
               diff * log_diff AS psi
        FROM ({_profile_sql("encounters", columns)}) a
        FULL JOIN ({_profile_sql("encounter_feed", columns)}) b USING (column_name, category)
    """


BASELINE = _profile_sql("encounters", MONITORED_COLUMNS)

MERGED_BASELINE = f"""
    SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY column_name), 0) AS ratio
    FROM (SELECT column_name, category, coalesce(b.row_count, 0) AS added,
                 coalesce(a.row_count, 0) + added AS row_count
          FROM drift_baseline a
          FULL JOIN ({_profile_sql(MESSAGES, MONITORED_COLUMNS)}) b USING (column_name, category))
"""

EXPORT_DRIFT = f"""
    SELECT column_name, total AS total_rows, psi, drifted
    FROM {psi_against_baseline("encounters")}
"""

DELIVERY_DRIFT = f"""
    SELECT batch_id, column_name, total AS messages, psi, drifted,
           bool_or(drifted) OVER (PARTITION BY batch_id) AS batch_blocked
    FROM {psi_against_baseline(MESSAGES, "batch_id")}
"""

PSI_DETAIL = _psi_detail_sql(MONITORED_COLUMNS)

COLUMN_DRIFT = f"""
    SELECT column_name, count(category) AS categories,
           count(*) FILTER (count_new = 0) AS only_old, count(*) FILTER (count_old = 0) AS only_new,
           coalesce(sum(psi), 0) AS psi, coalesce(sum(psi), 0) > 0.1 AS drifted
    FROM (SELECT unnest({list(STAY_COLUMNS[2:])}) AS column_name)
    LEFT JOIN ({_psi_detail_sql(STAY_COLUMNS[2:])}) USING (column_name)
    GROUP BY column_name
"""
