"""DuckDB SQL reference queries for the data quality plans."""

from riskframe.plans.common_sql import (
    ALLOWED_VALUE_CHECKS,
    EXPIRED,
    NOT_NULL_COLUMNS,
    LABEL,
    USE_FLAG,
    WEIGHT_MIDPOINT,
    format_each,
    psi_against_baseline,
)
from riskframe.plans.ingest_sql import LOADED_STAYS
from riskframe.readmission import MEDICINES

# Each rule is a tuple of (rule name, column, violation condition).
_SCHEMA_RULES = [
    *(("not_null", column, f"{column} IS NULL") for column in NOT_NULL_COLUMNS),
    *(
        ("allowed", column, f"NOT {predicate}")
        for column, predicate in ALLOWED_VALUE_CHECKS.items()
    ),
]
_MEDICINE_RULES = [
    ("allowed", name, f"{USE_FLAG.format(name)} IS NULL") for name in MEDICINES
]


def _union_per_rule(template: str, rules: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(template.format(*rule) for rule in rules)


_VIOLATIONS = """
    SELECT '{0}' AS rule, '{1}' AS column_name, count(*) AS checked_rows,
           count(*) FILTER ({2}) AS violations
    FROM stays
"""
_DUPLICATE_ID_COUNT = """
    SELECT 'unique', 'encounter_id', count(*), count(encounter_id) - count(DISTINCT encounter_id)
    FROM stays
"""
_FAILURES = """
    SELECT DISTINCT encounter_id, '{1}' AS column_name, '{0}' AS rule, {1}::VARCHAR AS bad_value
    FROM encounters WHERE {2}
"""

RULE_VIOLATIONS = f"""
    WITH stays AS (FROM encounters)
    SELECT *, violations = 0 AS passed
    FROM ({_union_per_rule(_VIOLATIONS, _SCHEMA_RULES + _MEDICINE_RULES)} UNION ALL {_DUPLICATE_ID_COUNT})
"""

_STAYS_WITH_ID = "(SELECT * FROM stays WHERE encounter_id IS NOT NULL)"

VALIDATION_REPORT = f"""
    WITH stays AS MATERIALIZED ({LOADED_STAYS})
    SELECT rule, column_name, violations::DOUBLE AS measure, violations > 0 AS failed
    FROM ({_union_per_rule(_VIOLATIONS, _SCHEMA_RULES)} UNION ALL {_DUPLICATE_ID_COUNT})
    UNION ALL
    SELECT 'drift', column_name, psi, drifted FROM {psi_against_baseline(_STAYS_WITH_ID)}
"""

FAILING_VALUES = f"""
    {_union_per_rule(_FAILURES, _SCHEMA_RULES + _MEDICINE_RULES)}
    UNION ALL
    SELECT encounter_id, 'encounter_id', 'unique', encounter_id::VARCHAR
    FROM encounters GROUP BY encounter_id HAVING count(*) > 1
"""

KEY_SUMMARY = format_each(
    """
    SELECT '{0}' AS key_name, count(*) - count({0}) AS null_rows,
           count(DISTINCT {0}) AS distinct_keys,
           count(DISTINCT {0}) FILTER (copies > 1) AS repeated_keys,
           count({0}) - distinct_keys AS surplus_rows, coalesce(max(copies), 0) AS largest_group
    FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS copies FROM encounters)
    """,
    ["encounter_id", "patient_nbr"],
    "UNION ALL",
)

REPEAT_PATIENTS = """
    SELECT patient_nbr, count(*) AS row_count, count(DISTINCT encounter_id) AS distinct_stays,
           min(encounter_id) AS first_encounter_id, max(encounter_id) AS last_encounter_id
    FROM encounters WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr HAVING row_count > 1
"""

FIRST_REPEAT_PATIENT = f"""
    SELECT patient_nbr, row_count FROM ({REPEAT_PATIENTS}) ORDER BY patient_nbr LIMIT 1
"""

PATIENT_HISTORY = (
    f"SELECT * FROM encounters SEMI JOIN ({FIRST_REPEAT_PATIENT}) USING (patient_nbr)"
)

EXPIRED_OUTCOMES = f"""
    SELECT discharge_disposition_id, count(encounter_id) AS expired_rows,
           count(encounter_id) FILTER ({LABEL} = 1) AS violations,
           min(encounter_id) FILTER ({LABEL} = 1) AS first_violation, violations = 0 AS passed
    FROM (SELECT unnest([11, 19, 20, 21])::BIGINT AS discharge_disposition_id)
    LEFT JOIN encounters USING (discharge_disposition_id)
    GROUP BY discharge_disposition_id
"""

STAYS_AFTER_DEATH = f"""
    SELECT patient_nbr, death_encounter_id, count(DISTINCT encounter_id) AS later_stays,
           min(encounter_id) AS next_encounter_id
    FROM (SELECT *, min(encounter_id) FILTER ({EXPIRED}) OVER (PARTITION BY patient_nbr)
                    AS death_encounter_id
          FROM encounters WHERE patient_nbr IS NOT NULL)
    WHERE encounter_id > death_encounter_id GROUP BY ALL
"""

WEIGHT_AUDIT = f"""
    SELECT gender, age, count(*) AS row_count, count(midpoint) AS weighed,
           count(*) FILTER (midpoint < 25) AS under_25, weighed / row_count AS weighed_share,
           min(midpoint) AS min_weight, avg(midpoint) AS mean_weight, max(midpoint) AS max_weight
    FROM (SELECT *, {WEIGHT_MIDPOINT} AS midpoint FROM encounters)
    WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY gender, age
"""
