"""DuckDB SQL reference queries for the outcome rate plans."""

from riskframe.plans.codes_sql import GROUP_DESCRIPTIONS
from riskframe.plans.common_sql import (
    EXPIRED,
    PRIOR_COUNT,
    RATE_AGGREGATES,
    USE_FLAG,
    WEIGHT_MIDPOINT,
    format_each,
    unpivot_sql,
)
from riskframe.readmission import DEMOGRAPHICS, MEDICINES

OVERALL_RATE = f"SELECT {RATE_AGGREGATES} FROM encounters"

RATE_BY_PRIOR_STAYS = f"""
    SELECT prior_readmissions, {RATE_AGGREGATES}
    FROM (SELECT *, {PRIOR_COUNT} AS prior_readmissions FROM (SELECT DISTINCT * FROM encounters))
    WHERE patient_nbr IS NOT NULL AND NOT {EXPIRED} GROUP BY prior_readmissions
"""

RATE_BY_GENDER_AND_WEIGHT = f"""
    SELECT gender, weight_parsed, {RATE_AGGREGATES}
    FROM (SELECT *, {WEIGHT_MIDPOINT} AS weight_parsed FROM encounters)
    WHERE gender IS NOT NULL AND weight_parsed IS NOT NULL GROUP BY gender, weight_parsed
"""

RATE_BY_CODE_GROUP = f"""
    SELECT first_three, representative_term_first, {RATE_AGGREGATES}
    FROM (SELECT *, diag_1[1:3] AS first_three FROM encounters)
    LEFT JOIN ({GROUP_DESCRIPTIONS}) USING (first_three)
    WHERE diag_1 IS NOT NULL AND NOT {EXPIRED} GROUP BY first_three, representative_term_first
"""

_SURVIVOR_DIMENSIONS = [
    *MEDICINES,
    *(f"on_{medicine}" for medicine in MEDICINES),
    "number_of_diabetes_medications",
    "number_diagnoses",
]

RATE_BY_DIMENSION = f"""
    WITH survived AS (
        SELECT *, {format_each(USE_FLAG + " AS on_{0}", MEDICINES)},
               {format_each("on_{0}", MEDICINES, " + ")} AS number_of_diabetes_medications
        FROM encounters WHERE NOT {EXPIRED})
    SELECT column_name AS dimension, category, {RATE_AGGREGATES}
    FROM ({unpivot_sql("encounters", DEMOGRAPHICS, "patient_nbr, readmitted")}
          UNION ALL {unpivot_sql("survived", _SURVIVOR_DIMENSIONS, "patient_nbr, readmitted")})
    WHERE category IS NOT NULL GROUP BY column_name, category
"""
