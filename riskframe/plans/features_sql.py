"""DuckDB SQL equivalents of the feature plans."""

from riskframe.plans.common_sql import (
    EXPIRED,
    FEATURE_ROWS,
    LABEL,
    MESSAGES,
    PRIOR_COUNT,
    USE_FLAG,
    WEIGHT_MIDPOINT,
    format_each,
    unpivot_sql,
)
from riskframe.readmission import (
    CATEGORICAL_FEATURES,
    DIAGNOSES,
    FEATURES,
    MEDICINES,
    MINI_FEATURES,
)

FEATURE_TABLE = f"SELECT * FROM {FEATURE_ROWS}"

MINI_FEATURE_TABLE = f"""
    SELECT encounter_id, {", ".join(MINI_FEATURES)}, readmitted_dummy FROM {FEATURE_ROWS}
"""

COHORTS = f"""
    SELECT encounter_id, patient_nbr, if({EXPIRED}, 'expired', 'alive') AS cohort,
           {LABEL} AS readmitted_dummy
    FROM encounters
"""

WEIGHT_FEATURES = f"""
    SELECT encounter_id, weight, if(weight = '?', 'N', 'Y') AS has_weight,
           {WEIGHT_MIDPOINT} AS weight_parsed,
           coalesce(weight != '?' AND weight_parsed IS NULL, false) AS unreadable
    FROM encounters
"""

STAYS_WITH_WEIGHT = "SELECT * FROM encounters WHERE weight IS DISTINCT FROM '?'"

MEDICATION_FLAGS = f"""
    SELECT encounter_id, {format_each(USE_FLAG + " AS on_{0}", MEDICINES)},
           ({format_each("on_{0}", MEDICINES, " + ")})::BIGINT AS number_of_diabetes_medications,
           {format_each("(on_{0} IS NULL)::BIGINT", MEDICINES, " + ")} AS invalid_values
    FROM encounters
"""

PRIOR_STAY_COUNTS = f"""
    SELECT *, {PRIOR_COUNT} AS prior_readmissions
    FROM (SELECT DISTINCT encounter_id, patient_nbr FROM encounters)
"""

_IS_KNOWN_CODE = "coalesce(m.{0} IN (SELECT e.{0} FROM encounters e), false)"

KNOWN_CODES_ONLY = f"""
    SELECT feed_id, encounter_id, {format_each("if(" + _IS_KNOWN_CODE + ", m.{0}, 'UNK') AS {0}", DIAGNOSES)},
           3 - {format_each(_IS_KNOWN_CODE + "::INT", DIAGNOSES, " - ")} AS replaced
    FROM {MESSAGES} m
"""

CATEGORY_ENCODING = f"""
    WITH survived AS (SELECT DISTINCT * FROM encounters WHERE NOT {EXPIRED})
    SELECT column_name AS feature, category,
           (rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           count(*) AS stays, (count(*) OVER (PARTITION BY column_name))::INT AS unknown_code
    FROM {unpivot_sql("survived", CATEGORICAL_FEATURES)}
    WHERE category IS NOT NULL GROUP BY column_name, category
"""

_VECTOR_ELEMENTS = [
    (
        f"dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1"
        if name in CATEGORICAL_FEATURES
        else name
    )
    for name in FEATURES
]

FEATURE_VECTORS = f"""
    SELECT encounter_id, [{", ".join(_VECTOR_ELEMENTS)}]::DOUBLE[] AS features, readmitted_dummy AS label
    FROM {FEATURE_ROWS}
"""
