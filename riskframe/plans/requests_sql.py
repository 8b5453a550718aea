"""DuckDB SQL reference queries for the request plans."""

from riskframe.plans.common_sql import (
    format_each,
    unpivot_sql,
    psi_against_baseline,
    saved_model_scores,
)
from riskframe.readmission import CATEGORICAL_FEATURES, FEATURES

_REQUESTS = """(
    SELECT DISTINCT request_id, sent_at, caller,
           if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
    FROM score_requests
)"""
_JSON_TYPE = "coalesce(json_type(doc, '$.{0}'), 'NULL')"


def _parse_feature_sql(name: str) -> str:
    json_type = _JSON_TYPE.format(name)
    text = f"(doc ->> '{name}')"
    if name in ("diag_2", "diag_3"):
        default_clause = f"WHEN {json_type} = 'NULL' AND doc IS NOT NULL THEN '?'"
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} {default_clause} END AS {name}"
    if name in CATEGORICAL_FEATURES:
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {name}"
    return f"""
        CASE WHEN regexp_full_match({text}, '-?[0-9]+')
               OR ({json_type} = 'DOUBLE' AND try_cast({text} AS DOUBLE) % 1 = 0)
             THEN try_cast({text} AS BIGINT) END AS {name}"""


_INVALID_FIELDS = format_each("if({0} IS NULL, '{0}', NULL)", FEATURES)

VALIDATED_REQUESTS = f"""(
    SELECT *, if(doc IS NULL, 'body', nullif(concat_ws(',', {_INVALID_FIELDS}), '')) AS errors,
           errors IS NULL AS accepted
    FROM (SELECT *, {", ".join(map(_parse_feature_sql, FEATURES))} FROM {_REQUESTS})
)"""
_ACCEPTED = f"(SELECT * FROM {VALIDATED_REQUESTS} WHERE accepted)"

CONFORMED_REQUESTS = f"""
    SELECT request_id, accepted, errors, {", ".join(FEATURES)} FROM {VALIDATED_REQUESTS}
"""

PREDICTIONS = f"""
    SELECT request_id, prediction, predicted_probability
    FROM {saved_model_scores(_ACCEPTED, "request_id")}
"""

ERRORS_BY_CALLER = f"""
    SELECT coalesce(caller, '?') AS caller, field,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN coalesce(json_type(doc, '$.' || field), 'NULL') = 'NULL' THEN 'missing'
                ELSE 'wrong_type' END AS reason,
           count(*) AS requests, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM (SELECT *, unnest(string_split(errors, ',')) AS field FROM {VALIDATED_REQUESTS}) GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
    WITH sound AS MATERIALIZED {_ACCEPTED}
    SELECT column_name AS feature, category, count(*) AS requests,
           count(*) / (SELECT count(*) FROM sound) AS share, min(sent_at) AS first_sent_at
    FROM {unpivot_sql("sound", CATEGORICAL_FEATURES, "sent_at")}
    ANTI JOIN {unpivot_sql("encounters", CATEGORICAL_FEATURES)} USING (column_name, category)
    GROUP BY column_name, category
"""

_ACCEPTED_WITH_DATE = (
    f"(SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date FROM {_ACCEPTED})"
)

DAILY_DRIFT = f"""
    SELECT sent_date, column_name, total AS requests, psi, drifted
    FROM {psi_against_baseline(_ACCEPTED_WITH_DATE, "sent_date")}
"""
