"""DuckDB SQL equivalents of the ingest plans."""

from riskframe.plans.common_sql import (
    CURRENT_MESSAGES,
    NOT_NULL_COLUMNS,
    PRIOR_COUNT,
    format_each,
)
from riskframe.readmission import STAY_COLUMNS, STAY_TYPES

_INTEGER_COLUMNS = [
    column for column, data_type in STAY_TYPES.items() if data_type == "bigint"
]
_IS_INTEGER = "regexp_full_match({0}, '-?[0-9]{{1,18}}')"
_LINES = r"list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l != '')"
_NAMED_FIELD = "nullif(fields[list_position(heads, '{0}')], '') AS {0}"

_CSV_LINES = f"""
    lines AS (
        SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
        FROM (SELECT file_id, {_LINES} AS parts FROM extract_files)),
    split AS MATERIALIZED (
        SELECT file_id, line_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM lines),
    headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 1),
    complete AS (SELECT * FROM split JOIN headers USING (file_id)
                 WHERE line_no > 1 AND len(fields) = len(header))
"""

LOADED_STAYS = f"""
    WITH {_CSV_LINES},
    texts AS MATERIALIZED (
        SELECT file_id, {format_each(_NAMED_FIELD, STAY_COLUMNS)}
        FROM (SELECT *, list_transform(header, lambda h: replace(h, '-', '_')) AS heads
              FROM complete))
    SELECT * REPLACE ({format_each("{0}::BIGINT AS {0}", _INTEGER_COLUMNS)}) FROM texts
    WHERE {format_each(f"coalesce({_IS_INTEGER}, true)", _INTEGER_COLUMNS, " AND ")}
"""

FILE_SCHEMA_CHECK = f"""
    WITH {_CSV_LINES},
    cells AS (
        SELECT file_id, column_name, line_no,
               coalesce(list_contains(headers.header, column_name), false) AS present,
               fields[list_position(headers.header, column_name)] AS cell
        FROM (SELECT file_id, unnest({list(NOT_NULL_COLUMNS)}) AS column_name FROM extract_files)
        LEFT JOIN headers USING (file_id) LEFT JOIN complete USING (file_id))
    SELECT file_id, column_name, present, count(line_no) AS checked_lines,
           count(*) FILTER (cell = '') AS empty_values,
           count(*) FILTER (list_contains({_INTEGER_COLUMNS}, column_name)
                            AND cell != '' AND NOT {_IS_INTEGER.format("cell")}) AS mistyped_values,
           present AND empty_values = 0 AND mistyped_values = 0 AS passed
    FROM cells GROUP BY file_id, column_name, present
"""

LOADED_DICTIONARY = f"""
    WITH texts AS (
        SELECT file_id, array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), '') AS content
        FROM dictionary_files),
    lines AS (SELECT file_id, unnest({_LINES}[2:]) AS line FROM texts)
    SELECT file_id, nullif(split_part(line, chr(9), 1), '') AS diagnosis,
           nullif(split_part(line, chr(9), 2), '') AS long_text,
           nullif(split_part(line, chr(9), 3), '') AS short_text
    FROM lines
"""

CURRENT_STAYS = f"""
    SELECT {", ".join(STAY_COLUMNS)}, feed_id, recorded_at FROM {CURRENT_MESSAGES}
    UNION ALL
    SELECT DISTINCT *, NULL, NULL FROM encounters ANTI JOIN encounter_feed USING (encounter_id)
"""

CHANGED_PRIOR_COUNTS = f"""
    WITH earlier AS (SELECT encounter_id, {PRIOR_COUNT} AS old_prior
                     FROM (SELECT DISTINCT * FROM encounters)),
    later AS (SELECT encounter_id, patient_nbr, {PRIOR_COUNT} AS new_prior FROM ({CURRENT_STAYS}))
    SELECT later.encounter_id, patient_nbr, earlier.encounter_id IS NULL AS is_new,
           old_prior, new_prior
    FROM later LEFT JOIN earlier ON later.encounter_id = earlier.encounter_id
    WHERE is_new OR old_prior IS DISTINCT FROM new_prior
"""
