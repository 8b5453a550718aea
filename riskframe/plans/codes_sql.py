"""DuckDB reference queries for the diagnosis code plans."""

from riskframe.plans.common_sql import format_each, unpivot_sql
from riskframe.readmission import DEMOGRAPHICS, DIAGNOSES

CODE_FREQUENCIES = f"""
    SELECT category AS diag, {format_each("count(*) FILTER (column_name = '{0}') AS {0}_ct", DIAGNOSES)},
           count(*) AS total_ct
    FROM {unpivot_sql("encounters", DIAGNOSES)} WHERE category IS NOT NULL GROUP BY category
"""

CODE_UNIVERSE = f"SELECT diag FROM ({CODE_FREQUENCIES})"

_RANKED_CODES = f"""(
    SELECT diag, regexp_replace(diag, '[^a-zA-Z0-9]', '', 'g') AS diagnosis, total_ct,
           rank() OVER (ORDER BY total_ct DESC, diag)::INT AS code_rank
    FROM ({CODE_FREQUENCIES})
)"""

TOP_CODES = f"SELECT diag, total_ct FROM {_RANKED_CODES} WHERE code_rank <= 100"

RANKED_CODE_DESCRIPTIONS = f"""
    SELECT ranked.*, long_text, short_text
    FROM {_RANKED_CODES} ranked LEFT JOIN diagnosis_codes USING (diagnosis)
"""

PADDED_CODE_MATCHES = f"""
    WITH listed AS (SELECT diagnosis FROM diagnosis_codes WHERE diagnosis IS NOT NULL)
    SELECT *, plain_code IN (FROM listed) AS plain_found,
           padded_code IN (FROM listed) AS padded_found
    FROM (SELECT diag, total_ct, diagnosis AS plain_code,
                 CASE WHEN regexp_full_match(split_part(diag, '.', 1), '[0-9]') THEN '00'
                      WHEN regexp_full_match(split_part(diag, '.', 1), '[0-9][0-9]') THEN '0'
                      ELSE '' END || diagnosis AS padded_code
          FROM {_RANKED_CODES})
"""

_DICTIONARY_ENTRIES = """(
    SELECT diagnosis, long_text, short_text, diagnosis[1:3] AS first_three
    FROM diagnosis_codes WHERE diagnosis IS NOT NULL
)"""

GROUP_DESCRIPTIONS = f"""
    SELECT first_three,
           first(long_text ORDER BY diagnosis, long_text) FILTER (long_text IS NOT NULL)
               AS representative_term_first,
           count(DISTINCT diagnosis) AS codes
    FROM {_DICTIONARY_ENTRIES} GROUP BY first_three
"""

_PUNCTUATION = r"[^a-zA-Z0-9\t-\r\x85\pZ]"

GROUP_TOP_TERMS = f"""
    WITH tokens AS (
        SELECT first_three, unnest(string_split(
            regexp_replace(long_text, '{_PUNCTUATION}', '', 'g'), ' ')) AS word
        FROM {_DICTIONARY_ENTRIES})
    SELECT first_three,
           array_to_string(list(word ORDER BY uses DESC, word)[1:2], ' ') AS representative_term,
           max(uses) AS first_count, list(uses ORDER BY uses DESC)[2] AS second_count
    FROM (SELECT first_three, word, count(*) AS uses FROM tokens GROUP BY ALL) GROUP BY first_three
"""

ANNOTATED_DICTIONARY = f"""
    SELECT entries.*, representative_term_first, representative_term
    FROM {_DICTIONARY_ENTRIES} entries
    JOIN ({GROUP_DESCRIPTIONS}) USING (first_three)
    LEFT JOIN ({GROUP_TOP_TERMS}) USING (first_three)
"""

STAY_CODE_GROUPS = f"""
    SELECT stays.*, representative_term_first
    FROM (SELECT encounter_id, diag_1, diag_1[1:3] AS first_three FROM encounters) stays
    LEFT JOIN ({GROUP_DESCRIPTIONS}) USING (first_three)
"""

DEMOGRAPHIC_VALUES = f"""
    SELECT DISTINCT column_name, category
    FROM {unpivot_sql("encounters", DEMOGRAPHICS)} WHERE category IS NOT NULL
"""

VOCABULARIES = f"""
    SELECT 'diag' AS vocabulary, diag AS entry, total_ct, code_rank AS entry_no
    FROM {_RANKED_CODES} WHERE code_rank <= 100
    UNION ALL
    SELECT *, NULL, rank() OVER (PARTITION BY column_name ORDER BY category)::INT
    FROM ({DEMOGRAPHIC_VALUES})
"""
