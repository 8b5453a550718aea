"""Diagnosis code frequencies and dictionary lookups.

A code dictionary has the columns ``diagnosis``, ``long_text`` and ``short_text``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from riskframe.functions.text import (
    code_group,
    zero_pad_code,
    normalize_code,
    split_words,
)
from riskframe.operators.joins import Lookup
from riskframe.operators.ordering import with_rank

GROUP_COLUMN = "first_three"
GROUP_DESCRIPTION_COLUMN = "representative_term_first"

# A sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def unpivot_codes(
    df: DataFrame, code_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null code: ``keep``, ``slot`` (source column) and ``diag``."""
    return df.unpivot(list(keep), list(code_cols), "slot", "diag").filter(
        "diag IS NOT NULL"
    )


def code_universe(df: DataFrame, code_cols: Sequence[str]) -> DataFrame:
    """Return the distinct codes across all code columns."""
    return unpivot_codes(df, code_cols).select("diag").distinct()


def code_frequencies(df: DataFrame, code_cols: Sequence[str]) -> DataFrame:
    """Count each code's occurrences per column (``<slot>_ct``) and overall (``total_ct``)."""
    slot_counts = [
        count_if(col("slot") == slot).alias(f"{slot}_ct") for slot in code_cols
    ]
    return (
        unpivot_codes(df, code_cols)
        .groupBy("diag")
        .agg(*slot_counts, expr("count(*) AS total_ct"))
    )


def count_code_totals(df: DataFrame, code_cols: Sequence[str]) -> DataFrame:
    """Count each code's occurrences across all code columns as ``total_ct``."""
    return (
        unpivot_codes(df, code_cols).groupBy("diag").agg(expr("count(*) AS total_ct"))
    )


def top_codes(df: DataFrame, code_cols: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most frequent codes, breaking ties by ascending code."""
    return count_code_totals(df, code_cols).orderBy(desc("total_ct"), "diag").limit(n)


def rank_codes(totals_df: DataFrame) -> DataFrame:
    """Add ``code_rank``, where 1 is the most frequent code."""
    return with_rank(totals_df, [], [desc("total_ct"), "diag"], "code_rank")


def approx_entities_per_code(
    df: DataFrame, code_cols: Sequence[str], entity_col: str, output_col: str
) -> DataFrame:
    """Return each code's exact ``total_ct`` and approximate distinct entity count.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg(entity_col, _SKETCH_BITS))
    return (
        unpivot_codes(df, code_cols, keep=[entity_col])
        .groupBy("diag")
        .agg(expr("count(*) AS total_ct"), estimate.alias(output_col))
    )


def join_code_descriptions(
    codes_df: DataFrame, dictionary_df: DataFrame, pad: bool = False
) -> DataFrame:
    """Left join each distinct ``diag`` to all its dictionary entries; unmatched codes get nulls."""
    join_key = zero_pad_code("diag") if pad else normalize_code("diag")
    entries_df = dictionary_df.select("diagnosis", "long_text", "short_text")
    return codes_df.withColumn("diagnosis", join_key).join(
        entries_df, "diagnosis", "left"
    )


def check_padded_matches(codes_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Flag whether each ``diag`` is in the dictionary, with and without zero padding."""
    lookup_df = (
        dictionary_df.select("diagnosis").distinct().withColumn("found", lit(True))
    )
    join_keys = {"plain": normalize_code("diag"), "padded": zero_pad_code("diag")}
    joined_df = codes_df
    for variant, join_key in join_keys.items():
        joined_df = joined_df.withColumn(f"{variant}_code", join_key).join(
            lookup_df.toDF(f"{variant}_code", f"{variant}_found"),
            f"{variant}_code",
            "left",
        )
    match_flags = [
        col(f"{variant}_found").isNotNull().alias(f"{variant}_found")
        for variant in join_keys
    ]
    return joined_df.select(
        *codes_df.columns, "plain_code", "padded_code", *match_flags
    )


def get_group_descriptions(dictionary_df: DataFrame) -> DataFrame:
    """Return each group's count of distinct ``codes`` and first non-null description by code."""
    first_description = expr(
        "min(if(long_text IS NULL, NULL, struct(diagnosis, long_text))).long_text"
    )
    return (
        _get_entries_with_group(dictionary_df)
        .groupBy(GROUP_COLUMN)
        .agg(
            first_description.alias(GROUP_DESCRIPTION_COLUMN),
            count_distinct("diagnosis").alias("codes"),
        )
    )


def get_group_top_terms(dictionary_df: DataFrame) -> DataFrame:
    """Return each group's two most frequent description words and their counts."""
    frequency_window = Window.partitionBy(GROUP_COLUMN).orderBy(desc("uses"), "word")
    return (
        _get_entries_with_group(dictionary_df)
        .select(GROUP_COLUMN, explode(split_words("long_text")).alias("word"))
        .groupBy(GROUP_COLUMN, "word")
        .agg(expr("count(*) AS uses"))
        .withColumn("place", row_number().over(frequency_window))
        .filter("place <= 2")
        .groupBy(GROUP_COLUMN)
        .agg(
            expr(
                "concat_ws(' ', min_by(word, place), max(if(place = 2, word, NULL)))"
                " AS representative_term"
            ),
            expr("max(uses) AS first_count"),
            expr("max(if(place = 2, uses, NULL)) AS second_count"),
        )
    )


def annotate_dictionary(dictionary_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null code, adding their group's description and top terms."""
    groups_df = get_group_descriptions(dictionary_df).join(
        get_group_top_terms(dictionary_df), GROUP_COLUMN, "left"
    )
    added_cols = [GROUP_COLUMN, GROUP_DESCRIPTION_COLUMN, "representative_term"]
    annotated_df = Lookup.of(groups_df.select(added_cols)).join(
        _get_entries_with_group(dictionary_df), [GROUP_COLUMN]
    )
    return annotated_df.select("diagnosis", "long_text", "short_text", *added_cols)


def with_code_group(
    df: DataFrame, code_col: str, dictionary_df: DataFrame
) -> DataFrame:
    """Add the group of ``code_col`` and its description, preserving the row count."""
    group_lookup = Lookup.of(
        get_group_descriptions(dictionary_df).select(
            GROUP_COLUMN, GROUP_DESCRIPTION_COLUMN
        )
    )
    joined_df = group_lookup.join(
        df.withColumn(GROUP_COLUMN, code_group(code_col)), [GROUP_COLUMN]
    )
    return joined_df.select(*df.columns, GROUP_COLUMN, GROUP_DESCRIPTION_COLUMN)


def _get_entries_with_group(dictionary_df: DataFrame) -> DataFrame:
    return dictionary_df.filter("diagnosis IS NOT NULL").withColumn(
        GROUP_COLUMN, code_group("diagnosis")
    )
