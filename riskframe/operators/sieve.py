"""Bloom filter pre-filtering, to avoid shuffling wide rows when only a few are affected.

The filter is a table of bounded size, so it can be broadcast regardless of the number of keys.
It only selects candidate rows for the exact operation and never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

# The filter has up to 2^21 words of 64 bits. A key sets three bits of one word.
_WORD = "shiftrightunsigned(_hash, 43) AS _word"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` (nulls included) and definite non-matches.

    ``df`` is not shuffled. Each output reads both inputs, so they must be deterministic.
    """
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in df[on].schema)
    )
    bloom_filter = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(expr(_WORD))
        .agg(expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    probed = df.withColumn("_hash", key_hash).selectExpr("*", _WORD)
    probed = probed.join(broadcast(bloom_filter), "_word", "left")
    may_match = expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(may_match).select(df.columns), probed.filter(
        ~may_match
    ).select(df.columns)


def bloom_anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join ``df`` to ``keys``, shuffling only the rows that pass the Bloom filter."""
    candidates, unmatched = split_by_bloom_filter(df, keys, on)
    return unmatched.unionByName(
        candidates.join(keys.select(*on), list(on), "left_anti")
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, shuffling full rows only where ``key`` may repeat."""
    duplicate_keys = df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1")
    candidates, unique_rows = split_by_bloom_filter(df, duplicate_keys, [key])
    return unique_rows.unionByName(candidates.distinct())
