"""Label and indicator expressions with explicit null handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from riskframe.functions.sql_text import Scalar, to_sql_literal, to_sql_literals, quoted


def differs_from(column: str, value: Scalar) -> Column:
    """Test null-safe inequality: true for anything other than ``value``, including null."""
    return expr(f"{quoted(column)} IS DISTINCT FROM {to_sql_literal(value)}")


def is_one_of(column: str, values: Sequence[Scalar]) -> Column:
    """Test membership, returning false for null so a filter and its negation cover every row."""
    return expr(
        f"{quoted(column)} IS NOT NULL AND {quoted(column)} IN ({to_sql_literals(values)})"
    )


def binary_label(column: str, negative: Scalar) -> Column:
    """Return 0 for the negative class and 1 for anything else, including null."""
    return differs_from(column, negative).cast("int")


def presence_flag(column: str, missing_marker: str) -> Column:
    """Return ``N`` where the column equals ``missing_marker``, otherwise ``Y``."""
    return when(differs_from(column, missing_marker), "Y").otherwise("N")


def usage_flag(column: str, unused_value: str, used_values: Sequence[str]) -> Column:
    """Return 0 for ``unused_value``, 1 for any of ``used_values``, and null otherwise."""
    name = quoted(column)
    return expr(
        f"CASE WHEN {name} = {to_sql_literal(unused_value)} THEN 0 WHEN {name} IN ({to_sql_literals(used_values)}) THEN 1 END"
    )


def usage_count(
    columns: Sequence[str], unused_value: str, used_values: Sequence[str]
) -> Column:
    """Sum :func:`usage_flag` across the columns, returning null if any flag is null.

    Aggregating over an array keeps the generated code small. With a ``CASE`` for each of dozens of
    columns, the JVM takes many seconds to compile the stage or does not compile it at all.
    """
    values_sql = f"array_remove(array({', '.join(map(quoted, columns))}), {to_sql_literal(unused_value)})"
    merge_sql = f"if(value IN ({to_sql_literals(used_values)}), total + 1, NULL)"
    return expr(f"aggregate({values_sql}, 0L, (total, value) -> {merge_sql})")
