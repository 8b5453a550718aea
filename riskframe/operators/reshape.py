"""Reshaping helpers that process multiple columns with a single scan and shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.sql_text import to_sql_literals, quoted


def aggregate_by_each_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    name: str,
    by: Sequence[str] = (),
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Group by each of ``columns`` separately and return the results in long format.

    Returns ``by``, the column's name in ``name``, its value as a string in ``category`` (null
    included), and the aggregates, which may use the columns listed in ``inputs``.
    """
    # Identify columns by index until after the aggregation, since indices are cheaper to hash.
    indices = [str(index) for index in range(len(columns))]
    casts = [
        f"string({quoted(column)}) AS `{index}`"
        for column, index in zip(columns, indices)
    ]
    id_cols = [quoted(column) for column in (*by, *inputs)]
    return (
        df.selectExpr(*id_cols, *casts)
        .unpivot(id_cols, indices, name, "category")
        .groupBy(*by, name, "category")
        .agg(*aggregates)
        .withColumn(
            name, expr(f"array({to_sql_literals(columns)})[int({quoted(name)})]")
        )
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``row_count`` of each value of each column, counting nulls as a null category."""
    return aggregate_by_each_column(
        df, columns, [expr("count(*) AS row_count")], name, by
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Return the distinct non-null values of each column, as strings in ``category``."""
    return (
        value_counts(df, columns, name).filter("category IS NOT NULL").drop("row_count")
    )


def evaluate_once(
    df: DataFrame, keep_cols: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and expensive SQL expressions so that later filters reuse the results.

    Predicate pushdown through a plain projection duplicates the expression for every reference.
    A generator blocks the pushdown, even if it yields only a single row.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    return df.selectExpr(*map(quoted, keep_cols), f"inline(array(struct({fields})))")
