"""Quoting helpers for SQL expression strings.

Expressions that span dozens of columns are passed to Spark as SQL strings, because building them
from ``Column`` objects costs a JVM call for every operator.
"""

from collections.abc import Iterable, Mapping

Scalar = str | int | float


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def to_sql_literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def to_sql_literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(to_sql_literal(value) for value in values)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in column_types.items()
    )
