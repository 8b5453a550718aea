"""Data quality gates that raise a descriptive error when a report contains violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_FINDINGS_IN_MESSAGE = 50


class DataQualityError(ValueError):
    """Raised when a data quality check fails."""


def require_no_violations(
    violations_df: DataFrame, message: str, detail_cols: Sequence[str]
) -> None:
    """Raise :class:`DataQualityError` if there are violations, listing their ``detail_cols`` values."""
    rows = (
        violations_df.select(*detail_cols)
        .distinct()
        .orderBy(*detail_cols)
        .take(_MAX_FINDINGS_IN_MESSAGE + 1)
    )
    if rows:
        details = "; ".join(
            " ".join(map(str, row)) for row in rows[:_MAX_FINDINGS_IN_MESSAGE]
        )
        raise DataQualityError(
            f"{message}: {details}{'; and more' if rows[_MAX_FINDINGS_IN_MESSAGE:] else ''}"
        )
