"""UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC calendar date."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of the start of a date in UTC."""
    return timestamp_micros(unix_date(date).cast("bigint") * _MICROS_PER_DAY)
