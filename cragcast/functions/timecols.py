"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """The instant's UTC wall-clock time as a zone-less ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def past_hour(ts: Column) -> Column:
    """Microseconds of an instant since its last full hour."""
    return F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_HOUR))


def hour_bit(ts: Column) -> Column:
    """An integer with one bit set, that of the instant's UTC hour.

    With its ``utc_day`` and ``past_hour`` this tells an instant from all others, so
    a day's instants can be gathered by ``bit_or`` instead of a row each.
    """
    hour = F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")
    return F.call_function("shiftleft", F.lit(1), hour)
