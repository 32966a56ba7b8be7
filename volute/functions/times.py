"""Arithmetic on timezone-naive timestamps.

``date_trunc`` and ``timestamp_diff`` convert a ``timestamp_ntz`` through the session time zone,
which shifts timestamps in a daylight saving gap. These expressions avoid time zone conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_or_today(day: date | None) -> Column:
    return F.current_date() if day is None else F.lit(day)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
