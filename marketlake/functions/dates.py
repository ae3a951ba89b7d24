"""Date and time expressions that do not depend on the session time zone."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of the instant ``ts`` on the wall clock of ``zone``.

    ``from_utc_timestamp`` shifts the instant so that its UTC rendering is
    the local wall-clock time; the day number is then taken from the epoch
    microseconds, which keeps the result independent of the session zone.
    """
    shifted = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(_MICROS_PER_DAY)).cast("int"))


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def as_timestamp_ntz(value) -> Column:
    """A wall-clock timestamp literal (no zone) from a ``datetime`` or string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def days_before(day: Column, days: int) -> Column:
    """The date ``days`` calendar days before ``day``."""
    return F.date_sub(day, days)
