"""Epoch, calendar and SAS-date expressions.

All parts are computed on the UTC wall clock whatever the session time zone,
by building a TIMESTAMP_NTZ from the epoch value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def whole_seconds(ms) -> Column:
    """Epoch milliseconds to a TIMESTAMP cut down to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))


def utc_wallclock(ms) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ms) -> Column:
    """The UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / 86_400_000).cast("int"))


def utc_hour_start(ms) -> Column:
    """The first instant of the UTC hour holding an epoch-milliseconds value."""
    return F.timestamp_seconds(F.floor(_col(ms) / 3_600_000) * 3600)


WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1", "monday1")


def weekday_number(wallclock, convention: str) -> Column:
    """Number a weekday: ``monday0`` (Mon 0..Sun 6), ``sunday0`` (Sun 0..Sat 6),
    ``sunday1`` (Sun 1..Sat 7) or ``monday1`` (Mon 1..Sun 7)."""
    w = _col(wallclock)
    if convention == "monday0":
        return F.weekday(w)
    if convention == "monday1":
        return F.weekday(w) + 1
    if convention == "sunday0":
        return F.dayofweek(w) - 1
    if convention == "sunday1":
        return F.dayofweek(w)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(wallclock, convention: str) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday columns.

    The year is the calendar year of the date, so 2018-12-31 is ISO week 1 of
    year 2018.
    """
    w = _col(wallclock)
    return [
        F.hour(w).alias("hour"),
        F.dayofmonth(w).alias("day"),
        F.weekofyear(w).alias("week"),
        F.month(w).alias("month"),
        F.year(w).alias("year"),
        weekday_number(w, convention).alias("weekday"),
    ]


def format_seconds(ts, clock: int = 24) -> Column:
    """Format a timestamp to whole seconds as text, on a 24- or 12-hour clock."""
    pattern = "yyyy-MM-dd HH:mm:ss" if clock == 24 else "yyyy-MM-dd hh:mm:ss"
    return F.date_format(_col(ts), pattern)


def sas_date(days) -> Column:
    """A SAS day count (days since 1960-01-01) to a DATE; NULL and NaN give NULL."""
    d = _col(days)
    whole = F.when(d.isNotNull() & ~F.isnan(d), F.floor(d).cast("int"))
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), whole)
