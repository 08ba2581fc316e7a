"""Date and time expressions of the warehouse, all native Spark Columns.

Mainframe extracts carry dates as ordinal integers ``yyyyDDD`` (year, then
day of the year). Two decodings are in use: the true calendar date, and the
warehouse's integer date key, which adds the day number to 1 January (so it
lands one day late) and replaces anything outside its supported range with a
sentinel key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel keys of the warehouse: key dates that cannot be decoded sort last
# as 2999-01-01; other dates fall back to 1900-01-01.
KEY_DATE_DEFAULT = 29990101
OTHER_DATE_DEFAULT = 19000101
# Inclusive range of decoded dates the warehouse accepts.
KEY_RANGE_FIRST = "1997-01-01"
KEY_RANGE_LAST = "2049-12-31"


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` (or text), free of any time zone.

    ``F.lit(datetime)`` makes an instant read in the Python process's zone; a
    batch stamp is a wall-clock value, so it goes through text instead.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def ordinal_to_date(c: Column | str) -> Column:
    """True calendar date of a seven-digit ``yyyyDDD`` ordinal; NULL when invalid.

    ``2024001`` is 2024-01-01. The day must lie between 1 and the length of its
    year; anything else, including values without seven digits, gives NULL.
    """
    v = _col(c).cast("long")
    year = F.floor(v / 1000).cast("int")
    day = (v % 1000).cast("int")
    year_len = F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))
    valid = v.between(1000000, 9999999) & (day >= 1) & (day <= year_len)
    safe_year = F.when(valid, year).otherwise(F.lit(2000))
    safe_day = F.when(valid, day).otherwise(F.lit(1))
    return F.when(valid, F.date_add(F.make_date(safe_year, F.lit(1), F.lit(1)), safe_day - 1))


def date_key(c: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd`` (0001-01-01 gives 10101)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ordinal_to_date_key(
    c: Column | str, default: int = KEY_DATE_DEFAULT, day_offset: int = 0
) -> Column:
    """Warehouse date key of a ``yyyyDDD`` ordinal as an integer ``yyyyMMdd``.

    1 January of ``floor(v / 1000)`` plus ``v % 1000 + day_offset`` days, so with
    the default offset ``2024001`` gives 20240102. NULL, a year with no valid
    date, or a result outside 1997-01-01..2049-12-31 gives ``default``.
    Pass ``day_offset=-1`` for the true date.
    """
    v = _col(c).cast("long")
    year = F.floor(v / 1000)
    days = v % 1000 + day_offset
    year_ok = year.between(1, 9999)
    jan1 = F.make_date(F.when(year_ok, year.cast("int")).otherwise(F.lit(2000)), F.lit(1), F.lit(1))
    decoded = F.date_add(jan1, days.cast("int"))
    in_range = year_ok & decoded.between(F.lit(KEY_RANGE_FIRST).cast("date"), F.lit(KEY_RANGE_LAST).cast("date"))
    return F.when(v.isNotNull() & in_range, date_key(decoded)).otherwise(F.lit(default)).cast("int")


def ordinal_to_date_text(c: Column | str) -> Column:
    """The true date of a ``yyyyDDD`` ordinal as ``yyyyMMdd`` text, NULL when invalid."""
    return F.date_format(ordinal_to_date(c), "yyyyMMdd")


def batch_timestamp(ts: Column | str, zone: str = "America/Chicago") -> Column:
    """Load batch stamp: wall-clock time of an instant in ``zone``, rounded to the hour.

    Half past rounds up (10:29:59 gives 10:00, 10:30:00 gives 11:00). The result is a
    ``timestamp_ntz``; in the repeated autumn hour two instants share a stamp. The
    wall clock is computed from the instant in integer microseconds, so the
    session time zone plays no part.
    """
    hour_us = 3_600_000_000
    wall_us = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    hours = F.floor((wall_us + hour_us // 2) / hour_us)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    hour_of_day = F.pmod(hours, F.lit(24)).cast("int")
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour_of_day)
