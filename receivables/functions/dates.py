"""Column builders for the text dates of the source tables.

The invoice dates arrive as hand-typed text. Two readings are used:

* **strict**: the whole value is ``YYYY-M-D`` (month and day padded or not),
  names a real calendar day and has a year from 1 to 9999. The ageing reports
  only trust this reading; anything else is a reject.
* **lenient**: after optional leading white space, a leading ``YYYY-M-D`` that
  names a real day, with whatever follows (a time, stray text) ignored. The
  year filter and the collections report use it.

Every builder is a plain Spark expression, so it stays inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shapes of a date written as text: a four-digit year other than 0000, then
# month and day of one or two digits, separated by hyphens. White space is the
# Java set. Group 1 is the date text handed to the parser.
STRICT_DATE_PATTERN = r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})\z"
LENIENT_DATE_PATTERN = r"^[ \t\n\x0B\f\r]*((?!0000)\d{4}-\d{1,2}-\d{1,2})"
DATE_FORMAT = "yyyy-M-d"

MICROSECONDS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _real_day(shaped: Column) -> Column:
    """Parse text already cut to the date shape; NULL for impossible days and for no text.

    The pattern has ruled out year 0000, so one parse is the whole test.
    """
    return F.try_to_date(shaped, DATE_FORMAT)


def _is_typed(dtype) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def strict_date(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """The strict date of a value, else NULL.

    Text must be exactly ``YYYY-M-D``. A column already typed as a date or a
    timestamp (some sources deliver one) is its own date.
    """
    if _is_typed(dtype):
        return _col(c).cast("date")
    return _real_day(F.regexp_extract(_col(c), STRICT_DATE_PATTERN, 1))


def lenient_date(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """The lenient date of a value, else NULL; typed columns are their own date."""
    if _is_typed(dtype):
        return _col(c).cast("date")
    return _real_day(F.regexp_extract(_col(c), LENIENT_DATE_PATTERN, 1))


def is_blank(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True for NULL or the empty string: a date that was never entered."""
    value = _col(c)
    if _is_typed(dtype):
        return value.isNull()
    return value.isNull() | (value == "")


def issued_state(c: Column | str) -> Column:
    """'missing' for NULL or empty text, 'ok' for a strict date, else 'rejected'."""
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(strict_date(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("rejected"))
    )


def date_text_form(c: Column | str) -> Column:
    """Classify how one text date is written: null, empty, strict, lenient_only or unreadable."""
    text = _col(c)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(strict_date(text).isNotNull(), F.lit("strict"))
        .when(lenient_date(text).isNotNull(), F.lit("lenient_only"))
        .otherwise(F.lit("unreadable"))
    )


def as_of_literal(as_of: _dt.datetime | _dt.date | str) -> Column:
    """A run time as a ``timestamp_ntz`` literal, so no time zone can shift it."""
    return F.lit(to_datetime(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def to_datetime(as_of: _dt.datetime | _dt.date | str) -> _dt.datetime:
    """Normalise a run time given as datetime, date or ISO text."""
    if isinstance(as_of, _dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of).strip()).replace(tzinfo=None)


def age_days(issued_on: Column | str, as_of: _dt.datetime | _dt.date | str) -> Column:
    """Whole 24-hour periods from midnight of ``issued_on`` to ``as_of``, rounded down.

    Because the issue date is a midnight and the time of day of ``as_of`` lies
    in [0, 24h), the floor of the elapsed days equals the calendar-day
    difference to the date of ``as_of``; negative when the issue is later.
    """
    run_day = F.lit(to_datetime(as_of).date())
    return F.datediff(run_day, _col(issued_on)).cast("bigint")


def age_days_of_timestamp(issued: Column | str, as_of: _dt.datetime | _dt.date | str) -> Column:
    """Whole elapsed days, rounded down, for an issue time that carries a time of day."""
    elapsed = F.timestamp_diff("MICROSECOND", _col(issued).cast("timestamp_ntz"), as_of_literal(as_of))
    return F.floor(elapsed / F.lit(MICROSECONDS_PER_DAY)).cast("bigint")


def issue_age_days(issued_at: Column | str, dtype: T.DataType | None, as_of) -> Column:
    """Age in whole days of an issue value at ``as_of``, by the column's type.

    A timestamp keeps its time of day, so an issue later in the day than
    ``as_of`` has one day less; text and dates count from midnight.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return age_days_of_timestamp(issued_at, as_of)
    return age_days(strict_date(issued_at, dtype), as_of)


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring any time of day."""
    return F.datediff(_col(end), _col(start))


def day_month_year(c: Column | str) -> Column:
    """A date as ``dd-MM-yyyy`` text."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def year_ranges(years) -> list[tuple[_dt.date, _dt.date | None]]:
    """Half-open date ranges, one per run of consecutive years; the one that ends with year 9999 has no end.

    A range test on a date column reaches the Parquet scan as a pushed filter,
    where ``year(c) IN (...)`` does not.
    """
    ordered = sorted({int(y) for y in years})
    ranges: list[tuple[_dt.date, _dt.date | None]] = []
    for y in ordered:
        end = _dt.date(y + 1, 1, 1) if y < _dt.MAXYEAR else None
        if ranges and ranges[-1][1].year == y:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((_dt.date(y, 1, 1), end))
    return ranges


def in_years(date_col: Column | str, years) -> Column:
    """True when the date falls in one of the calendar years; NULL dates never pass."""
    d = _col(date_col)
    ranges = year_ranges(years)
    if not ranges:
        return F.lit(False)
    test = None
    for lo, hi in ranges:
        part = (d >= F.lit(lo)) & (d < F.lit(hi)) if hi else d >= F.lit(lo)
        test = part if test is None else (test | part)
    return test


def _year_bound(day: _dt.date, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.lit(day)
    kind = "timestamp_ntz" if isinstance(dtype, T.TimestampNTZType) else "timestamp"
    return F.lit(day.isoformat() + " 00:00:00").cast(kind)


def raw_in_years(c: Column | str, dtype: T.DataType | None, years) -> Column | None:
    """A test on the column as stored that the Parquet scan can push down, or None for text.

    Date and timestamp columns compare directly with the year boundaries, so
    row groups outside the years are skipped; the exact test still follows.
    """
    if not _is_typed(dtype):
        return None
    value = _col(c)
    test = None
    for lo, hi in year_ranges(years):
        part = value >= _year_bound(lo, dtype)
        part = part & (value < _year_bound(hi, dtype)) if hi else part
        test = part if test is None else (test | part)
    return test if test is not None else F.lit(False)
