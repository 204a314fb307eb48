"""Strict calendar parsing of the text ``Date`` and ``Time`` columns.

A Date is valid when, stripped, it is exactly ``yyyy-MM-dd`` and a real calendar
day; a Time when it is exactly ``HH:mm:ss`` with hour 00-23 and minute and second
00-59. Anything else becomes null instead of raising, so one malformed row never
fails a job running with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col, strip_text

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def parse_date(c: str | Column) -> Column:
    """DateType value of a strictly valid ``yyyy-MM-dd`` text, else null."""
    s = strip_text(c)
    return F.when(s.rlike(DATE_SHAPE), s.try_cast("date"))


def parse_time(c: str | Column) -> Column:
    """The stripped ``HH:mm:ss`` text when strictly valid, else null."""
    s = strip_text(c)
    return F.when(s.rlike(TIME_SHAPE), s)


def date_parts(d: Column) -> dict[str, Column]:
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def time_parts(t: Column) -> dict[str, Column]:
    """Hour, minute and second of a validated ``HH:mm:ss`` text."""
    return {
        "hour": F.substring(t, 1, 2).cast("int"),
        "minute": F.substring(t, 4, 2).cast("int"),
        "second": F.substring(t, 7, 2).cast("int"),
    }


def calendar_parts(df: DataFrame, date_col: str = "Date", time_col: str = "Time",
                   names: dict[str, str] | None = None) -> DataFrame:
    """Add year, month, day (from a valid Date) and hour, minute, second (from a
    valid Time) in one projection; invalid inputs give nulls. ``names`` renames
    the outputs, e.g. ``{"year": "txn_year"}``."""
    names = names or {}
    d = parse_date(date_col)
    t = parse_time(time_col)
    parts = {**date_parts(d), **time_parts(t)}
    return df.withColumns({names.get(k, k): v for k, v in parts.items()})


def combine_timestamp(date_col: str | Column = "Date", time_col: str | Column = "Time") -> Column:
    """TIMESTAMP_NTZ of a valid Date and Time, null when either is null or invalid."""
    d = parse_date(date_col)
    t = parse_time(time_col)
    return F.when(
        d.isNotNull() & t.isNotNull(),
        F.to_timestamp_ntz(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t),
                           F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def format_timestamp(date_col: str | Column = "Date", time_col: str | Column = "Time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text rebuilt from Date and Time; null if either part
    is null or does not parse strictly."""
    d = parse_date(date_col)
    t = parse_time(time_col)
    return F.when(d.isNotNull() & t.isNotNull(),
                  F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t))


def utc_minute(ts: str | Column) -> Column:
    """A TIMESTAMP truncated to the minute and written as ``yyyyMMdd_HHmm`` in UTC,
    whatever the session time zone."""
    ntz = F.call_function("convert_timezone", F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(ntz, "yyyyMMdd_HHmm")
