"""Expressions for wall-clock timestamps (``timestamp_ntz``) and date keys.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts values near daylight saving transitions. These helpers avoid that.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    pmod,
    regexp_replace,
    second,
    sequence,
    unix_date,
    when,
    year,
)

from starloom.functions.columns import ColumnOrName, as_column

# An ISO date (year 1 or later) with an optional time of day, up to microsecond precision.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
)

_DATE_PART_PATTERN = re.compile("y+|M+|d+")

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO string as ``timestamp_ntz``; return null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_iso_timestamp_string(text: ColumnOrName, date_formats: Sequence[str]) -> Column:
    """Reformat a valid timestamp string for ``parse_timestamp``, leaving other text unchanged.

    Each format combines ``yyyy``, ``MM`` and ``dd``, as in ``dd/MM/yyyy``. The first format that
    yields a valid date is used. A time of day may follow the date, with or without seconds.
    """
    text, candidates = as_column(text), []
    for date_format in date_formats:
        if sorted(_DATE_PART_PATTERN.findall(date_format)) != ["MM", "dd", "yyyy"]:
            raise ValueError(f"{date_format!r} must hold yyyy, MM and dd once each")
        pattern = _DATE_PART_PATTERN.sub(
            lambda m: rf"(?<{m[0]}>\d{{{len(m[0])}}})", re.escape(date_format)
        )
        iso = regexp_replace(text, rf"\A{pattern}", "${yyyy}-${MM}-${dd}")
        iso = regexp_replace(iso, r"(?<=[ T]\d\d:\d\d)\z", ":00")
        candidates.append(
            when(text.rlike(rf"\A{pattern}") & parse_timestamp(iso).isNotNull(), iso)
        )
    return coalesce(*candidates, text)


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer key."""
    date = date_of(timestamp)
    return year(date) * 100 + month(date)


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return month_key(timestamp) * 100 + dayofmonth(date_of(timestamp))


def month_number(key: ColumnOrName) -> Column:
    """Convert a yyyyMM key to a month index, so that consecutive months differ by one."""
    key = as_column(key)
    return (floor(key / 100) * 12 + pmod(key, lit(100))).cast("int")


def days_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of epoch days from ``start`` to a later ``end``, inclusive."""
    return sequence(unix_date(date_of(start)), unix_date(date_of(end)))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed seconds as a decimal; negative if ``end`` precedes ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")
