"""Parsing and comparison of point-of-sale (POS) timestamps.

Timestamps are ``timestamp_ntz`` and are never cast to a timezone-aware type, so the session time zone
and its daylight saving gaps cannot shift them.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, lit, regexp_replace, trunc, when

from orderflow.functions.text import padded


@dataclass(frozen=True)
class TimestampFormat:
    """A timestamp string format.

    ``pattern`` is the regex that matches it. ``rewrite`` reorders the capture groups into
    ``year-month-day hour:minute:second``, and is omitted if the input is already in that order.
    """

    name: str
    pattern: str
    rewrite: str | None = None


STANDARD_FORMAT = TimestampFormat(
    "standard", r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
)
FALLBACK_FORMAT = TimestampFormat(
    "fallback", r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)", "$3-$1-$2 $4:00"
)
POS_TIMESTAMP_FORMATS = (STANDARD_FORMAT, FALLBACK_FORMAT)


def try_parse_timestamp(text: Column, fmt: TimestampFormat) -> Column:
    """Parse ``text`` with the given format. Return null for other formats and invalid dates."""
    pattern = padded(fmt.pattern)
    normalized = regexp_replace(text, pattern, fmt.rewrite) if fmt.rewrite else text
    return when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_timestamp_any(
    text: Column, layouts: Sequence[TimestampFormat] = POS_TIMESTAMP_FORMATS
) -> Column:
    """Parse ``text`` with the first format in ``layouts`` that succeeds."""
    return coalesce(*(try_parse_timestamp(text, fmt) for fmt in layouts))


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000, which a faulty clock can report."""
    return lit(day.isoformat()).cast("date")


def month_literal(day: date) -> Column:
    """Create a date literal for the first day of the month containing ``day``."""
    return date_literal(day.replace(day=1))


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return trunc(timestamp.cast("date"), "month")


def next_month_start(month: Column) -> Column:
    """Return the timestamp at which the next month starts, given the first day of a month."""
    return add_months(month, 1).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    interval = end - start
    truncated = interval.cast("bigint")
    return truncated - (interval < truncated.cast("interval second")).cast("bigint")


def last_day_of_month(month: date) -> date:
    """Return the last day of the month containing the given date."""
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])
