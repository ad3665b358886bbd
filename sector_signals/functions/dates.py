"""Date and time expressions, evaluated in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    element_at,
    explode,
    lit,
    month,
    pmod,
    regexp_like,
    sequence,
    substring,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from sector_signals.functions.literals import typed_literal, string_array_literal
from sector_signals.vocabulary import MONTH_LABELS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Interval arithmetic would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def count_intervals_since(
    timestamp: Column | str, interval: timedelta, origin: datetime | None = None
) -> Column:
    """Count whole intervals from ``origin`` (default: the epoch) to ``timestamp``; negative before ``origin``."""
    elapsed = unix_micros(timestamp)
    if origin is not None:
        elapsed = elapsed - unix_micros(lit(origin))
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", elapsed - pmod(elapsed, interval_micros), interval_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        count_intervals_since(timestamp, timedelta(days=1)).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(day, "week")


def month_label(day: Column | str) -> Column:
    """Return the Portuguese month abbreviation for a date."""
    return element_at(string_array_literal(MONTH_LABELS), month(day))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def explode_dates(dates: Iterable[date]) -> Column:
    """Generate one row for each of the given dates."""
    return explode(typed_literal(list(dates), "array<date>"))


def parse_timestamp(text: Column | str) -> Column:
    """The UTC time at the start of a stamp like ``20260215T103000Z``; null unless it is a real time."""
    matches_format = regexp_like(text, lit(r"\A(?!0000)[0-9]{8}T[0-9]{6}"))
    utc_text = concat(substring(text, 1, 15), lit("Z"))
    return when(matches_format, try_to_timestamp(utc_text, lit("yyyyMMdd'T'HHmmssX")))
