"""Epoch-based time arithmetic that is independent of the session time zone.

Durations are whole seconds. Periods are half-open intervals: ``[start, end)``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
)

from emotally.functions import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period of the given length."""
    if seconds <= 0:
        raise ValueError(f"A period must last at least one second, not {seconds}.")
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add ``seconds``, which may be negative, to ``ts``."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def period_starts(
    first_ts: ColumnOrName, last_ts: ColumnOrName, seconds: int
) -> Column:
    """Return the start of every period that overlaps the inclusive range ``first_ts`` to ``last_ts``."""
    starts = sequence(
        unix_micros(period_start(first_ts, seconds)),
        unix_micros(last_ts),
        lit(seconds * MICROS_PER_SECOND),
    )
    return transform(starts, lambda micros: timestamp_micros(micros))


def epoch_day(ts: ColumnOrName) -> Column:
    """Return the number of whole days from the epoch to ``ts``."""
    return floor(unix_seconds(ts) / DAY).cast("int")


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(epoch_day(ts))


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(ts), lit(DAY)) / HOUR).cast("int")


def in_date_range(time_column: str, first_day: date, last_day: date) -> Column:
    """Build a filter for an inclusive range of UTC days that supports predicate pushdown."""
    start = midnight(first_day)
    end = midnight(last_day + timedelta(1))
    return (col(time_column) >= start) & (col(time_column) < end)


def list_days(first_day: date, last_day: date) -> list[date]:
    """List the dates from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"The range of days ends on {last_day}, before its start on {first_day}."
        )
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def midnight(day: date) -> datetime:
    """Return the start of a UTC day."""
    return datetime.combine(day, time(), timezone.utc)


def list_hour_starts(days: Iterable[date]) -> list[datetime]:
    """List the start of every hour in the given UTC days."""
    return [midnight(day) + timedelta(hours=hour) for day in days for hour in range(24)]
