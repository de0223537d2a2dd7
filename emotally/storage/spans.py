"""The time ranges covered by a batch, used for partition pruning and file skipping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from emotally.functions.times import DAY, MICROS_PER_SECOND, epoch_day

MAX_MICROS = 2**62

_DAY_MICROS = DAY * MICROS_PER_SECOND


@dataclass(frozen=True)
class TimeSpans:
    """Inclusive ranges of epoch microseconds, in ascending order."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> TimeSpans:
        """Compute one min-to-max range per day, so that a very late row does not widen the other ranges."""
        micros = unix_micros(column)
        daily_bounds = (
            df.groupBy(epoch_day(column)).agg(F.min(micros), F.max(micros)).collect()
        )
        return cls(
            sorted(
                (first, last) for _, first, last in daily_bounds if first is not None
            )
        )

    def widened(self, seconds_before: int, seconds_after: int) -> TimeSpans:
        """Pad each range by the given number of seconds on either side."""
        return TimeSpans(
            [
                (
                    first - seconds_before * MICROS_PER_SECOND,
                    last + seconds_after * MICROS_PER_SECOND,
                )
                for first, last in self.ranges
            ]
        )

    def onwards(self) -> TimeSpans:
        """Return an open-ended span from the start of the first range."""
        return TimeSpans([(first, MAX_MICROS) for first, _ in self.ranges[:1]])

    def since(self, start: int) -> TimeSpans:
        """Clip the ranges to times at or after ``start``."""
        return TimeSpans(
            [(max(first, start), last) for first, last in self.ranges if last >= start]
        )

    def before(self, end: int) -> TimeSpans:
        """Clip the ranges to times strictly before ``end``."""
        return TimeSpans(
            [(first, min(last, end - 1)) for first, last in self.ranges if first < end]
        )

    def touch(self, day: int) -> bool:
        """Return whether any range overlaps ``day``, an ``epoch_day`` value."""
        return any(
            first // _DAY_MICROS <= day <= last // _DAY_MICROS
            for first, last in self.ranges
        )

    def hold(self, column: str) -> Column:
        """Return a predicate for ``column`` being in any range, using comparisons that can be pushed down."""
        predicates = (
            f"{column} >= timestamp_micros({first}) AND {column} <= timestamp_micros({last})"
            for first, last in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")
