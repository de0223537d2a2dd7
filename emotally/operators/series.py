"""Gap filling for time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from emotally.functions.times import (
    period_start,
    period_starts,
    seconds_between,
    add_seconds,
)
from emotally.operators.counts import sum_by_key
from emotally.operators.joins import hint_sort_merge
from emotally.operators.sequences import OrderedRows
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates

_WINDOWS_PER_CHUNK = 1440


class WindowedSeries:
    """A ``count`` per ``window_start`` and key, with the ``first`` and ``last`` window across all keys."""

    def __init__(self, counts: DataFrame, key: str, seconds: int) -> None:
        self.key = key
        self.seconds = seconds
        start_seconds = unix_seconds("window_start")
        self.counts, bounds = checkpoint_with_aggregates(
            counts.select("window_start", key, "count"),
            first=F.min(start_seconds),
            last=F.max(start_seconds),
        )
        self.first = timestamp_seconds(lit(bounds["first"]).cast("long"))
        self.last = timestamp_seconds(lit(bounds["last"]).cast("long"))

    def filled(self, keys: DataFrame, moving_avg_windows: int) -> DataFrame:
        """Return the series for the given distinct keys, filling missing windows with a count of 0.

        Also adds ``moving_avg`` over the last ``moving_avg_windows`` windows and ``running_total``.
        Each series is generated and summed in chunks, so no task holds an entire long series.
        """
        chunk_seconds = _WINDOWS_PER_CHUNK * self.seconds
        chunks = explode(period_starts(self.first, self.last, chunk_seconds)).alias(
            "stretch"
        )
        chunk_start = greatest("stretch", self.first)
        chunk_end = least(
            add_seconds("stretch", chunk_seconds - self.seconds), self.last
        )
        zero_counts = (
            keys.select(self.key, chunks)
            .repartition(self.key, "stretch")
            .select(
                explode(period_starts(chunk_start, chunk_end, self.seconds)),
                self.key,
                lit(0),
                lit(0),
            )
        )
        # Add each count to the moving sum in its own window and subtract it moving_avg_windows windows later.
        selected_counts = self.counts.join(hint_sort_merge(keys), self.key, "left_semi")
        additions = selected_counts.selectExpr(
            "window_start", self.key, "count", "count AS change"
        )
        expires_at = add_seconds("window_start", moving_avg_windows * self.seconds)
        retractions = selected_counts.filter(expires_at <= self.last).select(
            expires_at, self.key, lit(0), -col("count")
        )
        deltas = sum_by_key(["window_start", self.key], "count", "change")(
            additions.union(retractions).union(zero_counts)
        )

        ordering = OrderedRows(
            [self.key], ["window_start"], period_start("window_start", chunk_seconds)
        )
        prefix_sums = ordering.with_sum_before(
            checkpoint(deltas), total=col("count"), recent=col("change")
        )
        num_windows = least(
            seconds_between(self.first, "window_start") / self.seconds + 1,
            lit(moving_avg_windows),
        )
        moving_avg = (expr("recent + change") / num_windows).alias("moving_avg")
        running_total = expr("total + count AS running_total")
        return prefix_sums.select(
            "window_start", self.key, "count", moving_avg, running_total
        )
