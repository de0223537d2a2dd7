"""Filtering of chat to tracked channels, based on a concurrently running roster job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from emotally.functions.times import MICROS_PER_SECOND, MINUTE
from emotally.operators.roster import RosterFilter
from emotally.sources.batches import Batch
from emotally.storage.held import NO_WATERMARK, RowBuffer
from emotally.storage.scratch import cached
from emotally.storage.spans import TimeSpans
from emotally.streaming.roster import RosterJob

MAX_WAIT_SECONDS = 10 * MINUTE

BatchFilter = Callable[[DataFrame, Batch], DataFrame]
"""A callable that takes the rows of a micro-batch and returns the rows to emit for that batch."""


class LiveRosterFilter:
    """Filters each row against the roster as of its ``ts``, regardless of how far the roster job lags.

    A row is buffered in ``folder`` until every collector has polled after its timestamp, then emitted or
    dropped. A collector more than ``patience`` seconds behind the latest poll overall is treated as stopped
    and no longer waited for. With ``patience=0`` any single later poll is enough, which suits pages that
    arrive in time order across collectors. Keep the folder together with the consuming job's checkpoint.
    """

    def __init__(
        self,
        job: RosterJob,
        folder: str,
        filter_fn: Callable[
            [RosterFilter, DataFrame], DataFrame
        ] = RosterFilter.by_channel,
        patience: int = MAX_WAIT_SECONDS,
    ) -> None:
        self.job = job
        self.test = filter_fn
        self.patience = patience
        self.held = RowBuffer(job.spark, folder)

    def __call__(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Return the rows to emit for this batch. The result is persisted, so a replay gets the same rows."""
        version = self.job.roster.next_version()
        watermark = self._settled_until(version)
        with cached(rows):
            incoming_spans = TimeSpans.of(rows, "ts")
            filter_tracked = partial(
                self._tracked, version, self.held.due_times(incoming_spans, watermark)
            )
            return self.held.advance(
                rows, watermark, batch.number, filter_tracked, incoming_spans
            )

    def _tracked(
        self, version: int, ready_spans: TimeSpans, ready_df: DataFrame
    ) -> DataFrame:
        if not ready_spans.ranges:
            return ready_df.limit(0)
        return self.test(
            RosterFilter(self.job.intervals(version, ready_spans.onwards())), ready_df
        )

    def _settled_until(self, version: int) -> int:
        micros = unix_micros("open_ts")
        min_ts, max_ts = (
            self.job.open_snapshots(version).agg(F.min(micros), F.max(micros)).first()
        )
        return (
            NO_WATERMARK
            if min_ts is None
            else max(min_ts, max_ts - self.patience * MICROS_PER_SECOND)
        )


def with_poll_triggers(
    stream: DataFrame, batch_filter: BatchFilter | None
) -> DataFrame:
    """Make new polls also trigger a batch when using a ``LiveRosterFilter``, without adding rows.

    This lets buffered rows be released even if no more chat arrives.
    """
    if not isinstance(batch_filter, LiveRosterFilter):
        return stream
    return stream.unionByName(batch_filter.job.roster.ticks(), allowMissingColumns=True)
