"""Monitoring job that detects readers that have terminated and need to be restarted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emotally.operators.feeds import READER_KEYS, current_checks, dead_feeds
from emotally.sources.batches import Batch
from emotally.streaming.job import StreamJob

TO_RESTART_SCHEMA = "collector_id bigint, channel string, seq bigint, ts timestamp"


class FeedMonitor(StreamJob):
    """Maintains the latest health checks in ``checks`` and the readers to restart in ``to_revive``.

    Checks may arrive in any order. ``tracked`` is called for every batch, so it can read the table of a
    running roster job.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, tracked: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self.tracked = tracked
        self.checks = self._table(
            "current_checks", f"{TO_RESTART_SCHEMA}, is_done boolean", READER_KEYS
        )
        self.to_revive = self._table(
            "readers_to_revive", TO_RESTART_SCHEMA, READER_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return current_checks(stream)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.checks.upsert(rows, batch.number)
        self.to_revive.replace(
            dead_feeds(self.checks.read(), self.tracked()), batch.number
        )
