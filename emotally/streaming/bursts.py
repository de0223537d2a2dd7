"""Alerts for time windows in which a channel's emote usage spikes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, zeroifnull

from emotally.functions.times import MINUTE
from emotally.operators.counts import sum_by_key, windowed_counts
from emotally.operators.dictionary import Dictionary
from emotally.operators.ranking import most_frequent
from emotally.sources.batches import Batch
from emotally.storage.spans import TimeSpans
from emotally.streaming.chat_job import ChatJob

COUNTS_SCHEMA = "channel string, window_start timestamp, emote string, count bigint"
ALERTS_SCHEMA = "channel string, window_start timestamp, count bigint, previous_count bigint, top_emote string"


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for burst detection.

    A window is a burst if its hit count is at least ``min_count`` and at least ``factor`` times the mean
    of the previous ``lookback`` windows.
    """

    seconds: int = MINUTE
    lookback: int = 10
    min_count: int = 20
    factor: int = 5

    def bursts(self, counts_df: DataFrame) -> DataFrame:
        """Detect bursts from counts per channel, window and emote."""
        lookback_window = (
            Window.partitionBy("channel")
            .orderBy(unix_seconds("window_start"))
            .rangeBetween(-self.lookback * self.seconds, -1)
        )
        return (
            counts_df.groupBy("channel", "window_start")
            .agg(
                F.sum("count").alias("count"), most_frequent("emote").alias("top_emote")
            )
            .withColumn(
                "previous_count", zeroifnull(F.sum("count").over(lookback_window))
            )
            .filter(col("count") >= self.min_count)
            .filter(col("count") * self.lookback >= col("previous_count") * self.factor)
        )


class BurstAlerts(ChatJob):
    """Maintains the ``alerts`` table. Late data may create, update or retract an alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        rule: BurstRule | None = None,
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.rule = rule or BurstRule()
        self.alerts = self._table(
            "alerts", ALERTS_SCHEMA, ["channel", "window_start"], "window_start"
        )
        self._counts = self._table(
            "counts",
            COUNTS_SCHEMA,
            ["channel", "window_start", "emote"],
            "window_start",
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        batch_counts_df = windowed_counts(rows, self.rule.seconds)
        updated_df = self._counts.merge(
            batch_counts_df, batch.number, sum_by_key(self._counts.keys, "count")
        )
        if not self._counts.exists(before=batch.number):
            self.alerts.upsert(self.rule.bursts(updated_df), batch.number)
            return

        # An updated count affects windows up to one lookback period later. Recomputing those windows
        # also requires the counts from one lookback period earlier.
        lookback_secs = self.rule.lookback * self.rule.seconds
        spans = TimeSpans.of(updated_df, "window_start")
        affected = spans.widened(0, lookback_secs)
        required = spans.widened(lookback_secs, lookback_secs)
        channels_df = updated_df.select("channel")
        existing_df = self.alerts.read(
            before=batch.number, during=affected, matching=channels_df
        )
        bursts_df = self.rule.bursts(
            self._counts.read(during=required, matching=channels_df)
        )
        self.alerts.upsert(
            bursts_df.filter(affected.hold("window_start")),
            batch.number,
            instead_of=existing_df,
        )
