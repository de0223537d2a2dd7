"""Event-time windowed emote counts, with each window emitted once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, window

from emotally.functions.times import MINUTE
from emotally.operators.dictionary import Dictionary
from emotally.sources.batches import Batch
from emotally.storage.files import HadoopPath
from emotally.storage.sinks import BatchWriter
from emotally.streaming.chat_job import ChatJob
from emotally.streaming.job import stopping

WINDOWS_TABLE = "windowed_emote_counts"
WINDOWS_SCHEMA = "window_start timestamp, channel string, emote string, count bigint"

_MAX_TIMESTAMP = datetime(9000, 1, 1, tzinfo=timezone.utc)


class WindowedCounts(ChatJob):
    """Appends a window's counts once the watermark passes its end, then evicts its state.

    ``wait`` is the watermark delay in seconds. Messages that arrive later than that may be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        sink: BatchWriter,
        seconds: int = MINUTE,
        wait: int = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.sink = sink
        self.seconds = seconds
        self.wait = wait
        self._clock = f"{folder}/clock"

    def advance_clock(self, event_time: datetime) -> None:
        """Write a heartbeat at ``event_time`` so the watermark advances even when the input is idle."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            lit(event_time).alias("ts")
        )
        heartbeat_df.write.mode("append").parquet(self._clock)

    def finish(self, stream: DataFrame) -> None:
        """Drain the remaining input over as many batches as needed, then permanently close all windows."""
        with stopping(self.start(stream, interval=0)) as query:
            query.processAllAvailable()
            self.advance_clock(_MAX_TIMESTAMP)
            query.processAllAvailable()

    def prepare(self, stream: DataFrame) -> DataFrame:
        HadoopPath(self.spark, self._clock).create()
        heartbeats_df = self.spark.readStream.schema("ts timestamp").parquet(
            self._clock
        )
        hits_df = super().prepare(stream).withColumn("hits", lit(1))
        # Heartbeats must not make the grouping keys nullable, or the state schema would depend on their presence.
        return (
            hits_df.union(heartbeats_df.selectExpr("ts", "''", "''", "0"))
            .withWatermark("ts", f"{self.wait} seconds")
            .groupBy(window("ts", f"{self.seconds} seconds"), "channel", "emote")
            .agg(F.sum("hits").alias("count"))
            .filter("count > 0")
            .selectExpr("window.start AS window_start", "channel", "emote", "count")
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.sink(df, WINDOWS_TABLE, batch.label)
