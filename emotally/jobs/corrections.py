"""Correct count tables with late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emotally.functions.times import MINUTE, add_seconds
from emotally.operators.counts import COUNT_TABLES, sum_by_key, windowed_counts
from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import parse_messages
from emotally.storage.scratch import checkpoint
from emotally.storage.versioned import VersionedTable

TOTALS_SCHEMA = "window_start timestamp, emote string, count bigint, late_count bigint"
CHANNELS_SCHEMA = "window_start timestamp, channel string, emote string, count bigint, late_count bigint"


def is_late(grace_seconds: int = MINUTE) -> Column:
    """Check whether a line landed in storage more than ``grace_seconds`` after it was read."""
    return col("landed_at") > add_seconds("ts", grace_seconds)


class CorrectedCounts:
    """Maintains windowed counts in ``channels`` and ``totals``, tracking how much of each arrived late.

    Lines are added in batches identified by ``delivery_id``. Batches that were already applied are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        seconds: int = 10 * MINUTE,
    ) -> None:
        self.spark = spark
        self.dictionary = dictionary
        self.seconds = seconds
        time_column = "window_start"
        self.channels = VersionedTable(
            spark,
            f"{folder}/{COUNT_TABLES.channel}",
            CHANNELS_SCHEMA,
            [time_column, "channel", "emote"],
            time_column,
        )
        self.totals = VersionedTable(
            spark,
            f"{folder}/{COUNT_TABLES.total}",
            TOTALS_SCHEMA,
            [time_column, "emote"],
            time_column,
        )
        self.applied = VersionedTable(
            spark, f"{folder}/applied", "delivery string", ["delivery"]
        )

    def add_on_time(self, lines: DataFrame, delivery_id: str) -> None:
        """Add counts for lines that arrived in time for the streaming job."""
        self._apply(lines, f"on-time {delivery_id}", late_count=lit(0).cast("long"))

    def add_late(self, lines: DataFrame, delivery_id: str) -> None:
        """Upsert counts for late lines, incrementing existing rows and inserting missing keys."""
        self._apply(lines, f"late {delivery_id}", late_count=col("count"))

    def _apply(self, lines: DataFrame, delivery_id: str, late_count: Column) -> None:
        version = self.applied.next_version()
        if (
            version
            and not self.applied.read(where=col("delivery") == delivery_id).isEmpty()
        ):
            return
        counts = windowed_counts(
            self.dictionary.hits(parse_messages(lines)), self.seconds
        )
        sum_by_channel = sum_by_key(self.channels.keys, "count", "late_count")
        sum_by_emote = sum_by_key(self.totals.keys, "count", "late_count")
        increments = checkpoint(counts.withColumn("late_count", late_count))
        self.channels.merge(increments, version, sum_by_channel)
        self.totals.merge(sum_by_emote(increments), version, sum_by_emote)
        self.applied.upsert(
            self.spark.sql("SELECT ? AS delivery", [delivery_id]), version
        )
