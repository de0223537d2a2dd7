"""Sessionization of chat messages by sender and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from emotally.functions.times import MINUTE, period_start, add_seconds
from emotally.operators.dictionary import Dictionary
from emotally.operators.messages import parse_messages, filter_known_senders
from emotally.sources.batches import Batch
from emotally.storage.scratch import cached
from emotally.storage.spans import TimeSpans
from emotally.streaming.chat_job import ChatJob

SESSIONS_SCHEMA = (
    "channel string, sender string, first_ts timestamp, last_ts timestamp, "
    "messages bigint, hits bigint"
)

_SESSION_KEYS = ["sender", "channel"]


class ChatterSessions(ChatJob):
    """Maintains ``sessions``: a sender's consecutive messages in a channel, at most ``gap`` seconds apart.

    Arbitrarily late data can extend or merge sessions. Spark's session windows are finalized once the
    watermark passes, so the stored table is used as the state instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        gap: int = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, dictionary)
        self.gap = gap
        self.sessions = self._table(
            "sessions", SESSIONS_SCHEMA, [*_SESSION_KEYS, "first_ts"], "last_ts"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_known_senders(parse_messages(stream)).select(
            *_SESSION_KEYS, "ts", "message"
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        if not self.sessions.exists(before=batch.number):
            self.sessions.upsert(self._join_up(self._fragments(rows)), batch.number)
            return
        with cached(self._fragments(rows)) as partial_sessions_df:
            existing_df = self.sessions.read(
                before=batch.number,
                during=TimeSpans.of(partial_sessions_df, "first_ts")
                .widened(self.gap, 0)
                .onwards(),
                matching=partial_sessions_df.select(*_SESSION_KEYS),
            )
            merged_df = self._join_up(partial_sessions_df.unionByName(existing_df))
            self.sessions.upsert(merged_df, batch.number, instead_of=existing_df)

    def _fragments(self, messages_df: DataFrame) -> DataFrame:
        """Pre-aggregate messages into partial sessions using tumbling windows of ``gap`` seconds.

        All messages with the same sender, channel and window necessarily belong to the same session.
        """
        return (
            self.dictionary.with_hit_count(messages_df)
            .groupBy(*_SESSION_KEYS, period_start("ts", self.gap).alias("window_start"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("messages"),
                F.sum("hits").alias("hits"),
            )
            .drop("window_start")
        )

    def _join_up(self, partial_sessions_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*_SESSION_KEYS).orderBy("first_ts", "last_ts")
        max_previous_ts = F.max("last_ts").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_ts") > add_seconds("reached", self.gap)
        return (
            partial_sessions_df.withColumn("reached", max_previous_ts)
            .withColumn("visit", count_if(is_new_session).over(window_spec))
            .groupBy(*_SESSION_KEYS, "visit")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("messages").alias("messages"),
                F.sum("hits").alias("hits"),
            )
        )
