"""End-to-end pipeline that turns channel lists, raw lines and emote-set responses into stored counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emotally.functions.times import MINUTE
from emotally.operators.counts import COUNT_TABLES, CountTables
from emotally.operators.dictionary import Dictionary
from emotally.operators.emote_sets import load_dictionary
from emotally.operators.roster import (
    INTERVALS_SCHEMA,
    ROSTER_SIZE,
    RosterFilter,
    polls_by_position,
    roster_intervals,
)
from emotally.settings import Settings
from emotally.sources.brokers import CHAT_TOPIC, Broker, Start
from emotally.storage.sinks import BatchWriter
from emotally.storage.versioned import VersionedTable
from emotally.streaming.counting import CountingJob, CountingOptions
from emotally.streaming.forwarding import start_forwarding
from emotally.streaming.gate import MAX_WAIT_SECONDS, LiveRosterFilter
from emotally.streaming.job import stopping
from emotally.streaming.roster import REFRESH_INTERVAL, RosterJob


@dataclass(frozen=True)
class Service:
    """Connects the forwarding and counting jobs through one topic. Each has its own checkpoint in ``folder``."""

    spark: SparkSession
    folder: str
    broker: Broker
    topic: str = CHAT_TOPIC
    daemon: str | None = None
    tables: CountTables = COUNT_TABLES
    patience: int = MAX_WAIT_SECONDS

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings, folder: str) -> Service:
        """Create a service using the broker, topic, daemon, table names and maximum wait from ``settings``."""
        broker, topic = settings.broker, settings.topic
        return cls(
            spark,
            folder,
            broker,
            topic,
            settings.daemon,
            settings.tables,
            settings.patience,
        )

    def roster_job(self, roster_size: int = ROSTER_SIZE) -> RosterJob:
        """Create the job that ``follow_top_chat`` runs, which exposes the roster and skipped-snapshot log."""
        return RosterJob(self.spark, f"{self.folder}/roster", roster_size)

    def store_rosters(
        self, pages_df: DataFrame, roster_size: int = ROSTER_SIZE
    ) -> RosterFilter:
        """Write each channel's tracking intervals from the usable snapshots and return a filter based on them."""
        keys = ["collector_id", "channel", "valid_from"]
        table = VersionedTable(
            self.spark, f"{self.folder}/roster_intervals", INTERVALS_SCHEMA, keys
        )
        intervals_df = roster_intervals(polls_by_position(pages_df, roster_size))
        return RosterFilter(table.replace(intervals_df, table.next_version()))

    def forward(
        self,
        lines_df: DataFrame,
        interval: int | None = None,
        following: RosterJob | None = None,
    ) -> StreamingQuery:
        """Publish chat from raw lines. If ``following`` is given, include only the feeds that job tracks."""
        folder = f"{self.folder}/forwarding"
        feed_filter = None
        if following:
            lines_df = lines_df.select("feed", "ts", "line")
            feed_filter = self._feed_gate(following)
        return start_forwarding(
            lines_df,
            self.broker,
            self.topic,
            folder,
            interval,
            self.daemon,
            feed_filter,
        )

    @contextmanager
    def follow_top_chat(
        self,
        lines_df: DataFrame,
        pages_df: DataFrame,
        roster_size: int = ROSTER_SIZE,
        refresh: int = REFRESH_INTERVAL,
        interval: int = 1,
    ) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
        """Consume both streams concurrently until the context exits, publishing chat from tracked feeds.

        New polls are processed every ``refresh`` seconds and release the buffered lines that precede them.
        """
        roster_job = self.roster_job(roster_size)
        with (
            stopping(roster_job.start(pages_df, refresh)) as roster_query,
            stopping(self.forward(lines_df, interval, roster_job)) as forwarding_query,
        ):
            yield roster_query, forwarding_query

    def waiting_lines(self) -> DataFrame:
        """Return the chat lines that the forwarding job is buffering until the roster watermark passes them."""
        return self._feed_gate(self.roster_job()).held.waiting(
            "feed string, ts timestamp, line string"
        )

    def counter(
        self,
        dictionary: Dictionary,
        sink: BatchWriter,
        options: CountingOptions | None = None,
    ) -> CountingJob:
        """Create the counting job without starting it."""
        options = replace(options or CountingOptions(), tables=self.tables)
        return CountingJob(
            self.spark, f"{self.folder}/counting", dictionary, sink, options
        )

    def collect_top_chat(
        self, lines_df: DataFrame, pages_df: DataFrame, roster_size: int = ROSTER_SIZE
    ) -> StreamingQuery:
        """Publish available chat from readers whose channel was tracked at event time, based on ``pages_df``."""
        return self.forward(self.store_rosters(pages_df, roster_size).by_feed(lines_df))

    def count_top_chat(
        self,
        lines_df: DataFrame,
        pages_df: DataFrame,
        responses_df: DataFrame,
        sink: BatchWriter,
        roster_size: int = ROSTER_SIZE,
        window: int = MINUTE,
    ) -> None:
        """Forward all available lines, then count the tracked channels' emotes per window."""
        dictionary = load_dictionary(responses_df)
        with stopping(self.forward(lines_df)) as forwarding_query:
            roster_filter = self.store_rosters(pages_df, roster_size)
            forwarding_query.awaitTermination()
        options = CountingOptions(
            window, gate=lambda messages_df, _: roster_filter.by_channel(messages_df)
        )
        self.counter(dictionary, sink, options).subscribe(
            self.broker, self.topic
        ).awaitTermination()

    @contextmanager
    def live(
        self,
        lines_df: DataFrame,
        responses_df: DataFrame,
        sink: BatchWriter,
        interval: int,
        start: Start = "earliest",
        options: CountingOptions | None = None,
    ) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
        """Run forwarding and counting concurrently on processing-time triggers until the context exits."""
        counting_job = self.counter(load_dictionary(responses_df), sink, options)
        with (
            stopping(self.forward(lines_df, interval)) as forwarding_query,
            stopping(
                counting_job.subscribe(self.broker, self.topic, start, interval)
            ) as counting_query,
        ):
            yield forwarding_query, counting_query

    def _feed_gate(self, roster_job: RosterJob) -> LiveRosterFilter:
        return LiveRosterFilter(
            roster_job,
            f"{self.folder}/forwarding/gate",
            RosterFilter.by_feed,
            self.patience,
        )
