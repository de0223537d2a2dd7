"""Job entry points, configured with the sources and sinks from a settings file."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emotally.errors import SettingsError
from emotally.functions.times import MINUTE, list_days, list_hour_starts
from emotally.jobs.backfill import backfill_counts
from emotally.jobs.catalog import CatalogStore
from emotally.jobs.dictionary import DictionaryStore
from emotally.jobs.rollups import roll_up
from emotally.jobs.set_history import SetHistory
from emotally.operators.counts import CHANNEL_RECORDS_SCHEMA
from emotally.operators.dictionary import Dictionary
from emotally.settings import Settings
from emotally.sources.archive import Archive
from emotally.sources.logs import read_chat_logs
from emotally.storage.sinks import FileSink
from emotally.streaming.bursts import BurstAlerts
from emotally.streaming.counting import CountingJobWithProgress, CountingOptions
from emotally.streaming.dedup import DeduplicatedCounts
from emotally.streaming.feeds import FeedMonitor
from emotally.streaming.gate import LiveRosterFilter
from emotally.streaming.job import StreamJob, run_chained_queries
from emotally.streaming.leaderboard import Leaderboard
from emotally.streaming.refresh import RefreshingCounts
from emotally.streaming.roster import RosterJob
from emotally.streaming.scores import EmoteHeat, RunningTotals
from emotally.streaming.service import Service
from emotally.streaming.sessions import ChatterSessions
from emotally.streaming.windows import WindowedCounts


@dataclass(frozen=True)
class Deployment:
    """Exposes one public method per job. Each job stores its state in its own folder under ``state``.

    Streaming jobs run until stopped or, if ``once`` is set, until all available input is processed.
    """

    spark: SparkSession
    settings: Settings
    once: bool = False

    def load_dictionary(self) -> None:
        """Store the codes of the configured emote sets, which the counting jobs read at startup."""
        self._dictionary_store.load(self._archive.read("emote_set_responses"))

    def load_catalog(self) -> None:
        """Merge new slices into the full emote catalog, an alternative source for the dictionary."""
        self._catalog_store.load(self._archive.read("catalog_responses"))

    def load_set_history(self) -> None:
        """Merge new responses into the emote set history."""
        history = SetHistory(self.spark, self._folder("set_history"))
        history.load(self._archive.read("emote_set_responses"))

    def forward(self) -> None:
        """Filter raw lines to chat messages and publish them to the topic."""
        self._service().forward(self._lines(), self._interval).awaitTermination()

    def count(self) -> None:
        """Count emotes from the topic per micro-batch and write both count tables."""
        self._start_counting(
            self.settings.window, self.settings.tracked_only
        ).awaitTermination()

    def count_chosen(self) -> None:
        """Load the configured dictionary, then run ``count`` with it."""
        self._load_chosen()
        self.count()

    def roster(self) -> None:
        """Maintain the table of channels tracked by each collector."""
        self._start_roster().awaitTermination()

    def monitor(self) -> None:
        """List the readers that need restarting for channels in the stored roster."""
        job = FeedMonitor(
            self.spark, self._folder("monitor"), self._roster_job.roster.read
        )
        self._follow(job, self._archive.stream("feed_status"))

    def forward_tracked(self) -> None:
        """Maintain the roster and publish chat from tracked feeds only.

        Use it instead of both ``roster`` and ``forward``.
        """
        lines = self._archive.stream("chat_lines")
        start_forwarding = partial(
            self._service().forward, lines, self._interval, self._roster_job
        )
        run_chained_queries([self._start_roster, start_forwarding], self.once)

    def count_tracked(self) -> None:
        """Run the full pipeline: load the dictionary, update the roster, forward, count tracked channels.

        Use it instead of ``roster``, ``forward`` and ``count``. The window defaults to one minute.
        """
        self._load_chosen()
        start_forwarding = partial(
            self._service().forward, self._lines(), self._interval
        )
        start_counting = partial(
            self._start_counting, self.settings.window or MINUTE, tracked_only=True
        )
        run_chained_queries(
            [self._start_roster, start_forwarding, start_counting], self.once
        )

    def backfill(self, first_day: date, last_day: date) -> None:
        """Backfill both count tables with per-minute counts for a range of UTC days."""
        lines = self._archive.read("chat_lines")
        quarantine = FileSink(self._folder("backfill"))
        sink = self.settings.sink
        tables = self.settings.tables
        backfill_counts(
            lines,
            self._dictionary(),
            sink,
            first_day,
            last_day,
            MINUTE,
            tables,
            quarantine,
        )

    def rollup(self, first_day: date, last_day: date) -> None:
        """Rebuild the hourly and daily rollups from the channel table for a range of UTC days."""
        days = list_days(first_day, last_day)
        table = self.settings.tables.channel
        counts = self.settings.sink.read_days(
            self.spark, table, CHANNEL_RECORDS_SCHEMA, "timestamp", days
        )
        roll_up(counts, FileSink(self._folder("rollups")), list_hour_starts(days))

    def windows(self) -> None:
        """Publish each minute's counts once, after waiting for late data."""
        folder = self._folder("windows")
        self._follow(
            WindowedCounts(self.spark, folder, self._dictionary(), FileSink(folder)),
            self._lines(),
        )

    def totals(self) -> None:
        """Maintain all-time counts per channel and emote."""
        self._follow(
            RunningTotals(self.spark, self._folder("totals"), self._dictionary()),
            self._lines(),
        )

    def heat(self) -> None:
        """Maintain time-decayed scores per channel and emote."""
        self._follow(
            EmoteHeat(self.spark, self._folder("heat"), self._dictionary()),
            self._lines(),
        )

    def leaderboard(self) -> None:
        """Track the top emotes over a sliding window."""
        self._follow(
            Leaderboard(self.spark, self._folder("leaderboard"), self._dictionary()),
            self._lines(),
        )

    def bursts(self) -> None:
        """Record alerts for minutes in which a channel's emote usage spikes."""
        self._follow(
            BurstAlerts(self.spark, self._folder("bursts"), self._dictionary()),
            self._lines(),
        )

    def sessions(self) -> None:
        """Sessionize chat activity per sender and channel."""
        self._follow(
            ChatterSessions(self.spark, self._folder("sessions"), self._dictionary()),
            self._lines(),
        )

    def dedup(self) -> None:
        """Maintain counts over deduplicated log lines."""
        job = DeduplicatedCounts(self.spark, self._folder("dedup"), self._dictionary())
        self._follow(job, self._archive.stream("chat_lines"))

    def refresh(self) -> None:
        """Maintain hourly counts using the dictionary as of each line's event time."""
        job = RefreshingCounts(
            self.spark,
            self._folder("refresh"),
            lambda: self._archive.read("emote_set_responses"),
        )
        self._follow(job, self._lines())

    @property
    def _interval(self) -> int | None:
        return None if self.once else self.settings.interval

    @cached_property
    def _archive(self) -> Archive:
        if self.settings.archive is None:
            raise SettingsError(
                "This job reads the raw tables, so the settings must name an 'archive'."
            )
        return Archive(self.spark, self.settings.archive)

    @cached_property
    def _dictionary_store(self) -> DictionaryStore:
        return DictionaryStore(
            self.spark, self._folder("dictionary"), self.settings.emote_sets
        )

    @cached_property
    def _catalog_store(self) -> CatalogStore:
        return CatalogStore(self.spark, self._folder("catalog"))

    @cached_property
    def _roster_job(self) -> RosterJob:
        return RosterJob(self.spark, self._folder("roster"), self.settings.roster_size)

    def _load_chosen(self) -> None:
        (
            self.load_catalog
            if self.settings.dictionary == "catalog"
            else self.load_dictionary
        )()

    def _dictionary(self) -> Dictionary:
        store = (
            self._catalog_store
            if self.settings.dictionary == "catalog"
            else self._dictionary_store
        )
        return store.dictionary()

    def _start_roster(self) -> StreamingQuery:
        refresh_interval = None if self.once else self.settings.refresh
        return self._roster_job.start(
            self._archive.stream("stream_pages"), refresh_interval
        )

    def _start_counting(
        self, window_seconds: int | None, tracked_only: bool
    ) -> StreamingQuery:
        settings = self.settings
        folder = self._folder("count")
        roster_filter = None
        if tracked_only:
            roster_filter = LiveRosterFilter(
                self._roster_job, f"{folder}/gate", patience=settings.patience
            )
        options = CountingOptions(
            window_seconds, gate=roster_filter, tables=settings.tables
        )
        job = CountingJobWithProgress(
            self.spark, folder, self._dictionary(), settings.sink, options
        )
        return job.subscribe(
            settings.broker, settings.topic, settings.start, self._interval
        )

    def _folder(self, job_name: str) -> str:
        return f"{self.settings.state}/{job_name}"

    def _service(self) -> Service:
        return Service.of(self.spark, self.settings, self._folder("service"))

    def _lines(self) -> DataFrame:
        if self.settings.logs is None:
            return self._archive.stream("chat_lines")
        return read_chat_logs(
            self.spark, self.settings.logs, self.settings.log_format, streaming=True
        )

    def _follow(self, job: StreamJob, stream: DataFrame) -> None:
        job.start(stream, self._interval).awaitTermination()
