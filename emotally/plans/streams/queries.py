"""Queries that run a streaming job over the archive and return its stored output."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from emotally.deployment import Deployment
from emotally.functions.times import HOUR
from emotally.operators.counts import (
    CHANNEL_RECORDS_SCHEMA,
    COUNT_TABLES,
    TOTAL_RECORDS_SCHEMA,
    CountTables,
    emote_totals,
    sum_by_key,
    join_totals,
)
from emotally.operators.messages import filter_chat_lines
from emotally.operators.roster import get_latest_polls, ranked_channels
from emotally.plans.inputs import Inputs
from emotally.settings import DICTIONARIES, Settings
from emotally.sources.archive import replay
from emotally.sources.brokers import CHAT_TOPIC, Broker, FolderBroker, Start
from emotally.storage.scratch import checkpoint, create_scratch_dir
from emotally.storage.sinks import FileSink, Sink
from emotally.streaming.bursts import BurstAlerts
from emotally.streaming.counting import (
    CountingJob,
    CountingJobWithProgress,
    CountingOptions,
)
from emotally.streaming.dedup import DeduplicatedCounts
from emotally.streaming.feeds import FeedMonitor
from emotally.streaming.forwarding import start_forwarding
from emotally.streaming.leaderboard import Leaderboard
from emotally.streaming.refresh import RefreshingCounts
from emotally.streaming.roster import RosterJob
from emotally.streaming.scores import EmoteHeat, RunningTotals
from emotally.streaming.service import Service
from emotally.streaming.sessions import ChatterSessions
from emotally.streaming.windows import WINDOWS_SCHEMA, WINDOWS_TABLE, WindowedCounts


def forward_chat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward chat lines from all readers to the topic and return its contents."""
    lines = Inputs(spark, data_dir).stream("chat_lines")
    scratch_dir = create_scratch_dir(spark, "forward")
    broker = FolderBroker(f"{scratch_dir}/records")
    start_forwarding(lines, broker, CHAT_TOPIC, scratch_dir).awaitTermination()
    return _read_published_lines(spark, broker)


def collect_top_chat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward only chat sent while its channel was tracked and return the topic's contents."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "collect")
    service = Service(spark, scratch_dir, FolderBroker(f"{scratch_dir}/records"))
    service.collect_top_chat(
        inputs.stream("chat_lines"), inputs.read("stream_pages")
    ).awaitTermination()
    return _read_published_lines(spark, service.broker)


def live_roster_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls and chat concurrently and return lines ``forwarded`` or still ``waiting`` for a poll."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "follow")
    # Pages are replayed in time order, so there is no need to wait for lagging collectors.
    service = Service(
        spark, scratch_dir, FolderBroker(f"{scratch_dir}/records"), patience=0
    )
    first, *remaining = inputs.arrivals("stream_pages", "snapshot_ts")
    with service.follow_top_chat(inputs.stream("chat_lines"), first(), refresh=1) as (
        polling,
        forwarding,
    ):
        polling.processAllAvailable()
        for emit_batch in remaining:
            emit_batch()
            polling.processAllAvailable()
        forwarding.processAllAvailable()
    forwarded = _read_published_lines(spark, service.broker).selectExpr(
        "'forwarded' AS state", "ts", "line"
    )
    return forwarded.union(
        service.waiting_lines().selectExpr("'waiting'", "ts", "line")
    )


def count_emotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the chat topic from the earliest offsets and return both count tables, summed over batches."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "count")
    sink = FileSink(f"{scratch_dir}/tables")
    job = CountingJob(spark, scratch_dir, inputs.dictionary, sink)
    job.subscribe(
        FolderBroker(inputs.path("chat_records")), CHAT_TOPIC
    ).awaitTermination()
    return _read_stored_counts(spark, sink)


def count_chosen_emotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes in the chat topic once per ``dictionary``: all emote sets, and the catalogue."""
    scratch_dir = create_scratch_dir(spark, "chosen")
    broker = FolderBroker(Inputs(spark, data_dir).path("chat_records"))
    sink = FileSink(f"{scratch_dir}/tables")

    def count_with_dictionary(name: str) -> DataFrame:
        tables = CountTables(
            f"{name}_{COUNT_TABLES.channel}", f"{name}_{COUNT_TABLES.total}"
        )
        settings = Settings(
            f"{scratch_dir}/{name}",
            broker,
            sink,
            data_dir,
            dictionary=name,
            emote_sets=None,
            tables=tables,
        )
        Deployment(spark, settings, once=True).count_chosen()
        return _read_stored_counts(spark, sink, tables=tables).select(
            lit(name).alias("dictionary"), "*"
        )

    return reduce(DataFrame.union, map(count_with_dictionary, DICTIONARIES))


def tracked_emote_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end and return per-minute counts for the most-watched channels."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "service")
    sink = FileSink(f"{scratch_dir}/tables")
    Service(spark, scratch_dir, FolderBroker(f"{scratch_dir}/records")).count_top_chat(
        inputs.stream("chat_lines"),
        inputs.read("stream_pages"),
        inputs.read("emote_set_responses"),
        sink,
    )
    return _read_stored_counts(spark, sink, "window_start")


def live_broker_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward and count concurrently on a processing-time trigger and return both count tables.

    The broker, sink and interval come from the settings file set in ``spark.emotally.settings``.
    If it is unset, scratch directories are used in place of the broker and the database.
    """
    inputs = Inputs(spark, data_dir)
    settings = Settings.of_session(spark)
    service = Service.of(spark, settings, settings.state)
    lines = inputs.stream("chat_lines")
    responses = inputs.read("emote_set_responses")
    with service.live(
        lines, responses, settings.sink, settings.interval, settings.start
    ) as queries:
        for query in queries:
            query.processAllAvailable()
    return _read_stored_counts(spark, settings.sink, tables=settings.tables)


def refresh_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's final roster, with the time tracking started for each channel."""
    job = RosterJob(spark, create_scratch_dir(spark, "roster"))
    for emit_batch in Inputs(spark, data_dir).arrivals("stream_pages", "snapshot_ts"):
        job.drain(emit_batch())
    return job.roster.read()


def monitor_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked channels whose reader has exited and must be restarted."""
    inputs = Inputs(spark, data_dir)
    tracked_channels = checkpoint(ranked_channels(get_latest_polls(inputs.polls())))
    job = FeedMonitor(
        spark, create_scratch_dir(spark, "monitor"), lambda: tracked_channels
    )
    job.drain(inputs.stream("feed_status"))
    return job.to_revive.read()


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes independently in each micro-batch, with one batch per hour of ingestion time."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "batches")
    sink = FileSink(f"{scratch_dir}/tables")
    job = CountingJob(
        spark, scratch_dir, inputs.dictionary, sink, CountingOptions(HOUR, "landed_at")
    )
    for emit_batch in replay(inputs.read("chat_lines").drop("feed"), "landed_at", HOUR):
        job.drain(filter_chat_lines(emit_batch()))
    return _read_stored_counts(spark, sink, "batch_hour")


def stream_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts, emitting each window once after allowing ten minutes for late data."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "windows")
    sink = FileSink(f"{scratch_dir}/tables")
    job = WindowedCounts(spark, scratch_dir, inputs.dictionary, sink)
    *earlier, last = inputs.arrivals("chat_lines", "landed_at")
    for emit_batch in earlier:
        job.drain(emit_batch())
    job.finish(last())
    return sink.read(spark, WINDOWS_TABLE, WINDOWS_SCHEMA)


def stream_from_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes in the last two hours of the chat topic and return each partition's progress."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "offsets")
    broker = FolderBroker(inputs.path("chat_records"))
    start = _get_time_before_end(broker.read(spark, CHAT_TOPIC), timedelta(hours=2))
    job = CountingJobWithProgress(
        spark, scratch_dir, inputs.dictionary, FileSink(f"{scratch_dir}/tables")
    )
    job.subscribe(broker, CHAT_TOPIC, start).awaitTermination()
    return job.progress.read()


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes after deduplicating log lines that were delivered more than once."""
    inputs = Inputs(spark, data_dir)
    job = DeduplicatedCounts(
        spark, create_scratch_dir(spark, "dedup"), inputs.dictionary
    )
    for emit_batch in inputs.arrivals("chat_lines", "landed_at"):
        job.drain(emit_batch())
    return job.counts()


def stream_dictionary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts using the global emote set as of the time each line was read."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "refresh")
    job = RefreshingCounts(
        spark, scratch_dir, lambda: inputs.read("emote_set_responses")
    )
    job.drain(inputs.stream("chat_lines"))
    return job.counts.read()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per channel and emote, with first-seen and last-seen times."""
    inputs = Inputs(spark, data_dir)
    job = RunningTotals(spark, create_scratch_dir(spark, "totals"), inputs.dictionary)
    job.drain(inputs.stream("chat_lines"))
    return job.totals.read()


def stream_emote_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially decayed usage score per channel and emote, with a ten-minute half-life."""
    inputs = Inputs(spark, data_dir)
    job = EmoteHeat(spark, create_scratch_dir(spark, "heat"), inputs.dictionary)
    job.drain(inputs.stream("chat_lines"))
    return job.scores()


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emotes per ten-minute window, sliding every two minutes."""
    inputs = Inputs(spark, data_dir)
    job = Leaderboard(
        spark, create_scratch_dir(spark, "leaderboard"), inputs.dictionary
    )
    job.drain(inputs.stream("chat_lines"))
    return job.board.read()


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a channel has at least 20 emote hits and five times its recent mean."""
    inputs = Inputs(spark, data_dir)
    job = BurstAlerts(spark, create_scratch_dir(spark, "bursts"), inputs.dictionary)
    job.drain(inputs.stream("chat_lines"))
    return job.alerts.read()


def stream_chatter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages per sender and channel with a five-minute inactivity gap."""
    inputs = Inputs(spark, data_dir)
    job = ChatterSessions(
        spark, create_scratch_dir(spark, "sessions"), inputs.dictionary
    )
    job.drain(inputs.stream("chat_lines"))
    return job.sessions.read()


def _read_published_lines(spark: SparkSession, broker: Broker) -> DataFrame:
    return broker.read(spark, CHAT_TOPIC).selectExpr(
        "topic", "ts", "string(record_value) AS line"
    )


def _read_stored_counts(
    spark: SparkSession,
    sink: Sink,
    time_alias: str | None = None,
    tables: CountTables = COUNT_TABLES,
) -> DataFrame:
    """Join channel counts to totals, summed over batches and, unless ``time_alias`` is set, over time."""
    time_keys = ["timestamp"] if time_alias else []
    channels = sink.read(spark, tables.channel, CHANNEL_RECORDS_SCHEMA)
    totals = emote_totals(
        sink.read(spark, tables.total, TOTAL_RECORDS_SCHEMA), time_keys
    )
    joined = join_totals(
        sum_by_key([*time_keys, "channel", "emote"], "count")(channels),
        totals,
        costly=True,
    )
    return joined.withColumnRenamed("timestamp", time_alias) if time_alias else joined


def _get_time_before_end(records: DataFrame, duration: timedelta) -> Start:
    (end_micros,) = records.agg(F.max(unix_micros("ts"))).first()
    if end_micros is None:
        return "latest"
    return (
        datetime.fromtimestamp(0, timezone.utc)
        + timedelta(microseconds=end_micros)
        - duration
    )
