"""Tests for forwarding chat lines to a topic and counting emotes from it. All chat data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from emotally.errors import MissingDictionaryError
from emotally.functions.times import HOUR
from emotally.operators.counts import (
    CHANNEL_RECORDS_SCHEMA,
    COUNT_TABLES,
    TOTAL_RECORDS_SCHEMA,
    sum_by_key,
    join_totals,
)
from emotally.operators.dictionary import TableDictionary
from emotally.plans.inputs import Inputs
from emotally.plans.streams import queries
from emotally.sources.archive import Archive, replay
from emotally.sources.brokers import FolderBroker
from emotally.sources.schemas import (
    CHAT_LINES_SCHEMA,
    CHAT_RECORDS_SCHEMA,
    STREAM_PAGES_SCHEMA,
)
from emotally.storage.sinks import FileSink
from emotally.streaming.counting import (
    CountingJob,
    CountingJobWithProgress,
    CountingOptions,
)
from emotally.streaming.forwarding import start_forwarding
from emotally.streaming.gate import LiveRosterFilter
from emotally.streaming.job import run_chained_queries, stopping
from emotally.streaming.roster import RosterJob
from emotally.streaming.service import Service
from emotally.streaming.windows import WINDOWS_SCHEMA, WINDOWS_TABLE, WindowedCounts
from tests.compare import assert_same, run_expected_sql, rows
from tests.metrics import measured
from tests.samples import Inbox, at, chat, make_df, page_payload, chat_line


@pytest.fixture
def sink(tmp_path):
    return FileSink(str(tmp_path / "tables"))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "records", CHAT_RECORDS_SCHEMA)


@pytest.fixture
def broker(inbox):
    return FolderBroker(inbox.path)


@pytest.fixture
def publish(spark, inbox):
    def publish_records(*records, topic="chat"):
        values = [
            (offset, topic, p, at(t), None, line and line.encode())
            for p, offset, t, line in records
        ]
        inbox.deliver(make_df(spark, CHAT_RECORDS_SCHEMA, values))

    return publish_records


def test_counts_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, dictionary, sink, broker, publish
):
    def fail_on_totals_write(df, table, batch):
        if table == COUNT_TABLES.total:
            raise OSError("storage went away")
        sink(df, table, batch)

    def run_job(writer):
        job = CountingJob(spark, str(tmp_path / "job"), dictionary, writer)
        job.subscribe(broker, "chat").awaitTermination()
        return job

    publish(
        (0, 1, 0, chat_line("a", "Grin Grin")),
        (1, 1, 0, "#b Grin"),
        (0, 2, 0, "PRIVMSG"),
        (0, 3, 0, None),
    )
    publish((0, 1, 0, chat_line("a", "LOLz")), topic="chat_staging")
    with pytest.raises(StreamingQueryException, match="went away"):
        run_job(fail_on_totals_write)
    first_attempt = rows(sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA))

    publish((0, 9, 0, chat_line("a", "Grin")))
    job = run_job(sink)
    channels = rows(sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA))
    totals = rows(sink.read(spark, COUNT_TABLES.total, TOTAL_RECORDS_SCHEMA))
    assert set(first_attempt) < set(channels)
    assert sorted(row[1:4] for row in channels) == [
        ("Grin", "a", 1),
        ("Grin", "a", 2),
        ("Grin", "b", 1),
    ]
    assert sorted(row[1:3] for row in totals) == [("Grin", 1), ("Grin", 3)]
    assert len({row[0] for row in channels + totals}) == 5
    assert len({row[-1] for row in channels + totals}) == 2
    assert rows(job.rejected().drop("ts")) == [
        (None, "no_value"),
        ("PRIVMSG", "no_channel"),
    ]


def test_new_checkpoint_preserves_existing_batches(
    spark, tmp_path, dictionary, sink, broker, publish
):
    publish((0, 1, 0, chat_line("a", "Grin")))
    for name in ("first", "second"):
        job = CountingJob(spark, str(tmp_path / name), dictionary, sink)
        job.subscribe(broker, "chat").awaitTermination()
    assert (
        sink.read(spark, COUNT_TABLES.total, TOTAL_RECORDS_SCHEMA)
        .select("id")
        .distinct()
        .count()
        == 2
    )


def test_strict_mode_fails_on_malformed_record(
    spark, tmp_path, dictionary, sink, broker, publish
):
    publish((0, 1, 0, "#cut"))
    job = CountingJob(
        spark, str(tmp_path / "job"), dictionary, sink, CountingOptions(strict=True)
    )
    with pytest.raises(StreamingQueryException, match="no_message"):
        job.subscribe(broker, "chat").awaitTermination()


@pytest.mark.parametrize(
    ("first_start", "second_start", "progress"),
    [
        ("earliest", "latest", [(0, 10, 21, 4, 3), (1, 5, 7, 2, 2), (2, 0, 1, 1, 1)]),
        ("latest", "earliest", [(0, 20, 21, 1, 1), (1, 6, 7, 1, 1), (2, 0, 1, 1, 1)]),
        (
            "2025-03-15T00:01:00",
            "latest",
            [(0, 12, 21, 3, 2), (1, 6, 7, 1, 1), (2, 0, 1, 1, 1)],
        ),
    ],
)
def test_starting_offsets_apply_only_to_first_run(
    spark,
    tmp_path,
    dictionary,
    sink,
    broker,
    publish,
    first_start,
    second_start,
    progress,
):
    line = chat_line("a", "Grin")
    job = CountingJobWithProgress(spark, str(tmp_path / "job"), dictionary, sink)
    publish((0, 10, 0, line), (0, 12, 60, None), (0, 15, 30, line), (1, 5, 0, line))
    job.subscribe(broker, "chat", first_start).awaitTermination()
    publish((0, 20, 0, line), (1, 6, 0, line), (2, 0, 0, line))
    job.subscribe(broker, "chat", second_start).awaitTermination()
    assert rows(job.progress.read()) == progress


@pytest.mark.parametrize("kind", [CountingJob, CountingJobWithProgress])
def test_each_record_is_fetched_once(
    spark, tmp_path, dictionary, sink, broker, publish, kind
):
    publish(
        *((0, offset, 0, chat_line("a", "Grin")) for offset in range(9)),
        (1, 0, 0, "#cut"),
    )
    query = kind(spark, str(tmp_path / "job"), dictionary, sink).subscribe(
        broker, "chat"
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10


def test_tokens_are_aggregated_before_shuffle(
    spark, tmp_path, sink, broker, publish, each_join_strategy
):
    dictionary = TableDictionary(
        spark.range(500).selectExpr("concat('Code', id) AS code")
    )
    # Use enough non-emote tokens to cause Bloom filter false positives.
    noise = " ".join(f"word{i}" for i in range(20_000))
    lines = [chat_line("a", "Code1 " * 10_000)] * 2 + [
        chat_line("a", noise),
        chat_line("", " Code2  code1"),
        chat_line("a", ""),
    ]
    publish(
        *(
            (offset % 2, offset, 0, line)
            for offset, line in enumerate([*lines, "", None])
        )
    )
    job = CountingJobWithProgress(spark, str(tmp_path / "job"), dictionary, sink)
    with measured(spark) as metrics:
        job.subscribe(broker, "chat").awaitTermination()
    counts = sink.read(
        spark, COUNT_TABLES.channel, "channel string, emote string, count bigint"
    )
    assert rows(counts) == [("", "Code2", 1), ("a", "Code1", 20_000)]
    assert rows(job.progress.read()) == [(0, 0, 7, 4, 10_000), (1, 1, 6, 3, 10_001)]
    assert metrics.rows_shuffled < 2_000


def test_join_totals_computes_expensive_counts_once(spark, each_join_strategy):
    counts = (
        spark.range(1000)
        .selectExpr("nullif(string(id % 2), '1') AS emote")
        .groupBy("emote")
        .count()
    )
    totals = make_df(spark, "emote string, count bigint", [("0", 7), (None, 8)])
    with measured(spark) as metrics:
        assert rows(join_totals(counts, totals, costly=True)) == [
            (None, 500, None),
            ("0", 500, 7),
        ]
    assert metrics.rows_read == 1000


@pytest.fixture
def roster(spark, tmp_path):
    return RosterJob(spark, str(tmp_path / "roster"))


@pytest.fixture
def poll(spark, tmp_path, roster):
    inbox = Inbox(spark, tmp_path / "pages", STREAM_PAGES_SCHEMA)

    def ingest_polls(*polls):
        pages = [
            (0, collector, at(seconds), 0, 200, page_payload(name))
            for collector, seconds, name in polls
        ]
        roster.drain(inbox.deliver(make_df(spark, STREAM_PAGES_SCHEMA, pages)))

    return ingest_polls


def test_messages_are_buffered_for_lagging_roster_but_not_for_idle_collector(
    spark, tmp_path, dictionary, sink, broker, publish, roster, poll
):
    def publish_and_count(*event_times):
        publish(
            *(
                (0, t, t, chat_line(channel, "Grin"))
                for t in event_times
                for channel in "abc"
            )
        )
        options = CountingOptions(
            window=10, gate=LiveRosterFilter(roster, str(tmp_path / "gate"))
        )
        job = CountingJob(spark, str(tmp_path / "job"), dictionary, sink, options)
        job.subscribe(broker, "chat").awaitTermination()
        return rows(
            sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA).select(
                "timestamp", "channel"
            )
        )

    assert publish_and_count(10, 70) == []
    poll((1, 0, "A"), (1, 60, "B"), (1, 120, "B"), (2, 30, "C"))
    assert publish_and_count(-10) == [(at(10), "a")]
    poll((1, 900, "B"))
    assert publish_and_count(950) == [(at(10), "a"), (at(70), "b"), (at(70), "c")]


def test_buffered_messages_are_counted_after_poll_without_new_records(
    spark, tmp_path, dictionary, sink, broker, publish, roster, poll
):
    options = CountingOptions(gate=LiveRosterFilter(roster, str(tmp_path / "gate")))
    job = CountingJobWithProgress(
        spark, str(tmp_path / "job"), dictionary, sink, options
    )
    publish((0, 7, 10, chat_line("a", "Grin")))
    job.subscribe(broker, "chat").awaitTermination()
    poll((1, 0, "A"), (1, 60, "B"))
    job.subscribe(broker, "chat").awaitTermination()
    assert rows(
        sink.read(spark, COUNT_TABLES.channel, "channel string, count bigint")
    ) == [("a", 1)]
    assert rows(job.progress.read()) == [(0, 7, 8, 1, 1)]


def test_running_forwarder_applies_roster_updates(spark, tmp_path, roster, poll):
    lines = Inbox(spark, tmp_path / "lines")
    service = Service(spark, str(tmp_path), FolderBroker(str(tmp_path / "topic")))
    with stopping(service.forward(lines.stream, interval=1, following=roster)) as query:
        for seconds, channel in ((0, "A"), (120, "B")):
            poll((1, seconds, channel), (1, seconds + 60, channel))
            input_rows = [
                (0, feed, at(seconds + 1), at(seconds + 1), f"PRIVMSG {feed}")
                for feed in "AB"
            ]
            lines.deliver(make_df(spark, CHAT_LINES_SCHEMA, input_rows))
            query.processAllAvailable()
    records = service.broker.read(spark, "chat").select("ts", "record_value")
    assert rows(records) == [(at(1), b"PRIVMSG A"), (at(121), b"PRIVMSG B")]


def test_chained_queries_all_stop_when_one_fails(spark, tmp_path, dictionary, sink):
    lines = Inbox(spark, tmp_path / "lines").deliver(chat(spark, (0, "PRIVMSG #cut")))
    service = Service(spark, str(tmp_path), FolderBroker(str(tmp_path / "topic")))
    forwarding_query = service.forward(lines, interval=1)
    counter = service.counter(dictionary, sink, CountingOptions(strict=True))
    start_fns = [
        lambda: forwarding_query,
        lambda: counter.subscribe(service.broker, "chat", interval=1),
    ]
    with pytest.raises(StreamingQueryException, match="no_message"):
        run_chained_queries(start_fns, once=False)
    assert not forwarding_query.isActive


def test_replayed_batch_is_not_forwarded_twice(spark, tmp_path):
    lines = Inbox(spark, tmp_path / "lines")
    broker = FolderBroker(str(tmp_path / "topic"))

    def forward(*timed_lines):
        stream = lines.deliver(chat(spark, *timed_lines))
        start_forwarding(stream, broker, "chat", str(tmp_path)).awaitTermination()

    forward(
        (0, " PRIVMSG ж "), (0, " PRIVMSG ж "), (1, "PING :chat.example"), (2, None)
    )
    # Simulate a crash after publishing the batch but before committing it to the checkpoint.
    for name in ("0", ".0.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    forward((3, "PRIVMSG"))
    records = broker.read(spark, "chat").select("ts", "record_key", "record_value")
    assert rows(records) == [(at(0), None, " PRIVMSG ж ".encode())] * 2 + [
        (at(3), None, b"PRIVMSG")
    ]
    offsets = broker.read(spark, "chat").select("partition_no", "record_offset")
    assert rows(offsets) == [(0, 0), (0, 1), (0, 2)]


def test_incremental_service_counts_match_single_run(spark, tmp_path, odd_dir, sink):
    inputs = Inputs(spark, odd_dir)
    service = Service(spark, str(tmp_path), FolderBroker(str(tmp_path / "topic")))
    for deliver in replay(inputs.read("chat_lines"), "landed_at", 24 * HOUR):
        service.count_top_chat(
            deliver(),
            inputs.read("stream_pages"),
            inputs.read("emote_set_responses"),
            sink,
        )
    stored = sink.read(spark, COUNT_TABLES.channel, CHANNEL_RECORDS_SCHEMA)
    stored = stored.withColumnRenamed("timestamp", "window_start")
    assert_same(
        sum_by_key(["window_start", "channel", "emote"], "count")(stored),
        run_expected_sql("tracked_emote_counts_job", odd_dir).drop_columns(
            "emote_total"
        ),
    )


def test_service_fails_fast_without_dictionary(spark, tmp_path, odd_dir, sink):
    inputs = Inputs(spark, odd_dir)
    failures = inputs.read("emote_set_responses").filter("payload IS NULL")
    service = Service(spark, str(tmp_path), FolderBroker(str(tmp_path / "topic")))
    with pytest.raises(MissingDictionaryError):
        service.count_top_chat(
            inputs.stream("chat_lines"), inputs.read("stream_pages"), failures, sink
        )
    assert not any(tmp_path.iterdir())


def test_archive_replays_hourly_batches_in_order(spark, tmp_path, odd_dir):
    batch_hours = []

    def record_hours(batch_df, batch_id):
        batch_hours.append(
            rows(batch_df.selectExpr("unix_seconds(ts) div 3600 % 24").distinct())
        )

    for deliver in Archive(spark, odd_dir).arrivals("feed_status", "ts", HOUR):
        writer = (
            deliver().writeStream.foreachBatch(record_hours).trigger(availableNow=True)
        )
        writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert batch_hours == [[(0,)], [(1,)], [(2,)]]


def assert_between_on_time_and_all_hits(windows, data_dir):
    """Assert that each window's count lies between its on-time and total hit counts.

    A line is on time if its event time is less than ten minutes behind the maximum event time
    of the lines that landed at the same time or earlier.
    """
    bounds_sql = """
        SELECT time_bucket(INTERVAL 1 MINUTE, ts), channel, emote,
               count_if(ts > newest - INTERVAL 10 MINUTE), count(*)
        FROM result
        JOIN (SELECT DISTINCT landed_at, max(ts) OVER (ORDER BY landed_at) AS newest FROM chat_lines)
        USING (landed_at) GROUP BY ALL"""
    window_rows = rows(windows)
    counts = {row[:3]: row[3] for row in window_rows}
    assert len(counts) == len(window_rows)
    for *key, on_time, total in rows(run_expected_sql("hits", data_dir, bounds_sql)):
        assert on_time <= counts.pop(tuple(key), 0) <= total
    assert not counts


def test_all_windows_are_finalized_at_end_of_archive(spark, odd_dir):
    assert_between_on_time_and_all_hits(
        queries.stream_windowed_counts(spark, odd_dir), odd_dir
    )


def test_hourly_batches_drop_only_late_hits(spark, tmp_path, data_dir, sink):
    inputs = Inputs(spark, data_dir)
    job = WindowedCounts(spark, str(tmp_path / "job"), inputs.dictionary, sink)
    *earlier_deliveries, deliver_last = inputs.arrivals("chat_lines", "landed_at", HOUR)
    for deliver in earlier_deliveries:
        job.drain(deliver())
    job.finish(deliver_last())
    windows = sink.read(spark, WINDOWS_TABLE, WINDOWS_SCHEMA)
    assert (
        len(earlier_deliveries) > 5
        and sum(row[-1] for row in rows(windows)) < inputs.hits.count()
    )
    assert_between_on_time_and_all_hits(windows, data_dir)
