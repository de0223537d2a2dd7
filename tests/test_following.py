"""Tests for forwarding chat as roster polls arrive. All channels, lines and malformed pages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from emotally.errors import OutdatedWriteError
from emotally.functions.times import DAY, MICROS_PER_SECOND
from emotally.sources.batches import Batch
from emotally.sources.brokers import FolderBroker
from emotally.sources.schemas import CHAT_LINES_SCHEMA, STREAM_PAGES_SCHEMA
from emotally.storage.held import NO_WATERMARK, RowBuffer
from emotally.streaming.gate import LiveRosterFilter
from emotally.streaming.roster import RosterJob
from emotally.streaming.service import Service
from tests.compare import rows
from tests.metrics import measured
from tests.samples import Inbox, at, make_df, page_payload


class FailAfterPublishBroker(FolderBroker):
    def publish(self, records, batch):
        super().publish(records, batch)
        raise OSError("broker went away")


def test_buffered_rows_are_written_and_released_exactly_once(spark, tmp_path):
    def advance(version, watermark, *event_times):
        new_rows = make_df(spark, "ts timestamp", [(at(t),) for t in event_times])
        micros = (
            NO_WATERMARK
            if watermark is None
            else int(at(watermark).timestamp()) * MICROS_PER_SECOND
        )
        released = RowBuffer(spark, str(tmp_path)).advance(
            new_rows, micros, version, lambda df: df
        )
        return [(ts - at(0)).total_seconds() for (ts,) in rows(released)]

    assert advance(0, None, -5, 10, 10, 20, 3 * DAY) == []
    files = set(tmp_path.glob("held-*/*/*.parquet"))
    assert advance(1, 10, 3) == advance(1, 99, 3) == [-5, 3]
    assert advance(2, 0, 5) == [5]
    assert advance(3, 20) == [10, 10]
    assert advance(4, DAY) == [20]
    assert files and files == set(tmp_path.glob("held-*/*/*.parquet"))
    pending = RowBuffer(spark, str(tmp_path)).waiting("ts timestamp")
    assert rows(pending) == [(at(3 * DAY),)]
    assert len(pending.inputFiles()) == 1
    with pytest.raises(OutdatedWriteError):
        advance(0, None)


@pytest.fixture
def release(spark, tmp_path):
    """Return a function that processes a poll listing channel ``a``, then filters messages by the roster."""
    job = RosterJob(spark, str(tmp_path / "roster"))
    roster_filter = LiveRosterFilter(job, str(tmp_path / "gate"))

    def poll_and_filter(batch_id, seconds, messages):
        page = (batch_id, 1, at(seconds), 0, 200, page_payload("A"))
        job.process(
            make_df(spark, STREAM_PAGES_SCHEMA, [page]), Batch("polls", batch_id)
        )
        return roster_filter(messages, Batch("chat", batch_id))

    return poll_and_filter


def test_poll_releases_rows_without_full_backlog_scan(spark, release):
    unordered_ts = f"timestamp_seconds({int(at(0).timestamp())} + id * 7919 % 80000)"
    backlog = spark.range(0, 400_000, 1, 1).selectExpr(
        "'a' AS channel", f"{unordered_ts} AS ts"
    )
    assert release(0, 0, backlog).isEmpty()
    with measured(spark) as metrics:
        released = release(1, 60, backlog.limit(0))
    assert released.count() == 300
    assert metrics.rows_read < 40_000


def test_release_handles_edge_case_rows_and_files_without_derived_columns(
    spark, tmp_path, release
):
    def make_messages(*records):
        return make_df(spark, "channel string, ts timestamp", records)

    edge_cases = [
        ("a", None),
        (None, at(1)),
        ("", at(1)),
        ("a", at(-1)),
        ("a", at(0)),
        ("a", at(0)),
        ("a", at(60)),
    ]
    assert release(0, 0, make_messages(*edge_cases)).isEmpty()
    (partition_dir,) = map(str, tmp_path.glob("gate/held-*/_day=*"))
    buffered = rows(spark.read.parquet(partition_dir).select("channel", "ts"))
    make_messages(*buffered).write.mode("overwrite").parquet(partition_dir)
    assert rows(release(1, 60, make_messages(("a", at(59)), ("a", at(DAY))))) == [
        ("a", at(s)) for s in (0, 0, 59)
    ]
    assert rows(release(2, 120, make_messages())) == [("a", at(60))]


def test_polls_release_buffered_lines_across_split_snapshots_and_restarts(
    spark, tmp_path
):
    lines = Inbox(spark, tmp_path / "lines")
    pages = Inbox(spark, tmp_path / "pages", STREAM_PAGES_SCHEMA)
    topic_dir = str(tmp_path / "topic")

    def run_service(*new_pages, broker=FolderBroker):
        if new_pages:
            page_rows = [
                (0, collector, at(t), page, 200, payload)
                for collector, t, page, payload in new_pages
            ]
            pages.deliver(make_df(spark, STREAM_PAGES_SCHEMA, page_rows))
        service = Service(spark, str(tmp_path), broker(topic_dir), patience=0)
        with service.follow_top_chat(lines.stream, pages.stream, refresh=1) as queries:
            for query in queries:
                query.processAllAvailable()
        return service

    events = [
        ("A", -1),
        ("A", 1),
        ("B", 2),
        ("B", 2),
        ("C", 3),
        (None, 4),
        ("A", 61),
        ("C", 62),
        (None, 120),
    ]
    lines.deliver(
        make_df(
            spark,
            CHAT_LINES_SCHEMA,
            [(0, feed, at(t), at(0), "PRIVMSG") for feed, t in events],
        )
    )
    service = run_service((1, 0, 0, page_payload("A")))
    assert service.broker.read(spark, "chat").isEmpty()
    assert service.waiting_lines().count() == len(events) - 1

    with pytest.raises(StreamingQueryException, match="went away"):
        run_service(
            (1, 0, 1, page_payload("B")),
            (1, 60, 0, page_payload("C")),
            broker=FailAfterPublishBroker,
        )
    service = run_service((1, 60, 1, "<html>"), (2, 120, 0, None))
    records = service.broker.read(spark, "chat").select("ts", "record_key")
    assert rows(records) == [(at(t), None) for t in (1, 2, 2, 61)]
    assert rows(service.waiting_lines()) == [(None, at(120), "PRIVMSG")]
    assert rows(service.roster_job().skipped()) == [(1, at(60)), (2, at(120))]
