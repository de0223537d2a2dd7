"""Tests for streaming job output between micro-batches. All chat data is synthetic."""

import pytest

from emotally.operators.roster import polls_by_viewers
from emotally.sources.archive import stream_parquet
from emotally.sources.schemas import (
    CHAT_LINES_SCHEMA,
    EMOTE_SET_RESPONSES_SCHEMA,
    FEED_STATUS_SCHEMA,
    STREAM_PAGES_SCHEMA,
)
from emotally.storage.sinks import FileSink
from emotally.streaming.bursts import BurstAlerts
from emotally.streaming.dedup import DeduplicatedCounts
from emotally.streaming.feeds import FeedMonitor
from emotally.streaming.leaderboard import Leaderboard
from emotally.streaming.refresh import RefreshingCounts
from emotally.streaming.roster import RosterJob
from emotally.streaming.scores import EmoteHeat
from emotally.streaming.sessions import ChatterSessions
from emotally.streaming.windows import WINDOWS_SCHEMA, WINDOWS_TABLE, WindowedCounts
from tests.compare import rows
from tests.samples import (
    Inbox,
    at,
    chat,
    make_df,
    page_payload,
    chat_line,
    sets_payload,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def send(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "lines")
    return lambda *messages: inbox.deliver(
        chat(spark, *((seconds, chat_line("a", text)) for seconds, text in messages))
    )


def test_window_is_written_once_and_evicted_from_state(spark, folder, send, dictionary):
    sink = FileSink(folder)
    job = WindowedCounts(spark, folder, dictionary, sink)

    def read_windows():
        return rows(
            sink.read(spark, WINDOWS_TABLE, WINDOWS_SCHEMA).select(
                "window_start", "count"
            )
        )

    job.drain(send((1, "Grin Grin"), (650, "Grin")))
    assert read_windows() == []

    query = job.start(send((59, "Grin"), (660, "Grin")))
    query.awaitTermination()
    assert read_windows() == [(at(0), 3)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    job.finish(send((2, "Grin"), (651, "Grin")))
    assert read_windows() == [(at(0), 3), (at(600), 2), (at(660), 1)]


def test_finish_waits_for_all_micro_batches(spark, folder, tmp_path, send, dictionary):
    for seconds in range(4):
        send((seconds, "Grin"))
    sink = FileSink(folder)
    rate_limited_stream = stream_parquet(
        spark, str(tmp_path / "lines"), CHAT_LINES_SCHEMA, batch_bytes=1
    )
    WindowedCounts(spark, folder, dictionary, sink).finish(rate_limited_stream)
    assert rows(sink.read(spark, WINDOWS_TABLE, WINDOWS_SCHEMA)) == [
        (at(0), "a", "Grin", 4)
    ]


def test_late_data_replaces_leaderboard_entry(spark, folder, send, dictionary):
    job = Leaderboard(spark, folder, dictionary, seconds=120, slide=60, size=1)
    job.drain(send((0, "Grin Grin LOLz"), (60, "Grin")))
    job.drain(send((1, "LOLz LOLz")))
    assert rows(job.board.read()) == [
        (at(-60), "LOLz", 3, 1),
        (at(0), "Grin", 3, 1),
        (at(60), "Grin", 1, 1),
    ]


def test_late_data_raises_and_retracts_alerts(spark, folder, send, dictionary):
    job = BurstAlerts(spark, folder, dictionary)
    job.drain(send((600, "LOLz Grin " * 10)))
    assert rows(job.alerts.read()) == [("a", at(600), 20, 0, "Grin")]
    job.drain(send((0, ":) " * 40)))
    assert rows(job.alerts.read()) == [
        ("a", at(0), 40, 0, ":)"),
        ("a", at(600), 20, 40, "Grin"),
    ]
    job.drain(send((599, "Grin")))
    assert rows(job.alerts.read()) == [("a", at(0), 40, 0, ":)")]


def test_late_data_merges_two_sessions(spark, folder, send, dictionary):
    job = ChatterSessions(spark, folder, dictionary)
    job.drain(send((0, "Grin"), (600, "hi"), (900.000001, "hi")))
    assert job.sessions.read().count() == 3
    job.drain(send((300, "LOLz")))
    assert rows(job.sessions.read()) == [
        ("a", "ann", at(0), at(600), 3, 2),
        ("a", "ann", at(900.000001), at(900.000001), 1, 0),
    ]


def test_session_spanning_midnight_is_not_split(spark, folder, send, dictionary):
    job = ChatterSessions(spark, folder, dictionary)
    for seconds in (-100, 100):
        job.drain(send((seconds, "Grin")))
    assert rows(job.sessions.read()) == [("a", "ann", at(-100), at(100), 2, 2)]


def test_heat_score_decays_by_half_life_across_multi_year_gaps(
    spark, folder, send, dictionary
):
    job = EmoteHeat(spark, folder, dictionary)
    job.drain(send((1200, "Grin"), (-(10**9), "Grin LOLz")))
    job.drain(send((0, "Grin Grin"), (600, "Grin")))
    assert rows(job.scores()) == [
        ("a", "Grin", at(1200), pytest.approx(2.0)),
        ("a", "LOLz", at(-(10**9)), 1.0),
    ]


def test_deduplicates_by_line_id_regardless_of_content(spark, folder, send, dictionary):
    DeduplicatedCounts(spark, folder, dictionary).drain(send((0, "Grin")))
    job = DeduplicatedCounts(spark, folder, dictionary)
    job.drain(send((10**7, "LOLz"), (10**7, "Grin")))
    assert rows(job.kept_lines().select("line_id", "line")) == [
        (0, chat_line("a", "Grin")),
        (1, chat_line("a", "Grin")),
    ]
    assert rows(job.counts()) == [("a", "Grin", 2)]


def test_running_job_refreshes_dictionary(spark, folder, send):
    responses = [(1, at(0), ["0"], 200, sets_payload({"0": ["Old"]}))]
    job = RefreshingCounts(
        spark, folder, lambda: make_df(spark, EMOTE_SET_RESPONSES_SCHEMA, responses)
    )
    query = job.start(send((-1, "Old"), (0, "Old New")), interval=1)
    try:
        query.processAllAvailable()
        responses += [
            (2, at(50), ["0"], 200, sets_payload({"0": ["New"]})),
            (3, at(60), ["0"], 200, "<html>"),
        ]
        send((49, "Old New"), (50, "Old New"), (70, "New New"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.counts.read()) == [(at(0), "New", 3), (at(0), "Old", 2)]


def test_roster_job_logs_each_action_and_skipped_snapshot_once(spark, folder, tmp_path):
    def make_page(seconds, **viewers):
        entries = [
            {"user_name": name, "viewer_count": count}
            for name, count in viewers.items()
        ]
        return (seconds, 1, at(seconds), 0, 200, page_payload(*entries))

    def process_batch(*pages):
        job.drain(inbox.deliver(make_df(spark, STREAM_PAGES_SCHEMA, pages)))

    inbox = Inbox(spark, tmp_path / "pages", STREAM_PAGES_SCHEMA)
    job = RosterJob(spark, folder, size=2, channel_list=polls_by_viewers)
    failed_page = (99, 1, at(60), 1, None, None)
    process_batch(make_page(0, c=1, a=3, b=2), make_page(60, z=1), failed_page)
    process_batch(make_page(0, c=1, a=3, b=2), failed_page, make_page(120, c=5, b=2))
    assert rows(job.roster.read()) == [(1, "b", at(0), 2), (1, "c", at(120), 1)]

    process_batch(make_page(180))
    assert job.roster.read().isEmpty()
    assert rows(job.skipped()) == [(1, at(60))]
    assert rows(job.actions().drop("collector_id")) == [
        (at(0), "a", "start"),
        (at(0), "b", "start"),
        (at(120), "a", "stop"),
        (at(120), "c", "start"),
        (at(180), "b", "stop"),
        (at(180), "c", "stop"),
    ]


def test_snapshot_split_across_batches_is_fully_reranked(spark, folder, tmp_path):
    def process_batch(*pages):
        page_rows = [
            (0, 1, at(seconds), page_no, 200, payload)
            for seconds, page_no, payload in pages
        ]
        job.drain(inbox.deliver(make_df(spark, STREAM_PAGES_SCHEMA, page_rows)))

    inbox = Inbox(spark, tmp_path / "pages", STREAM_PAGES_SCHEMA)
    job = RosterJob(spark, folder)
    process_batch((0, 0, page_payload("a", "b")), (60, 0, page_payload("c")))
    process_batch((60, 1, page_payload("b", "d")), (120, 0, page_payload("z")))
    process_batch((120, 1, "<html>"), (0, 1, page_payload("too late")))
    assert rows(job.roster.read()) == [
        (1, "b", at(0), 2),
        (1, "c", at(60), 1),
        (1, "d", at(60), 3),
    ]
    assert rows(job.intervals().filter("valid_to IS NOT NULL")) == [
        (1, "a", at(0), at(60))
    ]
    assert rows(job.actions().drop("collector_id")) == [
        (at(0), "a", "start"),
        (at(0), "b", "start"),
        (at(60), "a", "stop"),
        (at(60), "c", "start"),
        (at(60), "d", "start"),
    ]
    assert (rows(job.skipped()), rows(job.skipped("late"))) == (
        [(1, at(120))],
        [(1, at(0))],
    )


def test_stale_feed_check_does_not_overwrite_newer_check(spark, folder, tmp_path):
    inbox = Inbox(spark, tmp_path / "checks", FEED_STATUS_SCHEMA)
    tracked = [(1, "a")]
    job = FeedMonitor(
        spark,
        folder,
        lambda: make_df(spark, "collector_id bigint, channel string", tracked),
    )
    job.drain(
        inbox.deliver(
            make_df(
                spark,
                FEED_STATUS_SCHEMA,
                [(5, 1, at(0), "A", True), (6, 1, at(0), "B", True)],
            )
        )
    )
    assert rows(job.to_revive.read()) == [(1, "a", 5, at(0))]

    tracked.append((1, "b"))
    newer = (7, 1, at(0), "A", False)
    older = (4, 1, at(9), "B", False)
    job.drain(inbox.deliver(make_df(spark, FEED_STATUS_SCHEMA, [newer, older])))
    assert rows(job.to_revive.read()) == [(1, "b", 6, at(0))]
