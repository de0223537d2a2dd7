"""Tests for rosters built from stream list pages and their downstream operators. All channels are synthetic."""

import pytest
from pyspark.sql.functions import expr

from emotally.operators.feeds import current_checks, dead_feeds, find_feed_outages
from emotally.operators.listings import merge_pages
from emotally.operators.roster import (
    RosterFilter,
    polls_by_position,
    polls_by_viewers,
    polls_from_ranking,
    ranked_channels,
    diff_rosters,
    roster_history,
    roster_intervals,
)
from emotally.sources.archive import Archive
from emotally.sources.schemas import FEED_STATUS_SCHEMA, STREAM_PAGES_SCHEMA
from tests.compare import assert_same, run_expected_sql, physical_plan, rows
from tests.metrics import measured
from tests.samples import at, make_df, page_payload


def make_pages(spark, *pages):
    page_rows = [
        (i, 1, at(seconds), page_no, 200, text)
        for i, (seconds, page_no, text) in enumerate(pages)
    ]
    return make_df(spark, STREAM_PAGES_SCHEMA, page_rows)


def collect_roster(polls):
    return [
        channel for _, channel in rows(ranked_channels(polls).select("rank", "channel"))
    ]


@pytest.fixture
def polls(spark):
    pages = make_pages(
        spark,
        (0, 0, page_payload("A", "B")),
        (60, 0, page_payload("B", "C")),
        (120, 0, page_payload("Z")),
        (120, 1, None),
        (180, 0, page_payload("A", "B")),
    )
    return polls_by_position(pages)


@pytest.mark.parametrize("copies", [1, 64])
def test_deduplicates_channel_name_variants_and_repeated_pages(spark, copies):
    second_page = (0, 1, page_payload("Big Beta", "bigbeta", "Gamma", "Delta"))
    first_page = (0, 0, page_payload("Zed", "Big Beta"))
    pages = make_pages(
        spark, *[second_page] * copies, first_page, (0, 2, page_payload())
    )
    polls = polls_by_position(pages, 3)
    assert "WindowGroupLimit" in physical_plan(polls)
    assert collect_roster(polls) == ["zed", "bigbeta", "gamma"]
    assert rows(merge_pages(pages).select("channel", "page_no", "pos", "entries")) == [
        ("bigbeta", 0, 1, 1 + 2 * copies),
        ("delta", 1, 3, copies),
        ("gamma", 1, 2, copies),
        ("zed", 0, 0, 1),
    ]


def test_skewed_snapshot_does_not_change_roster_history(spark, odd_dir):
    pages = Archive(spark, odd_dir).read("stream_pages")
    duplicate_pages = pages.filter("page_id = 0").withColumn(
        "page_id", expr("explode(sequence(-200L, -1L))")
    )
    polls = polls_by_position(pages.union(duplicate_pages))
    assert_same(roster_history(polls), run_expected_sql("roster_history", odd_dir))


def test_small_snapshots_do_not_shuffle_individual_entries(spark):
    names = [f"Name{i}" for i in range(500)]
    pages = make_pages(
        spark, *((60 * minute, 0, page_payload(*names[minute:])) for minute in range(3))
    )
    with measured(spark) as metrics:
        intervals = rows(
            roster_intervals(polls_by_position(pages, 1)).drop("collector_id")
        )
    assert intervals == [
        ("name0", at(0), at(60)),
        ("name1", at(60), at(120)),
        ("name2", at(120), None),
    ]
    assert metrics.rows_shuffled < 100


@pytest.mark.parametrize("copies", [1, 20])
def test_edge_case_pages_rank_identically_in_small_and_large_snapshots(
    spark, each_join_strategy, copies
):
    page_rows = [
        (1, at(0), 0, page_payload("C", "", "A")),
        (1, at(0), 0, page_payload("B", "c")),
        (1, at(60), 0, page_payload("B", "A")),
        (1, at(60), None, page_payload("A", "Z")),
        (1, at(120), 0, page_payload()),
        (1, at(180), 0, page_payload("A")),
        (1, at(180), 1, None),
        (None, None, 0, page_payload("N")),
    ]
    unique_row = (2, at(0), 0, page_payload("Other"))
    pages = make_df(
        spark,
        STREAM_PAGES_SCHEMA,
        [(0, *page, 200, text) for *page, text in [*page_rows * copies, unique_row]],
    )
    assert rows(polls_by_position(pages, 3)) == [
        (None, None, True, ["n"]),
        (1, at(0), True, ["b", "c", ""]),
        (1, at(60), True, ["z", "b", "a"]),
        (1, at(120), True, []),
        (1, at(180), False, ["a"]),
        (2, at(0), True, ["other"]),
    ]


def test_roster_by_viewers_breaks_ties_by_name(spark):
    viewers = {"Unknown": None, "B": 5, "A": 5, "Top": 9, "Zero": 0}
    payload = page_payload(
        *({"user_name": name, "viewer_count": count} for name, count in viewers.items())
    )
    assert collect_roster(polls_by_viewers(make_pages(spark, (0, 0, payload)), 4)) == [
        "top",
        "a",
        "b",
        "zero",
    ]


def test_builds_roster_from_custom_ranking(spark):
    ranking_rows = [
        (1, at(0), name, rank)
        for name, rank in (("C", 9), ("B b", 1), ("bb", 2), ("A", 5))
    ]
    ranking = make_df(
        spark,
        "collector_id bigint, snapshot_ts timestamp, channel string, rank int",
        ranking_rows,
    )
    assert collect_roster(polls_from_ranking(ranking, 2)) == ["bb", "a"]


def test_failed_poll_keeps_previous_roster(polls):
    assert rows(roster_history(polls).drop("collector_id")) == [
        (at(0), "a", "start"),
        (at(0), "b", "start"),
        (at(60), "a", "stop"),
        (at(60), "b", "keep"),
        (at(60), "c", "start"),
        (at(180), "a", "start"),
        (at(180), "b", "keep"),
        (at(180), "c", "stop"),
    ]


def test_roster_interval_includes_start_and_excludes_end(spark, polls):
    message_rows = [
        ("a", at(0)),
        ("a", at(0)),
        ("a", at(60)),
        ("A", at(1)),
        ("b", at(9999)),
        ("c", at(120)),
    ]
    messages = make_df(spark, "channel string, ts timestamp", message_rows)
    filtered = RosterFilter(roster_intervals(polls)).by_channel(messages)
    assert rows(filtered) == [
        ("a", at(0)),
        ("a", at(0)),
        ("b", at(9999)),
        ("c", at(120)),
    ]


def test_diff_rosters_reconciles_arbitrary_channel_lists(spark):
    tracked, desired = (
        make_df(spark, "channel string", list(zip(names))) for names in ("abb", "bcc")
    )
    assert rows(diff_rosters(tracked, desired)) == [
        ("a", "stop"),
        ("b", "keep"),
        ("c", "start"),
    ]


def test_feed_checks_are_ordered_by_sequence_number_not_timestamp(spark):
    check_rows = [(1, 50, "A", True), (2, 60, "a", True), (3, 10, "A", False)]
    check_rows += [(4, 70, "B", True), (5, 0, "C", True)]
    checks = make_df(
        spark,
        FEED_STATUS_SCHEMA,
        [(seq, 1, at(t), feed, done) for seq, t, feed, done in check_rows * 2],
    )
    tracked = make_df(
        spark,
        "collector_id bigint, channel string",
        [(1, "a"), (1, "b"), (1, "d"), (2, "c")],
    )
    assert rows(dead_feeds(current_checks(checks), tracked)) == [(1, "b", 4, at(70))]
    assert rows(find_feed_outages(checks)) == [
        (1, "a", 1, at(50), at(10), 2),
        (1, "b", 4, at(70), None, 1),
        (1, "c", 5, at(0), None, 1),
    ]
