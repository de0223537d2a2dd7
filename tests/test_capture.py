"""Tests for tracked, read and double-read durations against hand-computed values. All data is synthetic."""

from emotally.analytics.capture import compute_hourly_coverage
from emotally.operators.roster import POLLS_SCHEMA
from emotally.sources.schemas import FEED_STATUS_SCHEMA
from tests.compare import rows
from tests.samples import at, make_df


def make_capture(spark, polls, checks):
    """Return hourly coverage rows for the given polls and feed status checks.

    Polls are (collector, seconds, channels or None if failed); checks are (collector, seconds, feed, done).
    """
    poll_rows = [
        (collector, at(time), channels is not None, channels or [])
        for collector, time, channels in polls
    ]
    status_rows = [
        (seq, collector, at(time), *rest)
        for seq, (collector, time, *rest) in enumerate(checks)
    ]
    return rows(
        compute_hourly_coverage(
            make_df(spark, POLLS_SCHEMA, poll_rows),
            make_df(spark, FEED_STATUS_SCHEMA, status_rows * 2),
        )
    )


def test_overlapping_collector_coverage_extends_to_latest_poll_even_if_failed(spark):
    polls = [
        (1, -600, ["a"]),
        (2, -100.5, ["a", "b"]),
        (1, 300, []),
        (3, 7200, None),
        (4, 7200, ["c"]),
    ]
    checks = [
        (2, -50, "A", True),
        (2, 400, "A", False),
        (1, 0, "B", True),
        (2, 3600, "B", True),
    ]
    assert make_capture(spark, polls, checks) == [
        ("a", at(-3600), 600.0, 600.0, 50.5),
        ("a", at(0), 3600.0, 3500.0, 0.0),
        ("a", at(3600), 3600.0, 3600.0, 0.0),
        ("b", at(-3600), 100.5, 100.5, 0.0),
        ("b", at(0), 3600.0, 3600.0, 0.0),
        ("b", at(3600), 3600.0, 0.0, 0.0),
    ]


def test_merges_overlapping_outages_and_ignores_reversed_ones_after_clock_jumps(spark):
    outages = [(-20, 10), (100, 300), (200, 400), (700, 350), (800, 800)]
    checks = [
        (1, time, "A", done)
        for outage in outages
        for time, done in zip(outage, (True, False))
    ]
    assert make_capture(spark, [(1, 0, ["a"]), (1, 1000, ["a"])], checks) == [
        ("a", at(0), 1000.0, 690.0, 0.0)
    ]
