"""Queries on the live-channel list, rosters and chat readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from emotally.analytics import capture, quality, tracking
from emotally.jobs.decoding import unpack_pages
from emotally.operators import feeds, roster
from emotally.operators.listings import decode_pages, explode_page_entries
from emotally.operators.ranking import top_n_per_group
from emotally.plans.inputs import Inputs
from emotally.storage.scratch import checkpoint, create_scratch_dir
from emotally.storage.sinks import FileSink


def stream_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel listed on each parseable page, in page order."""
    pages = Inputs(spark, data_dir).read("stream_pages")
    return unpack_pages(
        pages, FileSink(create_scratch_dir(spark, "quarantine")), "archive"
    )


def channel_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each display name with its chat channel and that channel's number of name variants."""
    pages = Inputs(spark, data_dir).read("stream_pages")
    return quality.find_name_variants(explode_page_entries(decode_pages(pages)))


def merge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each usable poll's pages into one deduplicated channel list."""
    return Inputs(spark, data_dir).listings


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's health: failed pages, duplicate channels and roster age."""
    return quality.summarize_snapshot_health(
        Inputs(spark, data_dir).read("stream_pages")
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable poll's target roster: its first 100 channels in listing order."""
    return roster.ranked_channels(Inputs(spark, data_dir).polls())


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each collector's roster between its first and last usable polls."""
    polls = checkpoint(Inputs(spark, data_dir).polls().filter("usable"))
    first_polls = top_n_per_group(
        polls, ["collector_id"], [asc("snapshot_ts")], 1
    ).drop("rank")
    first_roster, latest_roster = map(
        roster.ranked_channels, (first_polls, roster.get_latest_polls(polls))
    )
    return roster.diff_rosters(first_roster, latest_roster, ["collector_id"])


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels added to, retained in and removed from the roster at each usable poll."""
    return roster.roster_history(Inputs(spark, data_dir).polls())


def roster_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each collector tracked each channel."""
    return roster.roster_intervals(Inputs(spark, data_dir).polls())


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reader starts, reader stops and flapping channels per collector and hour."""
    return tracking.compute_roster_churn(Inputs(spark, data_dir).polls())


def tracked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent while their channel was on any collector's roster."""
    inputs = Inputs(spark, data_dir)
    roster_filter = roster.RosterFilter(roster.roster_intervals(inputs.polls()))
    return roster_filter.by_channel(inputs.messages).select(
        "line_id", "ts", "channel", "sender", "message"
    )


def quiet_tracked_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message gaps of 30 minutes or more in tracked channels, which may indicate stuck readers."""
    inputs = Inputs(spark, data_dir)
    return tracking.find_silent_periods(inputs.messages, inputs.polls())


def roster_size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chat coverage that different roster sizes would achieve."""
    inputs = Inputs(spark, data_dir)
    polls = inputs.polls(max(tracking.ROSTER_SIZES))
    return tracking.coverage(inputs.messages, polls, inputs.dictionary)


def dead_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked channels whose reader had exited at its latest status check, as a batch query."""
    inputs = Inputs(spark, data_dir)
    tracked_channels = roster.ranked_channels(roster.get_latest_polls(inputs.polls()))
    return feeds.dead_feeds(
        feeds.current_checks(inputs.read("feed_status")), tracked_channels
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader outage and the time its recovery was observed."""
    return feeds.find_feed_outages(Inputs(spark, data_dir).read("feed_status"))


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each channel was tracked, captured and captured in duplicate per hour."""
    inputs = Inputs(spark, data_dir)
    return capture.compute_hourly_coverage(inputs.polls(), inputs.read("feed_status"))
