"""Roster quality metrics: coverage, churn and periods with no messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    transform,
    when,
)

from emotally.functions.text import substring_after, before
from emotally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    period_starts,
    add_seconds,
)
from emotally.operators.counts import sum_by_key
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import hint_sort_merge
from emotally.operators.listings import SNAPSHOT_KEYS
from emotally.operators.periods import (
    START,
    STOP,
    PeriodIndex,
    order_by_time,
    compute_membership_changes,
)
from emotally.operators.roster import ranked_channels, roster_history, roster_intervals
from emotally.storage.scratch import checkpoint

ROSTER_SIZES = (5, 10, 25, 50, 100, 200)


def compute_roster_churn(
    polls: DataFrame, quick_return_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count hourly starts, stops and quick returns (restarts soon after a stop) per collector."""
    polls = checkpoint(polls)
    keys = ["collector_id", "hour_start"]
    hour = period_start("snapshot_ts", HOUR).alias("hour_start")
    is_start = col("action") == START
    within_return_window = col("snapshot_ts") <= add_seconds(
        "previous.snapshot_ts", quick_return_seconds
    )
    action_counts = (
        order_by_time(["collector_id", "channel"], "snapshot_ts")
        .with_previous(roster_history(polls, [START, STOP]), "snapshot_ts")
        .groupBy("collector_id", hour)
        .agg(
            count_if(is_start).alias("starts"),
            count_if(~is_start).alias("stops"),
            count_if(is_start & within_return_window).alias("quick_returns"),
        )
    )
    tracked_counts = (
        ranked_channels(polls)
        .groupBy("collector_id", hour)
        .agg(count_distinct("channel").alias("channels"))
    )
    combined = action_counts.unionByName(
        tracked_counts, allowMissingColumns=True
    ).fillna(0)
    return sum_by_key(keys, "starts", "stops", "channels", "quick_returns")(combined)


def find_silent_periods(
    messages: DataFrame, polls: DataFrame, min_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Find, per collector, periods of at least ``min_seconds`` with no messages in a tracked channel.

    Gaps are computed once per channel and then clipped to each collector's tracking periods, which
    avoids duplicating messages per collector. Open periods end at the collector's latest usable poll.
    """
    polls = checkpoint(polls.filter("usable"))
    latest_polls = polls.groupBy("collector_id").agg(
        F.max("snapshot_ts").alias("newest")
    )
    periods = checkpoint(
        roster_intervals(polls)
        .join(hint_sort_merge(latest_polls), "collector_id")
        .withColumn("valid_to", coalesce("valid_to", "newest"))
        .filter(add_seconds("valid_from", min_seconds) <= col("valid_to"))
    )

    # Treat each channel's overall start and end as events to bound its leading and trailing gaps.
    boundary_events = periods.groupBy("channel").agg(
        explode(array(F.min("valid_from"), F.max("valid_to"))).alias("ts")
    )
    gaps = _find_gaps(
        messages.select("channel", "ts").union(boundary_events), min_seconds
    )

    overlap_columns = {
        "quiet_from": greatest("gap_from", "valid_from"),
        "quiet_to": least("gap_to", "valid_to"),
    }
    return (
        _explode_by_day(periods, "valid_from", "valid_to")
        .join(
            hint_sort_merge(_explode_by_day(gaps, "gap_from", "gap_to")),
            ["channel", "day"],
        )
        .withColumns(overlap_columns)
        .filter(add_seconds("quiet_from", min_seconds) <= col("quiet_to"))
        .filter(period_start("quiet_from", DAY) == col("day"))
        .select("collector_id", "channel", *overlap_columns)
    )


def _find_gaps(events: DataFrame, min_seconds: int) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive events in each channel.

    Such a gap cannot fit inside a window of that length, so only each window's first and last
    timestamps are needed.
    """
    channel_window = Window.partitionBy("channel").orderBy("gap_to")
    return (
        events.groupBy("channel", period_start("ts", min_seconds))
        .agg(F.min("ts").alias("gap_to"), F.max("ts").alias("last_ts"))
        .select(
            "channel", lag("last_ts").over(channel_window).alias("gap_from"), "gap_to"
        )
        .filter(add_seconds("gap_from", min_seconds) <= col("gap_to"))
    )


def _explode_by_day(
    intervals: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    return intervals.withColumn(
        "day", explode(period_starts(start_column, end_column, DAY))
    )


def coverage(
    messages: DataFrame,
    polls: DataFrame,
    dictionary: Dictionary,
    sizes: Sequence[int] = ROSTER_SIZES,
) -> DataFrame:
    """Count the messages, hits and channels that a roster of each size would have captured.

    ``polls`` must have been built for the largest size.
    """
    sizes = sorted(set(sizes))
    messages_with_hits = dictionary.with_hit_count(
        messages.select("channel", "ts", "message")
    )
    per_channel = (
        PeriodIndex(_compute_min_roster_sizes(polls, sizes), "channel")
        .join(messages_with_hits, "left")
        .groupBy("channel", "needed")
        .agg(count("*").alias("messages"), F.sum("hits").alias("hits"))
    )
    empty_input_placeholder = messages.sparkSession.sql("SELECT NULL, NULL, 0, 0")
    captured_messages_sql = "sum(if(needed <= roster_size, messages, 0))"
    return (
        per_channel.union(empty_input_placeholder)
        .withColumn("roster_size", explode(lit(sizes)))
        .groupBy("roster_size")
        .agg(
            expr(f"{captured_messages_sql} AS messages"),
            expr("sum(if(needed <= roster_size, hits, 0)) AS hits"),
            expr(
                "count(DISTINCT if(needed <= roster_size, channel, NULL)) AS channels"
            ),
            expr(
                f"try_divide({captured_messages_sql}, sum(messages)) AS message_share"
            ),
        )
    )


def _compute_min_roster_sizes(polls: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return periods with the smallest roster size at which any collector tracks each channel.

    ``sizes`` must be sorted in ascending order.
    """

    def encode_slot(channel: Column, pos: Column) -> Column:
        return concat_ws(
            " ", coalesce(*(when(pos < size, str(size)) for size in sizes)), channel
        )

    roster_slots = polls.filter("usable").select(
        *SNAPSHOT_KEYS,
        transform(F.slice("channels", 1, sizes[-1]), encode_slot).alias("seats"),
    )
    delta = when(col("action") == START, 1).otherwise(-1)
    size_tier = before("seat", " ")
    deltas = (
        compute_membership_changes(
            roster_slots, ["collector_id"], "snapshot_ts", "seats", "seat"
        )
        .groupBy(substring_after("seat", " ").alias("channel"), "snapshot_ts")
        .agg(
            *(
                F.sum(when(size_tier == str(n), delta).otherwise(0)).alias(f"step_{n}")
                for n in sizes
            )
        )
    )
    timeline = order_by_time(["channel"], "snapshot_ts")
    running_counts = timeline.with_sum_before(
        checkpoint(deltas), **{f"held_{n}": col(f"step_{n}") for n in sizes}
    )
    min_size = coalesce(
        *(expr(f"if(held_{n} + step_{n} > 0, {n}, NULL)") for n in sizes)
    )
    return (
        timeline.with_next(
            running_counts.select("channel", "snapshot_ts", min_size.alias("needed")),
            "snapshot_ts",
        )
        .filter("needed IS NOT NULL")
        .selectExpr(
            "channel",
            "needed",
            "snapshot_ts AS valid_from",
            "next.snapshot_ts AS valid_to",
        )
    )
