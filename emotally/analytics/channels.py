"""Channel metrics for chat activity, viewership and stream category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    median,
    posexplode,
    size,
)

from emotally.functions.text import tokens
from emotally.functions.times import HOUR, MINUTE, period_start
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import hint_sort_merge
from emotally.operators.periods import PeriodIndex
from emotally.operators.ranking import most_frequent, top_n_per_group
from emotally.operators.sequences import OrderedRows


def compute_hourly_activity(messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute each channel's hourly message volume, chatters, emote density and emote ``entropy`` in bits."""
    hour = period_start("ts", HOUR).alias("hour_start")
    enriched = dictionary.with_emotes(
        messages.select("channel", hour, "sender", "message")
    )
    enriched = enriched.withColumns(
        {"tokens": size(tokens("message")), "hits": size("emotes")}
    )

    # Explode each message into one row for its sender and one per hit, so a single pass counts both.
    items = posexplode(concat(array("sender"), "emotes")).alias("place", "item")
    item_counts = (
        enriched.select("channel", "hour_start", "tokens", "hits", items)
        .groupBy("channel", "hour_start", (col("place") > 0).alias("is_hit"), "item")
        .agg(
            count("*").alias("count"),
            F.sum("tokens").alias("tokens"),
            expr("count_if(tokens > 0 AND hits = tokens) AS emote_only"),
        )
    )
    entropy = """
        CASE count_if(is_hit) WHEN 1 THEN 0 ELSE
            log2(sum(count) FILTER (WHERE is_hit))
            - sum(count * log2(count)) FILTER (WHERE is_hit) / sum(count) FILTER (WHERE is_hit)
        END"""
    return item_counts.groupBy("channel", "hour_start").agg(
        expr("sum(count) FILTER (WHERE NOT is_hit) AS messages"),
        expr("count(item) FILTER (WHERE NOT is_hit) AS chatters"),
        expr("sum(tokens) FILTER (WHERE NOT is_hit) AS tokens"),
        expr("sum(if(is_hit, count, 0)) AS hits"),
        expr("sum(emote_only) FILTER (WHERE NOT is_hit) AS emote_only"),
        expr(entropy).alias("entropy"),
    )


def compute_peak_viewers(listings: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each channel's maximum viewer count per window, across all collectors and polls."""
    return (
        listings.filter("viewer_count IS NOT NULL")
        .groupBy(
            period_start("snapshot_ts", window_seconds).alias("window_start"), "channel"
        )
        .agg(F.max("viewer_count").alias("viewers"))
    )


def get_top_channels_by_viewers(
    listings: DataFrame, window_seconds: int = 10 * MINUTE, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` channels by viewer count in each window, across all collectors."""
    viewers = compute_peak_viewers(listings, window_seconds)
    return top_n_per_group(
        viewers, ["window_start"], [desc("viewers"), "channel"], top_n
    )


def summarize_viewers(listings: DataFrame) -> DataFrame:
    """Compute each channel's total, peak and exact median viewers over the minutes it was listed."""
    return (
        compute_peak_viewers(listings, MINUTE)
        .groupBy("channel")
        .agg(
            count("*").alias("minutes"),
            F.sum("viewers").alias("viewer_minutes"),
            F.max("viewers").alias("peak_viewers"),
            most_frequent("window_start", "viewers").alias("peak_minute"),
            median("viewers").alias("median_viewers"),
        )
    )


def compute_hits_per_viewer(hits: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute hourly hits per thousand viewers for each listed channel, including those with no hits."""
    hourly_viewers = (
        listings.filter("viewer_count IS NOT NULL")
        .groupBy("channel", period_start("snapshot_ts", HOUR).alias("hour_start"))
        .agg(avg("viewer_count").alias("avg_viewers"))
    )
    hourly_hits = hits.groupBy(
        "channel", period_start("ts", HOUR).alias("hour_start")
    ).agg(count("*").alias("hits"))
    return (
        hourly_viewers.join(
            hint_sort_merge(hourly_hits), ["channel", "hour_start"], "left"
        )
        .fillna(0, ["hits"])
        .withColumn(
            "hits_per_thousand",
            expr("if(avg_viewers > 0, 1000 * hits / avg_viewers, NULL)"),
        )
    )


def build_category_periods(listings: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each channel's ``game_id`` from its listings.

    Timestamp ties are resolved by the lowest collector id. A listing without a category closes the
    previous period and does not open a new one.
    """
    # On timestamp ties, the highest-priority listing sorts last, so the others get zero-length periods.
    timeline = OrderedRows(
        ["channel"], ["snapshot_ts", "precedence"], period_start("snapshot_ts", HOUR)
    )
    categories = listings.selectExpr(
        "channel",
        "snapshot_ts",
        "~collector_id AS precedence",
        "nullif(game_id, '') AS game_id",
    )
    return (
        timeline.with_next(timeline.changes(categories, "game_id"), "snapshot_ts")
        .filter("game_id IS NOT NULL AND NOT snapshot_ts <=> next.snapshot_ts")
        .selectExpr(
            "channel",
            "game_id",
            "snapshot_ts AS valid_from",
            "next.snapshot_ts AS valid_to",
        )
    )


def count_hits_by_category(hits: DataFrame, listings: DataFrame) -> DataFrame:
    """Count hits and channels per emote and point-in-time category. Unknown categories are null."""
    category_index = PeriodIndex(build_category_periods(listings), "channel")
    return (
        category_index.join(hits.select("channel", "ts", "emote"), "left")
        .groupBy("game_id", "emote")
        .agg(count("*").alias("count"), count_distinct("channel").alias("channels"))
    )
