"""Emote rankings and time series. All use pre-aggregated counts, which avoids skew from hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from emotally.functions.times import MINUTE, add_seconds
from emotally.operators.counts import (
    channel_counts,
    sum_by_key,
    count_totals_by_window,
    join_totals,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import hint_sort_merge
from emotally.operators.ranking import most_frequent, top_n_per_group
from emotally.operators.series import WindowedSeries
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates


def top_emotes(hits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each channel's most used emotes, with their ``share`` of the channel's hits."""
    share = col("count") / F.sum("count").over(Window.partitionBy("channel"))
    shares = channel_counts(hits).withColumn("share", share)
    ranked = top_n_per_group(shares, ["channel"], [desc("count"), "emote"], top_n)
    return ranked.select("channel", "emote", "count", "rank", "share")


def signatures(hits: DataFrame, top_n: int = 3, min_count: int = 5) -> DataFrame:
    """Return each channel's top emotes by ``lift``: the in-channel share divided by the global share."""
    counts, stats = checkpoint_with_aggregates(
        channel_counts(hits), hits=F.sum("count")
    )
    channel_total = F.sum("count").over(Window.partitionBy("channel"))
    candidates = counts.withColumn("channel_total", channel_total).filter(
        col("count") >= min_count
    )
    lift = expr("(count / channel_total) / emote_total") * lit(stats["hits"])
    # Within a channel this ratio sorts the same as lift. Its 24 decimals separate near ties from exact ties.
    sort_key = expr(
        "CAST(count AS decimal(14, 0)) / CAST(emote_total AS decimal(23, 0))"
    )
    with_totals = join_totals(candidates, sum_by_key(["emote"], "count")(counts))
    ranked = top_n_per_group(
        with_totals, ["channel"], [sort_key.desc(), "emote"], top_n
    )
    return ranked.select("channel", "emote", "count", lift.alias("lift"), "rank")


def find_trending_emotes(
    hits: DataFrame,
    window_seconds: int = 10 * MINUTE,
    top_n: int = 10,
    smoothing: int = 10,
) -> DataFrame:
    """Return the fastest-growing emotes in each window. ``smoothing`` keeps rare emotes from dominating."""
    # Emit each count for the next window too, which avoids sorting an emote's entire history.
    current_row = struct("window_start", "count", lit(0).alias("previous_count"))
    next_start = add_seconds("window_start", window_seconds).alias("window_start")
    shifted_row = struct(
        next_start, lit(0).alias("count"), col("count").alias("previous_count")
    )
    trending = (
        count_totals_by_window(hits, window_seconds)
        .select("emote", inline(array(current_row, shifted_row)))
        .transform(sum_by_key(["window_start", "emote"], "count", "previous_count"))
        .filter("count > previous_count")
        .withColumn(
            "growth", (col("count") + smoothing) / (col("previous_count") + smoothing)
        )
    )
    return top_n_per_group(trending, ["window_start"], [desc("growth"), "emote"], top_n)


def build_dense_series(
    hits: DataFrame,
    dictionary: Dictionary,
    window_seconds: int = MINUTE,
    moving_avg_windows: int = 10,
) -> DataFrame:
    """Build a gap-filled count series for every code from the first hit to the last, with running metrics."""
    emotes = dictionary.lookup().rows.withColumnRenamed("code", "emote")
    return WindowedSeries(
        count_totals_by_window(hits, window_seconds), "emote", window_seconds
    ).filled(emotes, moving_avg_windows)


def summarize_set_usage(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Summarize each emote set's used codes, hits and channels from ``count_catalog_emotes`` output."""
    sizes = (
        catalog.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(count("*").alias("codes"))
    )
    per_code_or_channel = (
        counts.filter("set_id IS NOT NULL")
        .groupingSets(
            [["set_id", "emote"], ["set_id", "channel"]], "set_id", "emote", "channel"
        )
        .agg(F.sum("count").alias("count"))
    )
    usage = per_code_or_channel.groupBy("set_id").agg(
        count("emote").alias("used_codes"),
        F.sum(when(isnotnull("emote"), col("count"))).alias("count"),
        count("channel").alias("channels"),
        most_frequent("emote").alias("top_code"),
    )
    return sizes.join(hint_sort_merge(usage), "set_id", "left").fillna(
        0, ["used_codes", "count", "channels"]
    )


def spread(counts: DataFrame) -> DataFrame:
    """Report where each emote was first used and when it reached its second and fifth channels."""
    first_uses = checkpoint(counts.select("emote", "channel", "first_ts"))
    channels_per_emote = first_uses.groupBy("emote").agg(count("*").alias("channels"))
    milestones = (
        top_n_per_group(first_uses, ["emote"], ["first_ts", "channel"], 5)
        .groupBy("emote")
        .agg(
            expr("max(channel) FILTER (WHERE rank = 1) AS first_channel"),
            F.min("first_ts").alias("first_ts"),
            expr("max(first_ts) FILTER (WHERE rank = 2) AS second_ts"),
            expr("max(first_ts) FILTER (WHERE rank = 5) AS fifth_ts"),
        )
    )
    return milestones.join(hint_sort_merge(channels_per_emote), "emote")
