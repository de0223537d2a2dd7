"""Activity metrics for individual senders, including bots and spammers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    unix_micros,
    zeroifnull,
)

from emotally.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    seconds_between,
    add_seconds,
)
from emotally.operators.dictionary import Dictionary
from emotally.operators.joins import hint_sort_merge
from emotally.operators.messages import MESSAGE_ORDER, filter_known_senders
from emotally.operators.ranking import most_frequent
from emotally.operators.sequences import IndexedRows
from emotally.storage.scratch import materialize_to_parquet

_SPANS_PER_BLOCK = 10


def build_sender_profiles(
    messages: DataFrame, dictionary: Dictionary, peak_window_seconds: int = 30
) -> DataFrame:
    """Compute each sender's message, hit and channel counts, favourite emote and peak message rate."""
    sender_messages = dictionary.with_emotes(
        filter_known_senders(messages).select("sender", "channel", "ts", "message")
    )
    sender_messages = materialize_to_parquet(sender_messages.drop("message"))
    message_stats = sender_messages.groupBy("sender").agg(
        count("*").alias("messages"), count_distinct("channel").alias("channels")
    )
    emote_stats = (
        sender_messages.select("sender", explode("emotes").alias("emote"))
        .groupBy("sender", "emote")
        .count()
        .groupBy("sender")
        .agg(
            F.sum("count").alias("hits"),
            most_frequent("emote").alias("favourite_emote"),
        )
    )
    return (
        message_stats.join(hint_sort_merge(emote_stats), "sender", "left")
        .join(
            hint_sort_merge(compute_peak_rates(sender_messages, peak_window_seconds)),
            "sender",
        )
        .fillna(0, ["hits"])
    )


def compute_peak_rates(messages: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each sender's maximum message count in any sliding window of ``window_seconds``.

    Messages are partitioned by sender and time block, with each block overlapping the start of the next.
    A window's count is the difference of two running sums, so the cost stays linear at any message density.
    """
    block_seconds = _SPANS_PER_BLOCK * window_seconds
    blocks = array(
        period_start("ts", block_seconds),
        period_start(add_seconds("ts", -window_seconds), block_seconds),
    )
    block_window = Window.partitionBy("sender", "block").orderBy("micros")
    count_before_end, count_before_start = (
        F.sum("count").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset - 1)
        )
        for offset in (window_seconds * MICROS_PER_SECOND, 0)
    )
    return (
        messages.groupBy("sender", "ts")
        .count()
        .withColumn("micros", unix_micros("ts"))
        .withColumn("block", explode(array_distinct(blocks)))
        .withColumn("in_span", count_before_end - zeroifnull(count_before_start))
        .groupBy("sender")
        .agg(F.max("in_span").alias("peak_messages"))
    )


def compute_flood_adjusted_counts(
    hits: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Count hits per channel and emote, both raw and deduplicated by sender and window."""
    return (
        hits.groupBy("channel", "emote", "sender", period_start("ts", window_seconds))
        .count()
        .groupBy("channel", "emote")
        .agg(
            F.sum("count").alias("count"),
            count("sender").alias("adjusted_count"),
            count_distinct("sender").alias("senders"),
        )
    )


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute hourly retention for sender cohorts, defined by the hour of their first message in a channel."""
    first_hour = F.min("hour").over(Window.partitionBy("sender", "channel"))
    hours_later = (seconds_between("cohort_hour", "hour") / HOUR).cast("int")
    cohort_size = F.max("chatters").over(Window.partitionBy("channel", "cohort_hour"))
    return (
        filter_known_senders(messages)
        .select("channel", "sender", period_start("ts", HOUR).alias("hour"))
        .distinct()
        .withColumn("cohort_hour", first_hour)
        .groupBy("channel", "cohort_hour", hours_later.alias("hours_later"))
        .agg(count("*").alias("chatters"))
        .withColumn("share", col("chatters") / cohort_size)
    )


def moves(messages: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Count channel-to-channel transitions within ``max_gap_seconds``, and their distinct senders."""
    sender_messages = filter_known_senders(messages).select(
        "sender", *MESSAGE_ORDER, "channel"
    )
    return (
        IndexedRows(sender_messages, ["sender"], MESSAGE_ORDER)
        .with_previous("channel", "ts")
        .filter("channel != previous.channel")
        .filter(col("ts") <= add_seconds("previous.ts", max_gap_seconds))
        .selectExpr(
            "previous.channel AS from_channel", "channel AS to_channel", "sender"
        )
        .groupBy("from_channel", "to_channel")
        .agg(count("*").alias("moves"), count_distinct("sender").alias("movers"))
    )
