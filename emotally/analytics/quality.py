"""Data quality reports on the raw inputs and on errors made by the simple parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    octet_length,
    posexplode_outer,
    rtrim,
    shiftright,
    size,
    when,
    zeroifnull,
)

from emotally.functions import evaluate_once
from emotally.functions.lines import DEFAULT_DAEMON, line_kind
from emotally.functions.payloads import distinct_codes
from emotally.functions.text import digest, join_name, lower_case, normalize_channel
from emotally.functions.times import HOUR, MINUTE, period_start, add_seconds
from emotally.operators.catalog import decode_slices
from emotally.operators.dictionary import Dictionary
from emotally.operators.emote_sets import decode_sets
from emotally.operators.joins import hint_sort_merge
from emotally.operators.listings import SNAPSHOT_KEYS, decode_pages
from emotally.operators.messages import tokenize
from emotally.operators.periods import order_by_time
from emotally.operators.sequences import OrderedRows
from emotally.operators.validation import is_ok
from emotally.storage.scratch import checkpoint

TRAILING_PUNCTUATION = ".,!?"

_OFFSET_BLOCK_BITS = 14


def summarize_traffic_by_kind(
    lines: DataFrame, daemon: str = DEFAULT_DAEMON
) -> DataFrame:
    """Count lines and bytes per hour and kind: chat, keep-alives, other server lines and missing lines."""
    hour = period_start("ts", HOUR)
    kind = line_kind("line", daemon)
    return lines.groupBy(hour.alias("hour_start"), kind.alias("kind")).agg(
        count("*").alias("lines"),
        zeroifnull(F.sum(octet_length("line"))).alias("bytes"),
    )


def summarize_response_health(
    set_responses: DataFrame, catalog_responses: DataFrame
) -> DataFrame:
    """Report each stored emote API response's status and, if valid, its entry and distinct code counts."""

    def summarize(decoded: DataFrame, source: str, codes: Column) -> DataFrame:
        return decoded.select(
            lit(source).alias("source"),
            "response_id",
            "status",
            when(is_ok(), size(codes)).cast("long").alias("entries"),
            when(is_ok(), size(distinct_codes(codes))).cast("long").alias("codes"),
        )

    with_distinct_sets = set_responses.withColumn(
        "requested_sets", array_distinct("requested_sets")
    )
    set_summary = summarize(decode_sets(with_distinct_sets), "sets", flatten("lists"))
    return set_summary.union(
        summarize(decode_slices(catalog_responses), "catalog", col("entries.code"))
    )


def summarize_snapshot_health(pages: DataFrame) -> DataFrame:
    """Count each poll's pages, failures, entries and channels, and add the previous usable poll's time."""
    names = posexplode_outer(when(is_ok(), col("entries.user_name"))).alias(
        "pos", "name"
    )
    is_first_in_page = zeroifnull("pos") == 0
    per_channel = (
        decode_pages(pages)
        .select(*SNAPSHOT_KEYS, "status", names)
        .groupBy(*SNAPSHOT_KEYS, normalize_channel("name").alias("channel"))
        .agg(
            count_if(is_first_in_page).alias("pages"),
            count_if(~is_ok()).alias("unreadable_pages"),
            count("name").alias("entries"),
        )
    )
    snapshots = per_channel.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("pages").alias("pages"),
        F.sum("unreadable_pages").alias("unreadable_pages"),
        (F.sum("unreadable_pages") == 0).alias("usable"),
        F.sum("entries").alias("entries"),
        count("channel").alias("channels"),
    )
    return order_by_time(["collector_id"], "snapshot_ts").with_max_before(
        checkpoint(snapshots),
        previous_usable_ts=when(col("usable"), col("snapshot_ts")),
    )


def summarize_topic_health(
    records: DataFrame, allowed_lateness: int = MINUTE
) -> DataFrame:
    """Count missing offsets, null values, duplicates and late records per topic partition.

    A record is a duplicate (``resent``) if one at a lower offset has the same timestamp and value. It is
    late if one at a lower offset has a timestamp more than ``allowed_lateness`` seconds after its own.
    """
    partition_keys = ["topic", "partition_no"]
    by_offset = OrderedRows(
        partition_keys,
        ["record_offset"],
        shiftright("record_offset", _OFFSET_BLOCK_BITS),
    )
    offsets = records.select(*partition_keys, "record_offset", "ts")
    offset_stats = (
        by_offset.with_max_before(offsets, newest_before=col("ts"))
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            count_if(add_seconds("ts", allowed_lateness) < col("newest_before")).alias(
                "late"
            ),
        )
    )
    value_stats = (
        records.select(*partition_keys, "ts", digest("record_value").alias("digest"))
        .groupBy(*partition_keys)
        .agg(
            count("digest").alias("filled"),
            count_distinct("ts", "digest").alias("originals"),
        )
    )
    return offset_stats.join(hint_sort_merge(value_stats), partition_keys).selectExpr(
        *partition_keys,
        "records",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - records AS missing_offsets",
        "records - filled AS null_values",
        "filled - originals AS resent",
        "late",
    )


def find_name_variants(entries: DataFrame) -> DataFrame:
    """Return each display name with its normalized channel and that channel's number of name variants."""
    names = checkpoint(
        entries.groupBy("user_name")
        .agg(count("*").alias("entries"))
        .withColumn("channel", normalize_channel("user_name"))
    )
    variant_counts = names.groupBy("channel").agg(count("*").alias("spellings"))
    return names.join(hint_sort_merge(variant_counts), "channel").select(
        "user_name",
        "channel",
        join_name("channel").alias("join_name"),
        "entries",
        "spellings",
    )


def count_misparsed_messages(messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count messages and hits whose parsed channel differs from the channel their reader joined."""
    cause = (
        when(col("line").startswith("@"), "tagged")
        .when(col("channel") == "", "empty_channel")
        .otherwise("other")
    )
    mismatched = messages.withColumn("feed_channel", normalize_channel("feed")).filter(
        "feed_channel != channel"
    )
    return (
        dictionary.with_hit_count(mismatched)
        .groupBy(
            "feed_channel", col("channel").alias("parsed_channel"), cause.alias("cause")
        )
        .agg(count("*").alias("messages"), F.sum("hits").alias("hits"))
    )


def find_near_miss_tokens(messages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Find tokens that differ from an emote only by case or trailing punctuation."""
    unmatched_tokens = (
        dictionary.flag(tokenize(messages).groupBy("token").count(), "token")
        .filter("NOT is_emote")
        .withColumn("stem", rtrim("token", lit(TRAILING_PUNCTUATION)))
        .withColumn("folded", evaluate_once(lower_case("stem")))
    )
    codes = dictionary.lookup()
    lowercase_codes = codes.derived(
        codes.rows.select("code", lower_case("code")).toDF("emote", "folded"), growth=3
    )
    kind = (
        when(col("stem") == col("emote"), "punctuation")
        .when(col("stem") == col("token"), "case")
        .otherwise("both")
    )
    return lowercase_codes.join(unmatched_tokens, ["folded"]).select(
        "token", "emote", kind.alias("kind"), "count"
    )
