"""Queries on global emote usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emotally.analytics import emotes, patterns
from emotally.functions.times import MINUTE
from emotally.jobs.backfill import backfill_counts, get_date_range
from emotally.jobs.corrections import CorrectedCounts, is_late
from emotally.jobs.rollups import read_rollups, roll_up
from emotally.jobs.totals import write_total_series
from emotally.operators import counts
from emotally.plans.inputs import Inputs
from emotally.storage.scratch import create_scratch_dir
from emotally.storage.sinks import FileSink


def channel_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses of each emote per channel."""
    return counts.channel_counts(Inputs(spark, data_dir).hits)


def emote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses of each emote across all channels."""
    return counts.emote_totals(counts.channel_counts(Inputs(spark, data_dir).hits))


def windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses of each emote per channel in one-minute windows."""
    return counts.windowed_counts(Inputs(spark, data_dir).hits, MINUTE)


def emote_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals table: emote counts across all channels in ten-second windows."""
    sink = FileSink(create_scratch_dir(spark, "totals"))
    write_total_series(Inputs(spark, data_dir).hits, sink, seconds=10)
    return sink.read(spark, counts.COUNT_TABLES.total, counts.TOTAL_RECORDS_SCHEMA)


def backfill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both count tables per minute for all archived days and return the channel table."""
    inputs = Inputs(spark, data_dir)
    sink = FileSink(create_scratch_dir(spark, "backfill"))
    lines = inputs.read("chat_lines")
    backfill_counts(lines, inputs.dictionary, sink, *get_date_range(lines))
    return sink.read(spark, counts.COUNT_TABLES.channel, counts.CHANNEL_RECORDS_SCHEMA)


def merge_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute counts from on-time lines, then merge in late-arriving lines."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.read("chat_lines")
    tables = CorrectedCounts(
        spark, create_scratch_dir(spark, "corrections"), inputs.dictionary
    )
    tables.add_on_time(lines.filter(~is_late()), "archive")
    tables.add_late(lines.filter(is_late()), "archive")
    return tables.channels.read()


def emote_count_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly and daily rollups, per channel and overall (null channel)."""
    hits = Inputs(spark, data_dir).hits
    sink = FileSink(create_scratch_dir(spark, "rollups"))
    roll_up(hits.withColumns({"timestamp": col("ts"), "count": lit(1)}), sink)
    return read_rollups(spark, sink)


def top_emotes_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top five emotes and their share of its emote usage."""
    return emotes.top_emotes(Inputs(spark, data_dir).hits)


def signature_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three most distinctive emotes relative to overall usage."""
    return emotes.signatures(Inputs(spark, data_dir).hits)


def trending_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten emotes whose usage grows most between consecutive ten-minute windows."""
    return emotes.find_trending_emotes(Inputs(spark, data_dir).hits)


def dense_emote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute series for each global emote, with moving average and running total."""
    inputs = Inputs(spark, data_dir)
    return emotes.build_dense_series(inputs.hits, inputs.dictionary)


def emote_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message co-occurrence count and lift of each emote pair."""
    inputs = Inputs(spark, data_dir)
    return patterns.compute_pair_lift(
        patterns.baskets(inputs.messages, inputs.dictionary)
    )


def frequent_emote_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent emote itemsets of any size, treating each message as a basket."""
    inputs = Inputs(spark, data_dir)
    return patterns.find_frequent_itemsets(
        patterns.baskets(inputs.messages, inputs.dictionary)
    )


def emote_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive messages in a channel that consist of the same emote."""
    inputs = Inputs(spark, data_dir)
    return patterns.find_emote_combos(inputs.messages, inputs.dictionary)


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts in which several chatters paste the same text, with the emote hits each burst adds."""
    inputs = Inputs(spark, data_dir)
    return patterns.find_copy_paste_bursts(inputs.messages, inputs.dictionary)
