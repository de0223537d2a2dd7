"""Queries that compare channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.analytics import channels
from emotally.plans.inputs import Inputs


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly chat metrics per channel: volume, chatters, emote density and emote variety."""
    inputs = Inputs(spark, data_dir)
    return channels.compute_hourly_activity(inputs.messages, inputs.dictionary)


def top_channels_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 channels by reported viewer count in each ten-minute window."""
    return channels.get_top_channels_by_viewers(Inputs(spark, data_dir).listings)


def channel_viewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak, median and total viewer count for each listed channel."""
    return channels.summarize_viewers(Inputs(spark, data_dir).listings)


def emotes_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly emote usage per thousand viewers for each listed channel."""
    inputs = Inputs(spark, data_dir)
    return channels.compute_hits_per_viewer(inputs.hits, inputs.listings)


def category_emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emotes by the channel's category as of the message timestamp."""
    inputs = Inputs(spark, data_dir)
    return channels.count_hits_by_category(inputs.hits, inputs.listings)
