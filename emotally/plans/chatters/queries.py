"""Queries on sender behaviour and audience overlap between channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emotally.analytics import audience, chatters
from emotally.plans.inputs import Inputs


def chatter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's reach, top emote and peak message rate, to help detect bots and flooding."""
    inputs = Inputs(spark, data_dir)
    return chatters.build_sender_profiles(inputs.messages, inputs.dictionary)


def flood_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw emote counts alongside counts capped at one use per sender per minute."""
    return chatters.compute_flood_adjusted_counts(Inputs(spark, data_dir).hits)


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's new chatters who are still active one, two or more hours later."""
    return chatters.compute_cohort_retention(Inputs(spark, data_dir).messages)


def chatter_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chatter transitions from one channel to another within 30 minutes."""
    return chatters.moves(Inputs(spark, data_dir).messages)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap for channel pairs that share at least five chatters."""
    return audience.compute_audience_overlap(
        audience.get_channel_senders(Inputs(spark, data_dir).messages)
    )


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of channels linked by shared chatters."""
    return audience.find_communities(
        audience.get_channel_senders(Inputs(spark, data_dir).messages)
    )


def channel_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by PageRank over chatter transitions."""
    return audience.compute_channel_pagerank(
        chatters.moves(Inputs(spark, data_dir).messages)
    )
