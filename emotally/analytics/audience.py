"""Graph analytics on channels connected by shared chatters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from emotally.operators.graphs import connected_components, page_rank
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.operators.messages import filter_known_senders
from emotally.operators.overlap import find_overlapping_sets
from emotally.storage.scratch import checkpoint


def get_channel_senders(messages: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``channel`` and ``sender``. The sender may be null."""
    return checkpoint(messages.select("channel", "sender").distinct())


def compute_audience_overlap(
    channel_senders: DataFrame, min_shared: int = 5, min_jaccard: float = 0.0
) -> DataFrame:
    """Find channel pairs that share at least ``min_shared`` senders in ``get_channel_senders`` output."""
    sender_sets = filter_known_senders(channel_senders).selectExpr(
        "channel AS set_id", "sender AS item"
    )
    return find_overlapping_sets(
        sender_sets, min_shared, min_jaccard=min_jaccard
    ).selectExpr(
        "a AS channel_a",
        "b AS channel_b",
        "shared",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def find_communities(
    channel_senders: DataFrame, min_shared: int = 5, min_jaccard: float = 0.05
) -> DataFrame:
    """Find connected components of the audience overlap graph, each labelled by its minimum channel name."""
    edges = compute_audience_overlap(channel_senders, min_shared, min_jaccard)
    components = connected_components(
        edges.selectExpr("channel_a AS a", "channel_b AS b")
    )
    channels = checkpoint(
        channel_senders.select("channel")
        .distinct()
        .join(
            hint_sort_merge(components.withColumnRenamed("node", "channel")),
            "channel",
            "left",
        )
        .withColumn("component", coalesce("component", "channel"))
    )
    communities = channels.groupBy("component").agg(
        F.min("channel").alias("community"), count("*").alias("size")
    )
    return Lookup.of(communities).join(channels, ["component"]).drop("component")


def compute_channel_pagerank(
    transitions: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's PageRank in the weighted graph of chatter transitions between channels."""
    edges = transitions.selectExpr(
        "from_channel AS source", "to_channel AS target", "moves AS weight"
    )
    return page_rank(edges, damping).withColumnRenamed("node", "channel")
