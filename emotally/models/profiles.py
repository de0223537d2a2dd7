"""Nearest-neighbour search and clustering of channels by emote usage."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from emotally.models.features import EmoteIndexer
from emotally.operators.counts import channel_counts
from emotally.operators.joins import Lookup
from emotally.operators.ranking import top_n_per_group
from emotally.operators.sequences import IndexedRows
from emotally.storage.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    empty_dataframe,
)

MIN_HITS = 20
CLUSTERS_SCHEMA = "channel string, hits bigint, cluster int, distance double"

_DRAWS_PER_ORDERING = 3
_DISTANCE_TOLERANCE = 1e-12


def get_active_channel_counts(hits: DataFrame, min_hits: int) -> DataFrame:
    """Return the emote counts of channels with at least ``min_hits``, with each channel's total ``hits``."""
    total_hits = F.sum("count").over(Window.partitionBy("channel"))
    return (
        channel_counts(hits)
        .withColumn("hits", total_hits)
        .filter(col("hits") >= min_hits)
    )


def find_nearest_channels(
    hits: DataFrame,
    size: int = 5,
    min_hits: int = MIN_HITS,
    block: int = 64,
    num_orderings: int = 8,
) -> DataFrame:
    """Find ``size`` approximate nearest neighbours per active channel, with exact ``cosine`` similarity.

    Channels are sorted by a locality-sensitive hashing (LSH) key and compared only within blocks of about
    ``block`` consecutive rows, so the cost is linear in the number of channels however many are similar.
    Several independent orderings reduce the chance of missing a close neighbour.
    """
    if block <= size:
        raise ValueError("A block must hold more channels than the neighbours wanted.")
    emote_counts = collect_list(struct("emote", "count")).alias("mix")
    profiles = Lookup.of(
        get_active_channel_counts(hits, min_hits).groupBy("channel").agg(emote_counts)
    )
    sort_keys = profiles.rows.select(
        "channel",
        posexplode(_build_lsh_sort_keys(num_orderings)).alias("ordering", "key"),
    )
    # Every ordering has all channels and a whole number of blocks, so no block spans two orderings.
    block_id = expr(
        f"index * {max(profiles.count // block, 1)} div {max(profiles.count, 1)} AS cell"
    )
    assignments = IndexedRows(
        checkpoint(sort_keys), ["ordering"], ["key", "channel"]
    ).rows.select("channel", block_id)
    block_neighbours = (
        profiles.join(assignments, ["channel"], salted=False)
        .select("cell", "channel", "mix.emote", "mix.count")
        .groupBy("cell")
        .applyInArrow(
            _make_block_search(size), "channel string, neighbour string, cosine double"
        )
    )
    candidates = block_neighbours.groupBy("channel", "neighbour").agg(
        F.max("cosine").alias("cosine")
    )
    return top_n_per_group(candidates, ["channel"], [desc("cosine"), "neighbour"], size)


def _build_lsh_sort_keys(num_orderings: int) -> Column:
    """Build a weighted MinHash signature per ordering by sampling emotes in proportion to squared count.

    All channels share the same random numbers, so similar profiles tend to sample the same emotes.
    """
    uniform = (
        "(pmod(xxhash64(ordering, draw, used.emote), 4294967296) + 0.5D) / 4294967296"
    )
    weighted_hash = (
        f"struct(-ln({uniform}) / used.count / used.count, used.emote AS emote)"
    )
    sampled_emote = f"array_min(transform(mix, used -> {weighted_hash})).emote"
    signature = (
        f"transform(sequence(1, {_DRAWS_PER_ORDERING}), draw -> {sampled_emote})"
    )
    return expr(f"transform(sequence(1, {num_orderings}), ordering -> {signature})")


def _make_block_search(size: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-block neighbour search UDF. It is self-contained, so workers don't need this package."""

    def search_block(table: pa.Table) -> pa.Table:
        _, channels, emotes, counts = (
            column.combine_chunks() for column in table.columns
        )
        encoded_emotes = emotes.flatten().dictionary_encode()
        row_idx = np.repeat(np.arange(len(table)), emotes.value_lengths().to_numpy())
        matrix = np.zeros((len(table), len(encoded_emotes.dictionary)))
        matrix[row_idx, encoded_emotes.indices.to_numpy()] = counts.flatten().to_numpy()
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = np.minimum(matrix @ matrix.T, 1.0)
        np.fill_diagonal(cosines, -1.0)

        num_neighbours = min(size, len(table) - 1)
        query_idx = np.repeat(np.arange(len(table)), num_neighbours)
        neighbour_idx = np.argpartition(-cosines, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        pairs = [
            channels.take(query_idx),
            channels.take(neighbour_idx),
            pa.array(cosines[query_idx, neighbour_idx]),
        ]
        return pa.table(pairs, names=["channel", "neighbour", "cosine"])

    return search_block


def cluster_channels(
    hits: DataFrame, num_clusters: int = 8, min_hits: int = MIN_HITS, seed: int = 0
) -> DataFrame:
    """Cluster the active channels with k-means and add each channel's ``distance`` to its centroid.

    A profile holds the square roots of a channel's emote shares, so that a few globally popular emotes
    do not dominate. No cluster is left empty as long as there are enough distinct profiles.
    """
    counts = checkpoint(get_active_channel_counts(hits, min_hits))
    indexer = EmoteIndexer(counts)
    if not indexer.size:
        return empty_dataframe(hits.sparkSession, CLUSTERS_SCHEMA)
    profiles = indexer.vectors(counts, ["channel", "hits"], "sqrt(count / hits)")
    estimator = KMeans(
        k=num_clusters, predictionCol="cluster", seed=seed, maxIter=50, tol=2e-3
    )
    assignments = estimator.fit(profiles).transform(profiles)
    while True:
        distances, used_clusters = _compute_centroid_distances(assignments)
        empty_clusters = sorted(set(range(num_clusters)) - used_clusters)
        candidates = distances.filter(col("distance") > _DISTANCE_TOLERANCE).orderBy(
            desc("distance")
        )
        farthest = candidates.select("profile_id").take(1) if empty_clusters else []
        if not farthest:
            return distances.select("channel", "hits", "cluster", "distance")
        new_cluster = when(
            col("profile_id") == farthest[0].profile_id, empty_clusters[0]
        )
        assignments = distances.withColumn(
            "cluster", new_cluster.otherwise(col("cluster"))
        )


def _compute_centroid_distances(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return each row's distance to its recomputed centroid, and the IDs of the non-empty clusters."""
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    centroids = Lookup.of(assignments.groupBy("cluster").agg(centroid))
    squared_distance = "aggregate(zip_with(point, mean, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)"
    distances, stats = checkpoint_with_aggregates(
        centroids.join(assignments, ["cluster"])
        .withColumn("point", vector_to_array(col("features")))
        .withColumns(
            {"distance": sqrt(expr(squared_distance)), "profile_id": xxhash64("point")}
        )
        .drop("point", "mean"),
        used=collect_set("cluster"),
    )
    return distances, set(stats["used"])
