"""Emote recommendations for chatters, using item-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from emotally.functions.times import HOUR, MICROS_PER_SECOND
from emotally.operators.joins import (
    Lookup,
    get_shuffle_partitions,
    hint_sort_merge,
    skew_join,
)
from emotally.operators.messages import filter_known_senders
from emotally.operators.ranking import top_n_per_group
from emotally.operators.sequences import IndexedRows
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates

_EMOTES_PER_BASKET = 64
_USES_PER_BLOCK = 2**15
_BLOCKS_PER_TASK = 8
_EMOTES_PER_SHARD = 256


def get_uses_before_holdout(hits: DataFrame, holdout_seconds: int = HOUR) -> DataFrame:
    """Return the distinct (sender, emote) pairs seen before the last ``holdout_seconds`` of hits."""
    uses, stats = checkpoint_with_aggregates(
        hits.groupBy("sender", "emote").agg(
            F.min(unix_micros("ts")).alias("first"),
            F.max(unix_micros("ts")).alias("last"),
        ),
        cutoff=F.max("last") - holdout_seconds * MICROS_PER_SECOND,
    )
    return (
        filter_known_senders(uses)
        .filter(col("first") < stats["cutoff"])
        .select("sender", "emote")
    )


def suggest_emotes(uses: DataFrame, size: int = 5, smoothing: float = 50) -> DataFrame:
    """Recommend each sender's top ``size`` unused emotes, by co-occurrence with the ones they use.

    ``uses`` holds distinct (``sender``, ``emote``) pairs. The model is a sparse co-occurrence table, so it
    supports any number of emotes. Emotes with few users are smoothed towards overall popularity, with
    ``smoothing`` as the pseudo-count. Enough of the most popular emotes are added as candidates that the
    result is the same as scoring every emote for every sender.

    Senders are hashed into blocks, and emotes are sharded by popularity (the ``shelf`` column). Each block
    is scored against one shard at a time, so a task's score matrix does not grow with the number of
    senders or emotes.
    """
    uses, stats = checkpoint_with_aggregates(
        uses.select("sender", "emote"), count=count("*")
    )
    emote_order = uses.groupBy("emote").agg((-count("*")).alias("order"))
    popularity = Lookup.of(
        IndexedRows(emote_order, [], ["order", "emote"]).rows.select(
            col("emote").alias("other"),
            expr(f"index div {_EMOTES_PER_SHARD} AS shelf"),
            (-col("order") / stats["count"]).alias("popularity"),
        )
    )
    emotes_per_sender = Lookup.of(
        uses.groupBy("sender").agg(count("*").alias("breadth"))
    )
    weight = when(expr("emote = other"), float(smoothing)).otherwise(col("count"))
    cooccurrences = checkpoint(
        _count_cooccurrences(emotes_per_sender.join(uses, ["sender"])).withColumn(
            "count", weight
        )
    )
    totals = Lookup.of(cooccurrences.groupBy("emote").agg(expr("sum(count) total")))

    num_blocks = stats["count"] // _USES_PER_BLOCK + 1
    sender_profiles = Lookup.of(
        totals.join(uses, ["emote"])
        .groupBy("sender")
        .agg(
            F.sum(smoothing / col("total")).alias("leaning"),
            count("*").alias("breadth"),
        )
        .withColumn("block", pmod(xxhash64("sender"), lit(num_blocks)))
    )
    senders = collect_list(struct("sender", "leaning", "breadth")).alias("senders")
    candidates = collect_list(struct("other", "popularity", "affinity")).alias("offers")
    senders_by_emote = checkpoint(
        sender_profiles.join(uses, ["sender"]).groupBy("block", "emote").agg(senders)
    )
    candidates_by_emote = (
        totals.join(popularity.join(cooccurrences, ["other"]), ["emote"])
        .withColumn("affinity", expr("count / total"))
        .groupBy("emote", "shelf")
        .agg(candidates)
    )
    related = skew_join(senders_by_emote, candidates_by_emote, ["emote"])

    shards = (
        popularity.rows.dropna()
        .withColumn("affinity", lit(0.0))
        .groupBy("shelf")
        .agg(candidates)
    )
    top_shards = expr(
        f"explode(sequence(0, (breadth + {size - 1}) div {_EMOTES_PER_SHARD}))"
    )
    senders_by_shard = (
        sender_profiles.rows.withColumn("shelf", top_shards)
        .groupBy("block", "shelf")
        .agg(senders)
    )
    popular = popularity.derived(shards, growth=2).join_counts(
        senders_by_shard, "shelf"
    )
    return _select_top_candidates(
        related.unionByName(popular, allowMissingColumns=True), num_blocks, size
    )


def _select_top_candidates(
    candidates: DataFrame, num_blocks: int, size: int
) -> DataFrame:
    """Sum candidate scores over the emotes each sender uses and return the top ``size`` per sender.

    The cross product of ``senders`` and ``offers`` is scored one block and shard at a time. Only each
    sender's top candidates per shard are emitted as rows.
    """
    num_partitions = max(
        get_shuffle_partitions(candidates.sparkSession), num_blocks // _BLOCKS_PER_TASK
    )
    schema = candidates.selectExpr(
        "senders[0].sender sender", "offers[0].other emote", "0D score"
    ).schema
    scored = (
        candidates.repartition(num_partitions, "block", "shelf")
        .groupBy("block", "shelf")
        .applyInArrow(_make_shard_scorer(size), schema)
    )
    top_candidates = top_n_per_group(scored, ["sender"], [desc("score"), "emote"], size)
    return top_candidates.select("sender", "rank", "emote", "score")


def _make_shard_scorer(size: int) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF that scores one shard. It is self-contained, so workers do not need this package."""

    def factorize(
        lists: pa.ChunkedArray, key: str
    ) -> tuple[list[pa.Array], list[np.ndarray]]:
        """Return the fields of the distinct entries sorted by ``key``, and each list as indices into them."""
        entries = lists.combine_chunks().flatten()
        indices = (
            pc.rank(entries.field(key), tiebreaker="dense").to_numpy().astype(np.int64)
            - 1
        )
        first_indices = np.unique(indices, return_index=True)[1]
        end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
        return entries.take(first_indices).flatten(), np.split(
            indices, end_offsets[:-1]
        )

    def score_shard(table: pa.Table) -> pa.Table:
        (senders, prior_weights, emote_counts), sender_indices = factorize(
            table["senders"], "sender"
        )
        (candidates, popularity, _), candidate_indices = factorize(
            table["offers"], "other"
        )
        used_indices = pc.index_in(table["emote"], candidates).to_pylist()
        score_sums = np.zeros((len(senders), len(candidates)))
        for row_idx, col_idx, entries, used_idx in zip(
            sender_indices,
            candidate_indices,
            table["offers"],
            used_indices,
            strict=True,
        ):
            affinity = np.bincount(
                col_idx, entries.values.field("affinity").to_numpy(), len(candidates)
            )
            if used_idx is not None:
                affinity[used_idx] = -np.inf
            row_idx, occurrences = np.unique(row_idx, return_counts=True)
            score_sums[row_idx] += np.outer(occurrences, affinity)
        score_sums += np.outer(prior_weights, popularity)
        scores = (
            np.floor(score_sums / emote_counts.to_numpy()[:, None] * 1e12 + 0.5) / 1e12
        )

        # argmax returns the first maximum, so ties go to the smallest code.
        remaining = scores.copy()
        for _ in range(min(size, len(candidates))):
            remaining[np.arange(len(senders)), remaining.argmax(axis=1)] = -np.inf
        row_idx, col_idx = np.nonzero(remaining != scores)
        columns = [
            senders.take(row_idx),
            candidates.take(col_idx),
            pa.array(scores[row_idx, col_idx]),
        ]
        return pa.table(columns, names=["sender", "emote", "score"])

    return score_shard


def _count_cooccurrences(uses: DataFrame) -> DataFrame:
    """Count the senders who use both ``emote`` and ``other``, including self-pairs.

    To avoid skew, the emotes of a sender who uses very many, such as a bot, are hashed into several baskets,
    and each pair of baskets gets its own join key. This spreads the work across tasks without losing pairs.
    """
    num_baskets = ceil(col("breadth") / _EMOTES_PER_BASKET)
    baskets = (
        uses.groupBy(
            "sender",
            "breadth",
            pmod(xxhash64("sender", "emote"), num_baskets).alias("basket"),
        )
        .agg(collect_list("emote").alias("emotes"))
        .select(
            "sender",
            "emotes",
            "basket",
            explode(sequence(lit(0).cast("long"), num_baskets - 1)),
        )
    )
    join_keys = ["sender", "a", "b"]
    num_partitions = get_shuffle_partitions(uses.sparkSession)
    left = baskets.toDF("sender", "emotes", "a", "b").repartition(
        num_partitions, *join_keys
    )
    right = baskets.toDF("sender", "others", "b", "a").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(hint_sort_merge(right), join_keys)
        .select("others", explode("emotes").alias("emote"))
        .select("emote", explode("others").alias("other"))
        .groupBy("emote", "other")
        .count()
    )
