"""Exact set similarity join based on intersection size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from emotally.operators.joins import Lookup, hint_sort_merge, skew_join
from emotally.operators.ranking import top_n_per_group
from emotally.storage.scratch import checkpoint

WIDE_ITEM_SETS = 32
TILE_SETS = 256

_MAX_DEFERRED_ITEMS = 64


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    frequency_threshold: int = WIDE_ITEM_SETS,
    bucket_size: int = TILE_SETS,
    min_jaccard: float = 0.0,
) -> DataFrame:
    """Return the set pairs ``a < b`` that meet ``min_shared`` and ``min_jaccard``, with their sizes.

    ``memberships`` holds distinct rows of ``set_id`` and ``item``. A plain self-join on ``item`` grows
    quadratically with item frequency, so this uses prefix filtering. Given its size, each set needs a
    minimum overlap of k items. It defers up to k - 1 of the items that occur in more than
    ``frequency_threshold`` sets, most frequent first. A qualifying pair still matches on its rarest
    shared item, which neither set defers. Only matching pairs of compatible sizes become candidates,
    and their deferred items are counted afterwards.

    ``frequency_threshold`` and ``bucket_size`` affect performance only, never the result.
    """
    set_sizes = Lookup.of(memberships.groupBy("set_id").agg(count("*").alias("size")))
    item_frequencies = (
        memberships.groupBy("item").agg(count("*").alias("reach")).filter("reach > 1")
    )
    shared_items = checkpoint(
        skew_join(set_sizes.join(memberships, ["set_id"]), item_frequencies, ["item"])
    )
    frequent_items = shared_items.filter(col("reach") > frequency_threshold)
    top_items = top_n_per_group(
        frequent_items,
        ["set_id"],
        [desc("reach"), "item"],
        max(min_shared - 1, _MAX_DEFERRED_ITEMS),
    )
    deferred_items = checkpoint(
        top_items.filter(
            (col("rank") < min_shared) | (expr("rank / size") < min_jaccard)
        )
    )
    frequent_prefix_items = frequent_items.join(
        hint_sort_merge(deferred_items), ["set_id", "item"], "left_anti"
    )
    prefix_items = shared_items.filter(col("reach") <= frequency_threshold).unionByName(
        frequent_prefix_items
    )

    set_lookup = Lookup.of(
        set_sizes.rows.join(
            hint_sort_merge(deferred_items.groupBy("set_id").agg(collect_list("item"))),
            "set_id",
            "left",
        )
        .toDF("set_id", "size", "aside")
        .withColumn("aside", coalesce("aside", array()))
    )
    candidates = _count_pairs(prefix_items, bucket_size, min_jaccard)
    for side in "ab":
        side_lookup = set_lookup.derived(
            set_lookup.rows.toDF(side, f"size_{side}", f"aside_{side}")
        )
        candidates = side_lookup.join(candidates, [side])
    # One set's deferred items include every shared item the other deferred, so the longer list gives the bound.
    max_shared = col("shared") + greatest(size("aside_a"), size("aside_b"))
    overlaps = _add_deferred_items(
        checkpoint(candidates.filter(max_shared >= min_shared)), frequent_prefix_items
    )
    jaccard = expr("shared / (size_a + size_b - shared)")
    return overlaps.filter((col("shared") >= min_shared) & (jaccard >= min_jaccard))


def _count_pairs(
    prefix_items: DataFrame, bucket_size: int, min_jaccard: float
) -> DataFrame:
    """Count shared prefix items per pair. An item's sets are hashed into buckets of about ``bucket_size``,
    and each bucket pair gets its own join key, which spreads a frequent item across tasks.
    """
    num_buckets = ceil(col("reach") / bucket_size)
    bucketed = prefix_items.select(
        "item",
        "set_id",
        "size",
        pmod(xxhash64("set_id"), num_buckets),
        explode(sequence(lit(0).cast("long"), num_buckets - 1)),
    )
    left = bucketed.toDF("item", "a", "size_a", "group_a", "group_b")
    right = bucketed.toDF("item", "b", "size_b", "group_b", "group_a")
    pairs = left.join(hint_sort_merge(right), ["item", "group_a", "group_b"]).filter(
        "a < b"
    )
    sizes_compatible = (
        expr("least(size_a, size_b) / greatest(size_a, size_b)") >= min_jaccard
    )
    return (
        pairs.filter(sizes_compatible).groupBy("a", "b").agg(count("*").alias("shared"))
    )


def _add_deferred_items(
    pairs: DataFrame, frequent_prefix_items: DataFrame
) -> DataFrame:
    """Add the shared items deferred by one or both sets to each pair's ``shared`` count."""
    pair_columns = ["a", "b", "size_a", "size_b"]
    partial_counts = pairs.selectExpr(
        *pair_columns, "shared + size(array_intersect(aside_a, aside_b)) AS shared"
    )
    for side, other_side in ("ab", "ba"):
        deferred_item = explode(
            array_except(f"aside_{side}", f"aside_{other_side}")
        ).alias("item")
        probes = pairs.select(
            *pair_columns, col(other_side).alias("set_id"), deferred_item
        )
        matches = probes.join(
            hint_sort_merge(frequent_prefix_items), ["set_id", "item"], "left_semi"
        )
        partial_counts = partial_counts.union(matches.selectExpr(*pair_columns, "1"))
    return partial_counts.groupBy(*pair_columns).agg(F.sum("shared").alias("shared"))
