"""Weighted source mixing, using hash thresholds computed from histograms to avoid sorting the corpus.

Every document gets a deterministic 60-bit sampling hash (the ``ticket`` column). Each source is repeated
for whole epochs, and the rest of its target is filled by the documents whose hashes are below a threshold.
Samples are nested: for a given seed, a mix with smaller targets is a subset of any mix with larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from emotally.llm.texts import TextBatch, map_text_batches
from emotally.operators.joins import Lookup, fresh_name
from emotally.operators.sequences import IndexedRows
from emotally.storage.scratch import checkpoint_with_aggregates, materialize_to_parquet

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the documents, their word counts, and each source's target, epochs and threshold."""

    docs: DataFrame
    sizes: DataFrame
    quotas: Lookup
    seed: int

    def report(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its ``source_size`` and ``target``."""
        planned = self.quotas.join(self.sizes, ["group"])
        planned = planned.withColumn(
            "copies", _count_copies(col("quota"), col("ticket"))
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return planned.select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            sampled_words,
            "group.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, one row per copy, with copies numbered from 1 in ``epoch``."""
        group_col = fresh_name("group")
        quota_col = fresh_name("quota")
        quotas = self.quotas.derived(self.quotas.rows.toDF(group_col, quota_col))
        planned = quotas.join(
            self.docs.withColumn(group_col, _null_safe_source_key()), [group_col]
        )
        copies = _count_copies(col(quota_col), _sampling_hash(self.seed))
        epochs = when(copies > 0, sequence(lit(1), copies.cast("int")))
        return planned.withColumn("epoch", explode(epochs)).drop(group_col, quota_col)


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a weight column for ``plan_mix`` from a mapping of source names to weights."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default_weight)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a weight column for ``plan_mix``, round-robin over sources in code point order, nulls last."""
    return lit([float(weight) for weight in weights])[col("index") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, allocated across sources by ``weight``.

    ``weight`` is evaluated on one row per ``source``, with its ``source_size`` in words and its zero-based
    ``index`` in code point order, nulls last. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed to the other sources. Any number of sources is supported. The sampled
    word count differs from a target by at most half the size of the document at its threshold, and
    results are deterministic.

    A null source is treated as a regular source, and a null text has size 0. A source without words or
    without a positive weight contributes nothing. Rows with the same ``doc_id`` and ``text`` are counted
    separately but share a hash, so they are sampled equally often. Long texts are never truncated. An
    empty table yields an empty mix. ``Mix.documents`` preserves other columns, but overwrites ``epoch``.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("A mix needs a share of 0 or more and at least one epoch.")
    sizes = materialize_to_parquet(
        docs.select(
            "doc_id",
            _null_safe_source_key().alias("group"),
            _sampling_hash(seed).alias("ticket"),
            map_text_batches(_count_words, "long").alias("size"),
        )
    )
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "group.source")
    )
    indexed = IndexedRows(
        sources.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
    ).rows
    weighted = materialize_to_parquet(
        indexed.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    return Mix(
        docs,
        sizes,
        _compute_quotas(sizes, _with_targets(weighted, share, max_epochs)),
        seed,
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, so uncapped sources absorb the remaining budget."""
    cap = (col("source_size") * max_epochs).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_quotas(sizes: DataFrame, targets: DataFrame) -> Lookup:
    """Compute each source's epochs and hash threshold, resolving ``_BITS_PER_LEVEL`` bits per iteration.

    While a source is unresolved (``open``), all hashes below its ``threshold`` are sampled, and the
    remaining words (``missing``) must come from the hash bucket that starts at the threshold.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - epochs * col("source_size")
    quota = struct(
        "source_size", "target", epochs.alias("epochs"), expr("0L AS threshold")
    )
    state = targets.select(
        "group", quota.alias("quota"), remaining_words.alias("missing")
    )
    state = state.withColumn("open", col("missing") > 0)
    for bits in range(_SAMPLING_HASH_BITS, 0, -_BITS_PER_LEVEL):
        state, metrics = checkpoint_with_aggregates(state, open=count_if("open"))
        if not metrics["open"]:
            break
        state = state.filter("NOT open").unionByName(
            _refine_thresholds(sizes, Lookup.of(state.filter("open")), bits)
        )
    return Lookup.of(state.select("group", "quota"))


def _refine_thresholds(sizes: DataFrame, sources: Lookup, bits: int) -> DataFrame:
    """Split each source's boundary bucket of ``2 ** bits`` hashes and select the new boundary bucket."""
    sub_bucket_bits = bits - _BITS_PER_LEVEL
    in_bucket = shiftright("ticket", bits) == shiftright("quota.threshold", bits)
    sub_bucket_start = shiftleft(shiftright("ticket", sub_bucket_bits), sub_bucket_bits)
    histogram = (
        sources.join(sizes.filter("size > 0"), ["group"], condition=in_bucket)
        .groupBy("group", "quota", "missing", sub_bucket_start.alias("start"))
        .agg(
            F.sum("size").alias("words"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("group").orderBy("start")
    ) - col("words")
    remaining = histogram.withColumn("missing", col("missing") - preceding_words)
    boundary = remaining.filter("0 < missing AND missing <= words")
    # A bucket with a single hash cannot be split. Include it if that brings the source closer to its target.
    threshold = expr("if(lowest < highest, start, lowest + int(2 * missing >= words))")
    quota = col("quota").withField("threshold", threshold)
    return boundary.select(
        "group", quota.alias("quota"), "missing", expr("lowest < highest AS open")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _count_copies(quota: Column, sampling_hash: Column) -> Column:
    return quota["epochs"] + (sampling_hash < quota["threshold"]).cast("long")


def _count_words(texts: TextBatch) -> pa.Array:
    return pa.array(texts.words().counts)
