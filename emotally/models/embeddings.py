"""Emote embeddings learned from co-occurrence with context words."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    log,
    nullif,
    posexplode,
    posexplode_outer,
    transform,
    zip_with,
)

from emotally.functions.text import tokens
from emotally.operators.counts import sum_by_key, join_totals
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.storage.scratch import checkpoint, checkpoint_with_aggregates

DIMENSIONS = 32

_CONTEXT_SMOOTHING = 0.75
_MIN_PMI = 1e-3
_EPSILON = 1e-12


def count_context_words(
    messages: DataFrame, catalog: Lookup, window_size: int = 2
) -> DataFrame:
    """Count the occurrences of other words within ``window_size`` tokens of each catalog emote.

    Positions that are out of bounds or hold the same emote count under a null ``context``, so every emote
    in use has a row.
    """
    tokenized = messages.select(tokens("message").alias("words"))
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "emote"))
    candidates = catalog.prefilter(exploded, "emote")
    context_words = [
        get("words", col("place") + offset)
        for offset in range(-window_size, window_size + 1)
        if offset
    ]
    counts = (
        candidates.select("emote", explode(array(*context_words)).alias("context"))
        .groupBy("emote", nullif("context", "emote").alias("context"))
        .count()
    )
    return catalog.join_counts(counts, "emote").select("emote", "context", "count")


def embed_emotes(
    counts: DataFrame, damping: float = 5.0, num_iterations: int = 3
) -> DataFrame:
    """Compute a unit ``vector`` and ``support`` (total context count) per emote in ``count_context_words``.

    The embeddings are the leading singular vectors of the emote-context positive pointwise mutual
    information (PPMI) matrix, computed by subspace iteration using joins on the sparse matrix.
    Unlike word2vec, this never needs the full vocabulary, many millions of words, on one machine. Emotes
    and words with about ``damping`` occurrences or fewer are uninformative, so they are downweighted but
    never dropped. The vector is null only for an emote that never co-occurs with another word.
    """
    counts = checkpoint(counts)
    ppmi = checkpoint(_compute_ppmi(counts.filter("context IS NOT NULL"), damping))
    signs = array(
        *(
            expr(f"getbit(xxhash64(context), {axis}) * 2 - 1")
            for axis in range(DIMENSIONS)
        )
    )
    emote_vectors = Lookup.of(
        _sum_weighted_vectors(ppmi.withColumn("vector", signs), "emote")
    )
    for _ in range(num_iterations):
        orthonormal = emote_vectors.derived(
            _rescale_principal_axes(emote_vectors.rows, power=0)
        )
        context_vectors = Lookup.of(
            _sum_weighted_vectors(orthonormal.join(ppmi, ["emote"]), "context")
        )
        emote_vectors = Lookup.of(
            _sum_weighted_vectors(context_vectors.join(ppmi, ["context"]), "emote")
        )
    # An iteration scales each axis by s**2, where s is its singular value, but the embeddings need sqrt(s).
    unit_vectors = (
        checkpoint(_rescale_principal_axes(emote_vectors.rows, power=0.25))
        .withColumn(
            "length", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        )
        .filter("length > 0")
        .selectExpr("emote", "transform(vector, x -> x / length) AS vector")
    )
    support = counts.groupBy("emote").agg(
        expr("sum(if(context IS NULL, 0, count)) AS support")
    )
    return support.join(hint_sort_merge(unit_vectors), "emote", "left")


def _compute_ppmi(counts: DataFrame, damping: float) -> DataFrame:
    """Compute the damped PPMI of each ``emote`` and ``context`` pair as ``weight``."""
    word_totals, stats = checkpoint_with_aggregates(
        sum_by_key(["context"], "count")(counts),
        smoothed=F.sum(F.pow("count", _CONTEXT_SMOOTHING)),
    )
    with_totals = join_totals(
        join_totals(counts, word_totals, "word_total"),
        sum_by_key(["emote"], "count")(counts),
    )
    expected_count = (
        col("emote_total")
        * F.pow("word_total", _CONTEXT_SMOOTHING)
        / lit(stats["smoothed"])
    )
    ppmi = greatest(log(col("count") / expected_count), lit(_MIN_PMI))
    emote_weight, word_weight = (
        1 / (1 + F.pow(damping / col(name), 2))
        for name in ("emote_total", "word_total")
    )
    return with_totals.select(
        "emote", "context", (ppmi * emote_weight * word_weight).alias("weight")
    )


def _sum_weighted_vectors(df: DataFrame, key: str) -> DataFrame:
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(DIMENSIONS))
    return df.groupBy(key).agg(expr(f"array({sums}) AS vector"))


def _rescale_principal_axes(vectors: DataFrame, power: float) -> DataFrame:
    """Project the vectors onto their principal axes and raise each singular value to ``power``."""
    entries = vectors.select("vector", posexplode("vector").alias("axis", "weight"))
    gram_matrix = np.zeros((DIMENSIONS, DIMENSIONS))
    for axis, row in _sum_weighted_vectors(entries, "axis").collect():
        gram_matrix[axis] = row
    eigenvalues, axes = np.linalg.eigh(gram_matrix)
    is_nonzero = eigenvalues > _EPSILON * eigenvalues.max()
    scales = np.power(
        eigenvalues, (power - 1) / 2, out=np.zeros(DIMENSIONS), where=is_nonzero
    )
    scaled_axes = from_json(
        lit(json.dumps((axes * scales).T[::-1].tolist())), "array<array<double>>"
    )
    return vectors.withColumn("vector", transform(scaled_axes, _dot_product))


def _dot_product(other: Column) -> Column:
    return aggregate(
        zip_with("vector", other, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def find_similar_emotes(
    embeddings: DataFrame, emote: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` emotes most similar to ``emote``, with their ``cosine`` similarity."""
    embeddings = embeddings.filter("vector IS NOT NULL")
    query_row = embeddings.filter(col("emote") == emote).select("vector").first()
    if query_row is None:
        raise KeyError(f"There is no vector for {emote!r}.")
    cosine = _dot_product(lit(query_row.vector)).alias("cosine")
    candidates = embeddings.filter(col("emote") != emote).select("emote", cosine)
    return candidates.orderBy(desc("cosine"), "emote").limit(top_n)
