"""Document quality scoring from text statistics, using kernel ridge regression with isotonic calibration.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007), so training needs only fixed-size aggregates over the labelled rows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from emotally.llm.arrays import is_first_occurrence, lists, records
from emotally.llm.calibration import fit_isotonic
from emotally.llm.frames import (
    resolve_majority_labels,
    sum_over_partitions,
    with_fields,
)
from emotally.llm.text_counts import TextCounts
from emotally.llm.texts import (
    TextBatch,
    build_byte_mask,
    factorize_per_row,
    map_text_batches,
)
from emotally.operators.joins import Lookup
from emotally.storage.scratch import materialize_to_parquet

N_STATISTICS = 14

_CHARACTER_CLASSES = [
    build_byte_mask(members.encode())
    for members in (string.ascii_uppercase, string.digits, ".,;:", "!?")
]
_FOLDS = 5
_BINS_PER_UNIT = 256
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel over standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample ``n_features`` features for a kernel with the per-statistic length scales in ``scales``."""
        directions = np.random.default_rng(seed).normal(
            size=(len(centre), n_features // 2)
        )
        return cls(centre, directions / scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class KernelModel:
    """Ridge weights over Fourier features, with a calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.rates
        ).clip(0, 1)


def train_kernel_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> KernelModel:
    """Fit the model on all labelled documents.

    ``bandwidth`` is the kernel width in standard deviations. Each partition accumulates the normal
    equations for five folds. Cross-validation gives every row an out-of-fold score, and the calibration
    is fitted to a histogram of those scores. Duplicate texts are assigned to the same fold. Null labels
    are ignored; with a single class every score equals that class, and with no labels it is 0.5.
    """
    label_lookup = Lookup.of(resolve_majority_labels(labels, label))
    doc_statistics = label_lookup.prefilter(
        docs.select("doc_id", "text"), "doc_id"
    ).select(
        "doc_id",
        pmod(xxhash64("text"), lit(_FOLDS)).alias("fold"),
        map_text_batches(_compute_statistics_array, "array<double>").alias(
            "statistics"
        ),
    )
    examples = materialize_to_parquet(
        label_lookup.join(doc_statistics, ["doc_id"], salted=False).drop("doc_id")
    )

    statistic_cols = [col("statistics")[i] for i in range(N_STATISTICS)]
    label_mean, means, stddevs = examples.agg(
        avg("label"),
        array(*map(avg, statistic_cols)),
        array(*map(stddev_pop, statistic_cols)),
    ).first()
    if label_mean is None:
        dummy_features = FourierFeatures.draw(
            np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 2, seed
        )
        return KernelModel(dummy_features, np.zeros(2), np.zeros(1), np.full(1, 0.5))
    scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    features = FourierFeatures.draw(np.array(means), scales, n_features, seed)

    fold_equations = _compute_normal_equations(examples, features, label_mean)
    total = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [_solve_ridge(total - held_out, penalty) for held_out in fold_equations]
    )
    return KernelModel(
        features,
        _solve_ridge(total, penalty),
        *_calibrate(examples, features, cv_weights),
    )


def score_quality(
    docs: DataFrame, model: KernelModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column: 1 if ``score >= threshold``, else 0.

    The score depends only on the text, which is never truncated, so identical texts and duplicate rows
    get the same score. A null text is scored as an empty string. Empty input returns no rows. Existing
    columns with the same name as an output column are overwritten.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        scores = model.probabilities(compute_document_statistics(texts)).round(12)
        return records(score=scores, predicted=(scores >= threshold).astype(np.int32))

    return with_fields(
        docs, map_text_batches(score_batch, "score double, predicted int")
    )


def compute_document_statistics(texts: TextBatch) -> np.ndarray:
    """Compute ``N_STATISTICS`` length, character and repetition statistics for each text."""
    counts = TextCounts.of(texts)
    words = counts.words
    n_lines = counts.byte_counts[:, ord("\n")] + 1
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts.word_chars(), 1)
    word_ids = factorize_per_row(counts.word_hashes, words.counts)
    byte_freqs = counts.byte_counts / np.maximum(
        counts.byte_counts.sum(axis=1, keepdims=True), 1
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log(n_chars / n_words),
            np.log1p(words.counts / n_lines),
            -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            counts.n_symbols() / n_chars,
            *(counts.n_bytes(mask) / n_chars for mask in _CHARACTER_CLASSES),
            words.count_where(words.ends - words.starts == 1) / n_words,
            words.count_where(is_first_occurrence(word_ids)) / n_words,
            words.count_where(np.diff(word_ids, prepend=-1) == 0) / n_words,
            counts.n_repeat_words() / n_words,
            counts.n_dup_lines() / n_lines,
        ]
    )


def _compute_statistics_array(texts: TextBatch) -> pa.Array:
    return lists(
        N_STATISTICS * np.arange(len(texts) + 1),
        compute_document_statistics(texts).reshape(-1),
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, label_mean: float
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold, where ``y`` is the centred label."""
    n_features = 2 * features.frequencies.shape[1]

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        statistics = _to_matrix(batch["statistics"])
        folds = batch["fold"].to_numpy()
        for fold in range(_FOLDS):
            z = features(statistics[folds == fold])
            sums[fold] += z.T @ np.column_stack(
                [z, batch["label"].to_numpy()[folds == fold] - label_mean]
            )

    return sum_over_partitions(
        examples, accumulate, (_FOLDS, n_features, n_features + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = features(_to_matrix(statistics)) @ cv_weights.T
        return pa.array(scores[np.arange(len(folds)), folds.to_numpy()].clip(-2, 2))

    scored = examples.withColumn(
        "score", arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    )
    bins = scored.groupBy(floor(col("score") * _BINS_PER_UNIT)).agg(
        avg("score"), avg("label"), count("*")
    )
    _, scores, positive_rates, weights = np.array(sorted(bins.collect())).T
    return fit_isotonic(scores, positive_rates, weights)
