"""Document quality filtering with exact base rules and a calibrated n-gram classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, pmod, xxhash64

from emotally.llm.arrays import lists, mix, records
from emotally.llm.calibration import fit_platt, sigmoid
from emotally.llm.frames import resolve_majority_labels, with_fields
from emotally.llm.text_counts import TextCounts
from emotally.llm.texts import TextBatch, map_text_batches
from emotally.operators.joins import Lookup, hint_sort_merge
from emotally.storage.scratch import cached

BUCKET_BITS = 16

_CHAR_NGRAM_SIZE = 3
_CALIBRATION_FOLDS = 4
_ROWS_PER_TASK = 2000
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression over hashed word and character n-grams."""

    weights: np.ndarray
    bias: float

    def margins(self, counts: TextCounts) -> np.ndarray:
        """Return each text's log odds of the positive (good quality) class."""
        rows, buckets, values = _extract_features(counts)
        return self.bias + np.bincount(
            rows, values * self.weights[buckets], len(counts.texts)
        )


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    l2_penalty: float = 0.02,
    max_iter: int = 30,
) -> NgramModel:
    """Fit the classifier on the full texts of at most ``max_examples`` labelled documents.

    The documents with the smallest ``doc_id`` hashes are sampled. Three quarters are used for training,
    with ``l2_penalty`` applied to the summed loss; the rest are held out for calibration by Platt scaling.
    Null labels are ignored. If either class is missing, the model predicts the smoothed positive rate for
    every text, which is 0.5 when there are no examples.
    """
    doc_labels = resolve_majority_labels(labels, label_col).join(
        hint_sort_merge(docs.select("doc_id")), "doc_id", "left_semi"
    )
    sample = Lookup.of(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample.rows), "doc_id")
        .repartition(sample.count // _ROWS_PER_TASK + 1, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "label",
            "text",
            (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("calibrates"),
            map_text_batches(_build_feature_vectors, VectorUDT()).alias("features"),
        )
    )
    with cached(examples):
        train_examples = examples.filter("NOT calibrates")
        n_train, n_positive = train_examples.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        if n_positive in (0, n_train):
            return NgramModel(
                np.zeros(2**BUCKET_BITS),
                float(np.log((n_positive + 1) / (n_train - n_positive + 1))),
            )
        estimator = LogisticRegression(
            regParam=l2_penalty / n_train, standardization=False, maxIter=max_iter
        )
        fitted = estimator.fit(train_examples)
        uncalibrated = NgramModel(fitted.coefficients.toArray(), fitted.intercept)
        margin = map_text_batches(
            lambda texts: pa.array(uncalibrated.margins(TextCounts.of(texts))), "double"
        )
        held_out = examples.filter("calibrates").select(margin, "label").collect()
    slope, intercept = fit_platt(*np.reshape(held_out, (-1, 2)).T)
    return NgramModel(
        slope * uncalibrated.weights, slope * uncalibrated.bias + intercept
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add text counts and a ``kept`` flag to each document, in one pass without a shuffle.

    The counts are ``n_words`` and those from ``TextCounts``. ``base_failed`` is set if a document has fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated windows. Otherwise,
    it is kept if its ``quality_probability`` is at least ``min_probability``. Null and empty texts have
    zero counts and fail; long texts are not truncated. Rows are evaluated independently, so duplicates get
    the same verdict. An empty table yields no rows, and existing columns with an output name are overwritten.
    """

    def evaluate_batch(texts: TextBatch) -> pa.Array:
        counts = TextCounts.of(texts)
        n_words = counts.words.counts
        n_repeat_words = counts.n_repeat_words()
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        probabilities = sigmoid(model.margins(counts))
        return records(
            n_words=n_words,
            word_chars=counts.word_chars(),
            n_symbols=counts.n_symbols(),
            n_dup_lines=counts.n_dup_lines(),
            n_repeat_words=n_repeat_words,
            base_failed=failed,
            kept=~failed & (probabilities >= min_probability),
            quality_probability=probabilities,
        )

    return with_fields(docs, map_text_batches(evaluate_batch, _VERDICT_SCHEMA))


def _extract_features(counts: TextCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row, bucket and value arrays, sorted by row and bucket.

    Word unigrams, word bigrams and character trigrams are hashed into buckets. Each value is the square
    root of the bucket's relative frequency, so vectors have unit L2 norm regardless of text length.
    """
    ngrams = [counts.texts.character_grams(_CHAR_NGRAM_SIZE, BUCKET_BITS)]
    for width in (1, 2):
        sizes, starts, hashes = counts.words.windows(counts.word_hashes, width)
        if width == 2:
            # All repeated-word bigrams share a bucket, so the model penalizes the repetition, not the word.
            hashes[counts.word_hashes[starts] == counts.word_hashes[starts + 1]] = 0
        ngrams.append(
            (sizes, (mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32))
        )
    row_bits = np.arange(len(counts.texts), dtype=np.uint32) << np.uint32(BUCKET_BITS)
    flat_indices = np.concatenate(
        [np.repeat(row_bits, sizes) | buckets for sizes, buckets in ngrams]
    )
    flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
    flat_indices = flat_indices.astype(np.int64)
    rows = flat_indices >> BUCKET_BITS
    buckets = flat_indices & 2**BUCKET_BITS - 1
    return rows, buckets, np.sqrt(frequencies / sum(sizes for sizes, _ in ngrams)[rows])


def _build_feature_vectors(texts: TextBatch) -> pa.Array:
    """Return the features in MLlib's sparse vector layout."""
    rows, buckets, values = _extract_features(TextCounts.of(texts))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return records(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), 2**BUCKET_BITS),
        indices=lists(offsets, buckets),
        values=lists(offsets, values),
    )
