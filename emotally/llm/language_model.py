"""Text scoring with a hidden Markov language model over the full corpus vocabulary.

A text is tokenised into ASCII-lowercased words followed by one end token. Words are identified by
64-bit hashes. Emission parameters are tied by a word's *form*, a hash of its last three bytes:

    P(word | state) = P(form | state) * P(word | form)

The first factor has a fixed size and is trained by Baum-Welch. The second comes from exact word counts,
kept in a DataFrame. It uses add-one smoothing and reserves one count per form for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)

from emotally.llm.arrays import (
    is_first_occurrence,
    lists,
    load_bytes,
    mix,
    factorize,
    counts_to_offsets,
    iter_bounded_slices,
    ranges,
    records,
)
from emotally.llm.frames import sum_over_partitions
from emotally.llm.hmm import HiddenMarkovModel
from emotally.llm.texts import (
    Spans,
    TextBatch,
    chunks,
    factorize_per_row,
    map_text_batches,
)
from emotally.operators.joins import hint_sort_merge, skew_join
from emotally.storage.scratch import materialize_to_parquet

N_FORMS = 2**13
END_FORM = 0

_SUFFIX_BYTES = 3
_PRIOR_TOKENS = 2000
_TOKENS_PER_BATCH = 2**18
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_frequent long, log_counts double, "
    "rare array<struct<word: long, uses: long>>, log_forms double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A hidden Markov model over word forms, with a vocabulary table of ``word``, ``form`` and ``count``."""

    hmm: HiddenMarkovModel
    vocabulary: DataFrame
    form_tokens: np.ndarray
    form_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens, including end tokens."""
        return int(self.form_tokens.sum())

    @property
    def n_distinct(self) -> int:
        """Number of distinct training tokens, including the end token."""
        return int(self.form_words.sum())


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    piece_tokens: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary counts and run ``iterations`` rounds of Baum-Welch over all tokens.

    For Baum-Welch, each text is split into consecutive pieces of ``piece_tokens`` tokens to bound the
    memory of the backward pass. Null texts are treated as empty, and duplicate rows are each counted.
    Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select("text")
    word_counts = texts.mapInArrow(_count_words, "word long, form long, count long")
    vocabulary = materialize_to_parquet(
        word_counts.groupBy("word", "form").agg(F.sum("count").alias("count"))
    )
    sequences = materialize_to_parquet(
        texts.select(map_text_batches(_pack_forms, "binary").alias("forms"))
    )

    form_tokens, form_words = np.zeros((2, N_FORMS), np.int64)
    for form, n_tokens, n_words in (
        vocabulary.groupBy("form").agg(F.sum("count"), count("*")).collect()
    ):
        form_tokens[form], form_words[form] = n_tokens, n_words
    form_tokens[END_FORM] = sequences.count()
    form_words[END_FORM] = form_tokens[END_FORM] > 0

    frequencies = (form_tokens + 1) / (form_tokens + 1).sum()
    hmm = HiddenMarkovModel.initial(frequencies, states, seed)
    for _ in range(iterations):
        counts = _compute_expected_counts(
            sequences, hmm.single_precision(), piece_tokens
        )
        hmm = HiddenMarkovModel.from_counts(counts, _PRIOR_TOKENS * frequencies)
    return LanguageModel(hmm, vocabulary, form_tokens, form_words)


def score_texts(
    docs: DataFrame, model: LanguageModel, frequent_words: int = 2**19
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's exact log10 probability of the full text, and ``base_score`` is the add-one
    unigram baseline. ``n_known`` counts tokens seen in training. Counts for at most ``frequent_words``
    words are sent to every task and the rest are joined; this limit does not affect the results.

    A null or empty text is scored as a single end token, and scaling prevents underflow on long texts.
    Duplicate rows are preserved with equal scores. Empty input returns no rows. Other columns are dropped.
    """
    log_form_sizes = np.log10(model.form_tokens + model.form_words + 1)
    scorer = _TextScorer(
        model.hmm, *_collect_frequent_words(model, frequent_words), log_form_sizes
    )
    partial_score_col = arrow_udf(scorer.read, _PARTIAL_SCORE_SCHEMA)("text").alias(
        "reading"
    )
    with_row_ids = docs.select(
        "doc_id", partial_score_col, monotonically_increasing_id().alias("row")
    )
    partial_scores = materialize_to_parquet(
        with_row_ids.select("row", "doc_id", "reading.*")
    )
    rare_scores = (
        skew_join(
            partial_scores.select("row", inline("rare")),
            model.vocabulary.select("word", "count"),
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.sum("uses").alias("n_rare"),
            expr("sum(uses * log10(count + 1)) AS log_rare"),
        )
    )
    n_end_tokens = int(model.form_tokens[END_FORM])
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = log_counts + math.log10(n_end_tokens + 1) - col("n_tokens") * log_total
    return partial_scores.join(hint_sort_merge(rare_scores), "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0)) + min(n_end_tokens, 1)).alias(
            "n_known"
        ),
        base_score.alias("base_score"),
        (log_counts + col("log_forms")).alias("score"),
    )


def compute_word_forms(texts: TextBatch, words: Spans) -> np.ndarray:
    """Hash each word's suffix, and whether any bytes precede it, to a form. Never returns ``END_FORM``."""
    lengths = words.ends - words.starts
    suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
    suffix_keys = load_bytes(
        texts.data, words.ends - suffix_lengths, suffix_lengths
    ) * np.uint64(2) + (lengths > suffix_lengths)
    return np.maximum(mix(suffix_keys) & np.uint64(N_FORMS - 1), 1).astype(np.uint16)


@dataclass(frozen=True)
class _TextScorer:
    """Executor-side state for scoring texts. Counts for rare words are joined separately."""

    hmm: HiddenMarkovModel
    frequent: pd.Index
    log_counts: np.ndarray
    log_form_sizes: np.ndarray

    def read(self, values: pa.Array) -> pa.Array:
        """Compute the ``_PARTIAL_SCORE_SCHEMA`` fields. ``log_forms`` is the score minus word-count terms."""
        results, forms = zip(
            *(self._look_up(TextBatch.of(values[chunk])) for chunk in chunks(values)),
            strict=True,
        )
        word_stats = pa.RecordBatch.from_struct_array(pa.concat_arrays(results))
        lengths = word_stats["n_tokens"].to_numpy()
        log_likelihoods = self.hmm.log10_likelihoods(
            np.concatenate(forms), counts_to_offsets(lengths)[:-1], lengths
        )
        log_forms = pa.array(log_likelihoods - word_stats["log_sizes"].to_numpy())
        return (
            word_stats.drop_columns("log_sizes")
            .append_column("log_forms", log_forms)
            .to_struct_array()
        )

    def _look_up(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        texts = texts.lower()
        words = texts.words()
        hashes = texts.hashes(words)
        forms = compute_word_forms(texts, words)
        row_ids = words.rows
        vocab_indices = self.frequent.get_indexer(hashes.view(np.int64))
        rare_hashes = hashes[vocab_indices < 0]
        n_rare = words.count_where(vocab_indices < 0)
        rare_ids = factorize_per_row(rare_hashes, n_rare)
        first_indices = np.flatnonzero(is_first_occurrence(rare_ids))
        rare_counts = records(
            word=rare_hashes[first_indices], uses=np.bincount(rare_ids)
        )
        word_stats = records(
            n_tokens=words.counts + 1,
            n_frequent=words.counts - n_rare,
            log_counts=np.bincount(
                row_ids, self.log_counts[vocab_indices], len(texts)
            ).astype(float),
            rare=lists(
                np.searchsorted(first_indices, counts_to_offsets(n_rare)), rare_counts
            ),
            log_sizes=np.bincount(
                row_ids, self.log_form_sizes.take(forms), len(texts)
            ).astype(float),
        )
        return word_stats, np.insert(forms, words.offsets[1:], END_FORM)


def _collect_frequent_words(
    model: LanguageModel, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect up to ``limit`` top words and their log10(count + 1), with a trailing 0 for lookup misses."""
    count_bin = floor(8 * log2("count"))
    histogram = model.vocabulary.groupBy(count_bin).agg(count("*")).collect()
    bins = np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2)
    top_bins = bins[np.cumsum(bins[:, 1]) <= limit, 0].tolist()
    words, counts = (
        model.vocabulary.where(count_bin.isin(top_bins))
        .select("word", "count")
        .toArrow()
        .columns
    )
    return pd.Index(words.to_numpy()), np.log10(np.append(counts.to_numpy(), 0) + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words in each batch, with their forms and counts."""

    def sum_by_word(
        hashes: np.ndarray, forms: np.ndarray, counts: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        distinct, word_ids = factorize(hashes)
        return (
            distinct,
            forms[is_first_occurrence(word_ids)],
            np.bincount(word_ids, counts).astype(np.int64),
        )

    for batch in batches:
        partial_counts = []
        for chunk in chunks(batch["text"]):
            texts = TextBatch.of(batch["text"][chunk]).lower()
            words = texts.words()
            partial_counts.append(
                sum_by_word(texts.hashes(words), compute_word_forms(texts, words), None)
            )
        hashes, forms, counts = sum_by_word(
            *map(np.concatenate, zip(*partial_counts, strict=True))
        )
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "form": forms.astype(int), "count": counts}
        )


def _pack_forms(texts: TextBatch) -> pa.Array:
    """Pack each text's token forms into a binary value, using two bytes per token."""
    texts = texts.lower()
    words = texts.words()
    forms = np.insert(compute_word_forms(texts, words), words.offsets[1:], END_FORM)
    offsets = (forms.itemsize * counts_to_offsets(words.counts + 1)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(forms)]
    )


def _compute_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, piece_tokens: int
) -> np.ndarray:
    """Run the Baum-Welch E-step, summing expected counts within and then across partitions."""

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        packed = batch["forms"].to_pylist()
        forms = np.frombuffer(b"".join(packed), np.uint16)
        offsets = counts_to_offsets(
            np.array([len(sequence) // forms.itemsize for sequence in packed])
        )
        n_pieces = -(-np.diff(offsets) // piece_tokens)
        starts = np.repeat(offsets[:-1], n_pieces) + piece_tokens * ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        lengths = np.diff(starts, append=len(forms))
        for chunk in iter_bounded_slices(lengths, _TOKENS_PER_BATCH):
            sums += hmm.expected_counts(forms, starts[chunk], lengths[chunk])

    states = len(hmm.start)
    return sum_over_partitions(sequences, accumulate, (states, 1 + states + N_FORMS))
