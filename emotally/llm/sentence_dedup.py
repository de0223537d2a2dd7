"""Passage deduplication by hashing sliding windows of sentences."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    struct,
)

from emotally.llm.arrays import hash_runs, hash_windows, lists, ranges, records
from emotally.llm.frames import (
    document_key,
    apply_text_edits,
    find_duplicate_occurrences,
    find_duplicate_keys,
    join_annotations,
)
from emotally.llm.texts import Spans, TextBatch, map_text_batches
from emotally.storage.scratch import materialize_to_parquet

_SPANS_SCHEMA = "array<struct<key: long, start: int, size: int>>"


class _WordRanges(NamedTuple):
    """Word index ranges in a batch and their hashes, sorted by start and then by end."""

    firsts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of consecutive sentences is unlikely to repeat by chance.

    A span qualifies with at least ``sentences`` sentences and ``min_words`` words, which excludes short
    exclamations and stock phrases. With ``long_words`` words it qualifies regardless of sentence count.

    A passage that starts or ends inside long sentences may contain no qualifying span. If it has
    ``passage_words`` words, a window of ``long_words`` words is used as a fallback, so an exact duplicate
    of ``passage_words`` words is always detected.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")
        if self.passage_words < self.long_words:
            raise ValueError("A passage must have at least long_words words.")

    def spans(self, texts: TextBatch) -> pa.Array:
        """Return the hash and byte range of each text's sentence spans and fallback windows."""
        words = texts.words()
        sentence_spans = self._sentence_runs(texts, words)
        starts, ends, keys = map(
            np.concatenate,
            zip(
                sentence_spans,
                self._stand_ins(texts, words, sentence_spans),
                strict=True,
            ),
        )
        span_records = records(
            key=keys,
            start=words.starts[starts] - texts.offsets[words.rows[starts]],
            size=words.ends[ends - 1] - words.starts[starts],
        )
        order = np.argsort(starts, kind="stable")
        return lists(
            np.searchsorted(starts[order], words.offsets), span_records.take(order)
        )

    def _sentence_runs(self, texts: TextBatch, words: Spans) -> _WordRanges:
        """Return the shortest qualifying spans that start at, and that end at, each sentence.

        Together these cover any longer span, so no duplicate is missed.
        """
        sentences = texts.sentences(words)
        word_offsets = words.within(sentences).offsets
        rows = sentences.rows
        indices = np.arange(len(rows))

        def find_span_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + n_words)

        def find_span_starts(n_words: int) -> np.ndarray:
            return (
                np.searchsorted(word_offsets, word_offsets[1:] - n_words, "right") - 1
            )

        ends = np.maximum(indices + self.sentences, find_span_ends(self.min_words))
        starts = np.minimum(
            indices + 1 - self.sentences, find_span_starts(self.min_words)
        )
        ends = np.minimum(ends, find_span_ends(self.long_words))
        starts = np.maximum(starts, find_span_starts(self.long_words))
        valid_end = ends <= sentences.offsets[rows + 1]
        valid_start = starts >= sentences.offsets[rows]
        packed_spans = np.union1d(
            (indices * len(word_offsets) + ends)[valid_end],
            (starts * len(word_offsets) + indices + 1)[valid_start],
        )
        starts, ends = np.divmod(packed_spans, len(word_offsets))
        return _WordRanges(
            word_offsets[starts],
            word_offsets[ends],
            hash_runs(texts.hashes(sentences), starts, ends),
        )

    def _stand_ins(
        self, texts: TextBatch, words: Spans, spans: _WordRanges
    ) -> _WordRanges:
        """Select a fallback window for each passage with no sentence span strictly inside it.

        The window of ``long_words`` words with the smallest hash is selected (winnowing). This depends
        only on the passage's content, so every occurrence selects the same window.
        """
        passage_starts = ranges(
            words.offsets[:-1], np.maximum(words.counts - self.passage_words + 1, 0)
        )
        next_end = np.append(spans.ends, len(words.starts))[
            np.searchsorted(spans.firsts, passage_starts, "right")
        ]
        selected = uncovered = passage_starts[
            next_end >= passage_starts + self.passage_words
        ]
        hashes = hash_windows(texts.hashes(words), self.long_words)
        for offset in range(1, self.passage_words - self.long_words + 1):
            selected = np.where(
                hashes[uncovered + offset] < hashes[selected],
                uncovered + offset,
                selected,
            )
        selected = np.unique(selected)
        return _WordRanges(selected, selected + self.long_words, hashes[selected])


def remove_repeated_spans(docs: DataFrame, rule: SpanRule | None = None) -> DataFrame:
    """Deduplicate sentence spans in ``text`` across the corpus, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by position in the document. Sentences must match exactly,
    but the whitespace between them may differ; spans are compared by 64-bit hashes. If a duplicate covers
    only part of a long sentence, the rest of that sentence is preserved. Adds ``removed_chars``, the
    number of characters removed.

    Null texts and texts without duplicates are unchanged; a fully duplicated text becomes empty. Rows with
    the same id and text count as one document, so they are not deduplicated against each other. An existing
    ``removed_chars`` column is overwritten. Long texts are not truncated, null ids sort last, and an empty
    table yields no rows.
    """
    rule = rule or SpanRule()
    hashed = docs.select(
        document_key().alias("doc"),
        map_text_batches(rule.spans, _SPANS_SCHEMA).alias("spans"),
    )
    spans = materialize_to_parquet(hashed).select("doc", inline("spans"))
    candidates = find_duplicate_keys(spans).prefilter(spans, "key")
    duplicates = find_duplicate_occurrences(
        candidates.select("key", struct("doc", "start").alias("place"), "size")
    )
    removals = duplicates.groupBy("place.doc").agg(
        collect_set(array("place.start", "size")).alias("note")
    )

    def apply_removals(extents: Column) -> Column:
        return struct(
            apply_text_edits(extents, _remove_byte_ranges).alias("text"),
            length("text").alias("removed_chars"),
        )

    removed_chars = coalesce(col("removed_chars") - length("text"), lit(0))
    return join_annotations(docs, removals, apply_removals).withColumn(
        "removed_chars", removed_chars.cast("long")
    )


def _remove_byte_ranges(text: bytes, extents: list[list[int]]) -> bytes:
    """Remove byte ranges, keeping the adjacent whitespace with the most newlines as the separator."""
    segments, position = [], 0
    for start, size in sorted(extents):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, start + size)
    segments.append(text[position:])

    output, separators = [], []
    for segment in segments:
        content = segment.strip()
        separators.append(segment[: len(segment) - len(segment.lstrip())])
        if content:
            output += [
                (
                    max(separators, key=lambda sep: sep.count(b"\n"))
                    if output
                    else separators[0]
                ),
                content,
            ]
            separators = [segment[len(segment.rstrip()) :]]
    return b"".join([*output, separators[-1]]) if output else b""
