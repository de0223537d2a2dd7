"""Vectorized word, line and sentence tokenization over a batch of texts stored as one byte array."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emotally.llm.arrays import (
    hash_bytes,
    hash_windows,
    mix,
    factorize,
    counts_to_run_ids,
    iter_bounded_slices,
    ranges,
)

BATCH_BYTES = 3 * 2**20
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**12

WHITESPACE = b" \t\n\v\f\r"
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_NEWLINE = ord("\n")


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_WORD_BYTE = ~build_byte_mask(WHITESPACE)
IS_TERM_BYTE = ~build_byte_mask(WHITESPACE + string.punctuation.encode())
IS_CHARACTER_START = np.arange(256) >> 6 != 0b10
_IS_SENTENCE_END = build_byte_mask(b".!?")
_IS_CLOSING_PUNCTUATION = build_byte_mask(b"\"')]")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a batch. Row ``i`` contains the spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each span."""
        return counts_to_run_ids(self.counts)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the spans selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def within(self, outer: Spans) -> Spans:
        """Regroup the spans into one row per ``outer`` span. Each must lie inside an outer span."""
        offsets = np.append(
            np.searchsorted(self.starts, outer.starts), len(self.starts)
        )
        return Spans(self.starts, self.ends, offsets)

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the counts, start indices and hashes of each row's sliding windows of ``width`` spans."""
        counts = np.maximum(self.counts - width + 1, 0)
        start_indices = ranges(self.offsets[:-1], counts)
        return counts, start_indices, hash_windows(hashes, width)[start_indices]


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, each with a newline appended. Row ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            values.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        _, offsets, data = terminated.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBatch:
        """Return a copy of the batch with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A")) < 26).view(np.uint8)
        return TextBatch(self.data + is_upper * np.uint8(32), self.offsets)

    def words(self, byte_mask: np.ndarray = IS_WORD_BYTE) -> Spans:
        """Split into maximal runs of bytes in ``byte_mask``. By default, split on ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(byte_mask.take(self.data), prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def characters(self) -> Spans:
        """Split into code points, excluding newlines."""
        boundaries = np.append(
            np.flatnonzero(IS_CHARACTER_START.take(self.data)), len(self.data)
        )
        not_newline = self.data[boundaries[:-1]] != _NEWLINE
        return self._spans(boundaries[:-1][not_newline], boundaries[1:][not_newline])

    def lines(self) -> Spans:
        """Split on newlines, keeping empty lines."""
        ends = np.flatnonzero(self.data == _NEWLINE)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def sentences(self, words: Spans) -> Spans:
        """Group words into sentences.

        A sentence ends at a newline, or at ``.``, ``!`` or ``?`` with an optional closing quote or bracket.
        """
        last_bytes = self.data[words.ends - 1]
        is_enclosed_end = (
            _IS_CLOSING_PUNCTUATION[last_bytes]
            & _IS_SENTENCE_END[self.data[np.maximum(words.ends - 2, words.starts)]]
        )
        is_last_word = _IS_SENTENCE_END[last_bytes] | is_enclosed_end
        before_newline = (
            np.searchsorted(words.starts, np.flatnonzero(self.data == _NEWLINE)) - 1
        )
        is_last_word[before_newline[before_newline >= 0]] = True
        return self._spans(
            words.starts[np.roll(is_last_word, 1)], words.ends[is_last_word]
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return hash_bytes(self.data, spans.starts, spans.ends)

    def byte_counts(self) -> np.ndarray:
        """Count the occurrences of each byte value in each text."""
        bin_indices = (
            np.repeat(256 * np.arange(len(self)), np.diff(self.offsets)) + self.data
        )
        counts = np.bincount(bin_indices, minlength=256 * len(self)).reshape(-1, 256)
        counts[:, _NEWLINE] -= 1
        return counts

    def character_grams(self, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row counts and hash buckets of all n-grams of ``width`` code points.

        The newline appended to each text counts as a code point.
        """
        code_points = np.frombuffer(
            self.data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        lines_before = np.searchsorted(
            np.flatnonzero(self.data == _NEWLINE), self.offsets
        )
        offsets = np.append(0, np.flatnonzero(code_points == _NEWLINE) + 1)[
            lines_before
        ]
        hashes = np.zeros_like(code_points)
        is_complete = np.ones(len(code_points), bool)
        for shift in range(width):
            hashes[: max(len(code_points) - shift, 0)] += code_points[shift:]
            hashes *= np.uint32(0x9E3779B1)
            if shift:
                is_complete[np.maximum(offsets[1:] - shift, 0)] = False
        return np.maximum(np.diff(offsets) - width + 1, 0), hashes[
            is_complete
        ] >> np.uint32(32 - bits)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def factorize_per_row(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct (row, hash) pair, in order of first appearance."""
    return factorize(hashes + np.repeat(mix(np.arange(len(counts))), counts))[1]


def chunks(values: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``CHUNK_ROWS`` texts and about ``target_bytes``, to bound task memory."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return iter_bounded_slices(
        np.maximum(sizes, target_bytes // CHUNK_ROWS), target_bytes
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's default batch size is too large for
    a small executor. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_text_batches(
    func: Callable[[TextBatch], pa.Array],
    result_type: DataType | str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to batches of the text column as an Arrow UDF. It must return one value per row."""
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = [
            func(TextBatch.of(values[chunk])).cast(arrow_type)
            for chunk in chunks(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline it into later filters and evaluate it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(text)
