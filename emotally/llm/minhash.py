"""Shingling, b-bit MinHash signatures, and multi-index hashing keys for a Hamming distance join.

See Li and König, "b-bit minwise hashing", 2010, and Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from emotally.llm.arrays import (
    is_first_occurrence,
    hash_runs,
    lists,
    mix,
    factorize,
    counts_to_offsets,
)
from emotally.llm.texts import TextBatch, factorize_per_row

# Takes a query index and candidate indices in ascending order, and returns a mask of matching candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of ``words`` words. Texts match at or above ``threshold``."""

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and up to 1."
            )

    def shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, after ASCII lowercasing, and the per-text offsets.

        A text shorter than the shingle size yields a single shingle; a text without words yields none.
        """
        texts = texts.lower()
        words = texts.words()
        word_hashes = texts.hashes(words)
        counts, _, shingles = words.windows(word_hashes, self.words)
        short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
        short_text_hashes = hash_runs(
            word_hashes, words.offsets[short_rows], words.offsets[short_rows + 1]
        )
        shingles = np.insert(
            shingles, counts_to_offsets(counts)[short_rows], short_text_hashes
        )
        counts[short_rows] = 1
        distinct_indices = np.flatnonzero(
            is_first_occurrence(factorize_per_row(shingles, counts))
        )
        return mix(shingles[distinct_indices]), np.searchsorted(
            distinct_indices, counts_to_offsets(counts)
        )

    def shingle_lists(self, texts: TextBatch) -> pa.Array:
        """Return the distinct shingle hashes as one Arrow list per text."""
        shingles, offsets = self.shingles(texts)
        return lists(offsets, shingles)

    def matcher(self, shingle_sets: pa.ListArray) -> Matcher:
        """Build a matcher that checks the exact Jaccard similarity of non-empty sets in integer arithmetic.

        Each call scans only the query set and the sets from its first candidate to its last.
        """
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        sizes = np.diff(shingle_sets.offsets.to_numpy()).astype(np.int64)
        offsets = counts_to_offsets(sizes)
        uniques, codes = factorize(shingle_sets.flatten().to_numpy())
        codes, in_query = codes.astype(np.intp), np.zeros(len(uniques), np.int32)

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            query_codes = codes[offsets[query] : offsets[query + 1]]
            bounds = offsets[candidates[0] : candidates[-1] + 2]
            in_query[query_codes] = 1
            hits = in_query.take(codes[bounds[0] : bounds[-1]])
            in_query[query_codes] = 0
            overlap = np.add.reduceat(hits, bounds[:-1] - bounds[0], dtype=np.int64)[
                candidates - candidates[0]
            ]
            return threshold.denominator * overlap >= threshold.numerator * (
                sizes[query] + sizes[candidates] - overlap
            )

        return match


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index hashing of signatures with ``chunks * chunk_size`` symbols of ``bits`` bits each.

    Each chunk is packed into one long. Two signatures that differ in at most ``max_distance`` symbols
    have at least one chunk with at most ``errors`` differences. Masking every combination of that many
    symbols in each chunk therefore guarantees that they share a join key.
    """

    chunks: int = 32
    chunk_size: int = 5
    bits: int = 12
    errors: int = 1

    def __post_init__(self) -> None:
        if not (
            self.chunks
            and 0 < self.chunk_size * self.bits < 64
            and 0 <= self.errors < self.chunk_size
        ):
            raise ValueError(
                "A chunk must fit in 63 bits and have more symbols than allowed errors."
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that signatures differ by more than ``max_distance`` at this similarity."""
        n_symbols = self.chunks * self.chunk_size
        p_mismatch = (1 - jaccard) * (1 - 2**-self.bits)
        distances = range(self.max_distance + 1, n_symbols + 1)
        return sum(
            math.comb(n_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (n_symbols - k)
            for k in distances
        )

    def masks(self) -> list[int]:
        """Return one bitmask per combination of ``errors`` symbols, which clears them in a chunk."""
        symbol_masks = [
            (2**self.bits - 1) << self.bits * position
            for position in range(self.chunk_size)
        ]
        return [
            sum(symbol_masks) - sum(cleared)
            for cleared in combinations(symbol_masks, self.errors)
        ]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each set's MinHash signature as a list of packed chunks, empty for an empty set."""
        non_empty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32) | np.uint32(1)
        starts = offsets[:-1][non_empty]
        permutations = mix(np.arange(self.chunks * self.chunk_size)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in permutations]
        )
        symbols = (
            (mix(min_hashes) >> np.uint64(64 - self.bits))
            .astype(np.int64)
            .reshape(-1, self.chunk_size)
        )
        packed = (symbols << self.bits * np.arange(self.chunk_size)).sum(axis=1)
        return lists(counts_to_offsets(self.chunks * non_empty), packed)

    def matcher(self, signatures: pa.ListArray) -> Matcher:
        """Build a matcher that checks whether full signatures are within ``max_distance``."""
        signature_matrix = signatures.flatten().to_numpy().reshape(-1, self.chunks)
        lsb_mask = (2 ** (self.bits * self.chunk_size) - 1) // (2**self.bits - 1)
        msb_mask = lsb_mask << self.bits - 1
        max_distance = self.max_distance
        low_bits_mask = msb_mask - lsb_mask

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            diff_bits = signature_matrix[candidates] ^ signature_matrix[query]
            # Adding the mask carries into a symbol's most significant bit if any of its lower bits is set.
            mismatches = (
                (diff_bits & low_bits_mask) + low_bits_mask | diff_bits
            ) & msb_mask
            return np.bitwise_count(mismatches).sum(axis=1) <= max_distance

        return match
