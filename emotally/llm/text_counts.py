"""Exact word, symbol and repetition counts used by both quality models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emotally.llm.arrays import is_first_occurrence
from emotally.llm.texts import (
    IS_WORD_BYTE,
    IS_CHARACTER_START,
    Spans,
    TextBatch,
    build_byte_mask,
    factorize_per_row,
)

REPEAT_WINDOW = 5

_SYMBOLS = build_byte_mask(b"#*$%&|<>")


@dataclass(frozen=True)
class TextCounts:
    """A batch of texts with its words and byte frequencies. Each count method returns one value per text."""

    texts: TextBatch
    words: Spans
    word_hashes: np.ndarray
    byte_counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> TextCounts:
        """Tokenize the texts and hash the words once, for reuse by all counts."""
        words = texts.words()
        return cls(texts, words, texts.hashes(words), texts.byte_counts())

    def n_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by a mask from ``build_byte_mask``."""
        return self.byte_counts[:, byte_mask].sum(axis=1)

    def word_chars(self) -> np.ndarray:
        """Count the code points in words."""
        return self.n_bytes(IS_WORD_BYTE & IS_CHARACTER_START)

    def n_symbols(self) -> np.ndarray:
        """Count occurrences of the characters ``#*$%&|<>``."""
        return self.n_bytes(_SYMBOLS)

    def n_dup_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line in the same text."""
        lines = self.texts.lines()
        is_first = is_first_occurrence(
            factorize_per_row(self.texts.hashes(lines), lines.counts)
        )
        return lines.count_where(~is_first & (self.words.within(lines).counts > 0))

    def n_repeat_words(self) -> np.ndarray:
        """Count words in any repeated window of ``REPEAT_WINDOW`` words, including its first occurrence."""
        counts, starts, hashes = self.words.windows(self.word_hashes, REPEAT_WINDOW)
        codes = factorize_per_row(hashes, counts)
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(self.word_hashes), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeated_starts + offset] = True
        return self.words.count_where(covered)
