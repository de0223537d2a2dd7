"""Greedy string tiling of two token sequences, with running Karp-Rabin matching.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from emotally.llm.arrays import (
    counts_to_offsets,
    compute_base_powers,
    compute_prefix_hashes,
)


class Tile(NamedTuple):
    """A run of tokens shared by an item and a document, with its zero-based start position in each."""

    item_start: int
    doc_start: int
    length: int


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of at least ``min_match`` unmarked tokens.

    Ties are broken by earliest position in the item, then in the document. Tiles never overlap and may
    appear in a different order in each sequence.
    """
    pattern = _MarkedTokens(item)
    text = _MarkedTokens(doc)

    def has_no_match(length: int) -> bool:
        return not np.isin(pattern.windows(length)[1], text.windows(length)[1]).any()

    tiles, max_length = [], min(len(item), len(doc))
    while num_matching_lengths := bisect_left(
        range(min_match, max_length + 1), True, key=has_no_match
    ):
        length = min_match + num_matching_lengths - 1
        doc_starts, doc_hashes = text.windows(length)
        for item_start, item_hash in zip(*pattern.windows(length), strict=True):
            for doc_start in doc_starts[doc_hashes == item_hash]:
                item_span = slice(item_start, item_start + length)
                doc_span = slice(doc_start, doc_start + length)
                if pattern.marks[item_span].any():
                    break
                if not text.marks[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    pattern.marks[item_span] = text.marks[doc_span] = True
                    tiles.append(Tile(int(item_start), int(doc_start), length))
        max_length = min(length - 1, np.count_nonzero(~pattern.marks))
    return tiles


class _MarkedTokens:
    """Token hashes with a mask of the positions already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.marks = np.zeros(len(tokens), bool)
        self._prefixes = compute_prefix_hashes(tokens)
        self._inverses = compute_base_powers(len(tokens), -1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
        cumulative_marks = counts_to_offsets(self.marks)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._prefixes[starts + length] - self._prefixes[starts])
            * self._inverses[starts],
        )
