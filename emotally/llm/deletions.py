"""Hashed deletion neighbourhoods of token sequences.

Two sequences within edit distance ``k`` can be made equal by deleting at most ``k`` tokens from each
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Sequence ``i`` of a batch
is ``hashes[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

from emotally.llm.arrays import (
    hash_runs,
    mix,
    counts_to_run_ids,
    iter_bounded_slices,
    compute_base_powers,
    compute_prefix_hashes,
    ranges,
)

_VARIANTS_PER_BATCH = 2**18


def generate_deletion_variants(
    hashes: np.ndarray, offsets: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all variants with up to ``max_edits`` deletions, in batches of (sequence ids, hashes, gaps).

    A gap is the number of remaining tokens before a deleted one. Each hash is computed in constant time
    by summing the rolling hashes of the segments between the gaps.
    """
    prefixes = compute_prefix_hashes(hashes)
    inverse_powers = compute_base_powers(len(hashes) + max_edits + 1, -1)

    def expand_variants(
        seq_ids: np.ndarray, starts: np.ndarray, acc: np.ndarray, gaps: np.ndarray
    ) -> Iterator:
        num_deleted = gaps.shape[1]
        ends = offsets[seq_ids + 1]
        shifts = inverse_powers[offsets[seq_ids] + num_deleted]
        yield seq_ids, mix(acc + (prefixes[ends] - prefixes[starts]) * shifts), gaps
        if num_deleted < max_edits:
            for chunk in iter_bounded_slices(ends - starts, _VARIANTS_PER_BATCH):
                counts = ends[chunk] - starts[chunk]
                parents = counts_to_run_ids(counts) + chunk.start
                delete_at = ranges(starts[chunk], counts)
                segment_hashes = (
                    prefixes[delete_at] - prefixes[starts[parents]]
                ) * shifts[parents]
                next_gaps = np.column_stack(
                    [gaps[parents], delete_at - offsets[seq_ids[parents]] - num_deleted]
                )
                yield from expand_variants(
                    seq_ids[parents],
                    delete_at + 1,
                    acc[parents] + segment_hashes,
                    next_gaps,
                )

    count = len(offsets) - 1
    return expand_variants(
        np.arange(count),
        offsets[:-1],
        np.zeros(count, np.uint64),
        np.zeros((count, 0), np.int64),
    )


def compute_segment_keys(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return one row of blocking keys per sequence. Sequences within ``max_edits`` always share a key.

    Of ``max_edits + 1`` disjoint segments of the shorter sequence, at least one is unedited. If it is the
    first or last, it is a prefix or suffix of both sequences; otherwise it shifts by at most ``max_edits``.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        widths = np.maximum(sizes - length_diff, 0) // (max_edits + 1)
        # Round down to three significant bits so most similar lengths share a width, giving fewer keys.
        widths -= widths % 2 ** np.maximum(np.frexp(widths)[1] - 3, 0)
        segment_offsets = [(0, np.zeros_like(sizes)), (max_edits, sizes - widths)]
        for segment in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                segment_offsets.append(
                    (segment, np.clip(segment * widths + shift, 0, sizes - widths))
                )
        for segment, offset in segment_offsets:
            keys.append(
                hash_runs(hashes, starts + offset, starts + offset + widths)
                + np.uint64(segment)
            )
    return np.column_stack(keys)


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if max(len(left), len(right)) <= max_edits:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
