"""Vectorised NumPy helpers for ragged arrays and 64-bit hashing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier near 2**64 divided by the golden ratio; the base of all rolling hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + HASH_BASE
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Hashes wrap on overflow, so their sum is an order-independent hash."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _to_arrow(values))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [_to_arrow(values) for values in fields.values()], list(fields)
    )


def load_bytes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Read up to eight bytes of ``data`` at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. The result depends only on the bytes in that slice."""
    sizes = ends - starts
    hashes = mix(load_bytes(data, starts, sizes)) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        blocks = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, blocks)
        offsets = 8 * ranges(np.ones_like(blocks), blocks)
        block_hashes = mix(
            load_bytes(data, starts[span_ids] + offsets, sizes[span_ids] - offsets)
            ^ mix(offsets)
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, counts_to_offsets(blocks)[:-1]
        )
    return mix(hashes)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each sequence ``hashes[start:end]``."""
    return hash_bytes(hashes.view(np.uint8), 8 * starts, 8 * ends)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` elements, indexed by window start."""
    count = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:count].copy()
    for step in range(1, width):
        window_hashes *= HASH_BASE
        window_hashes += hashes[step : step + count]
    return window_hashes


def compute_base_powers(count: int, exponent: int = 1) -> np.ndarray:
    """Return the first ``count`` powers of ``HASH_BASE ** exponent`` mod 2**64. ``exponent`` may be negative."""
    factors = np.full(count, pow(int(HASH_BASE), exponent, 2**64), np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def compute_prefix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return polynomial prefix hashes, whose differences can hash any run.

    Element ``n`` is the sum of ``hashes[i] * HASH_BASE ** i`` for ``i < n``.
    """
    return np.cumulative_sum(
        hashes * compute_base_powers(len(hashes)), include_initial=True
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_first_occurrence(indices: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each index produced by ``factorize``."""
    return np.diff(np.maximum.accumulate(indices), prepend=-1) > 0


def _to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to Arrow, reinterpreting uint64 hashes as int64 because Spark has no unsigned integers."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
