"""NumPy helpers for ragged arrays, stored as contiguous runs of values in one flat array."""

from collections.abc import Callable

import numpy as np

# An odd 64-bit constant with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit hashes into one order-dependent hash."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    return mixed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64
    return values ^ values >> np.uint64(29)


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative 64-bit keys and the offsets of equal-key groups.

    A value sort is several times faster than argsort, so the first pass packs each key's index into
    its low bits. For hashes, the result is almost sorted, which makes the second sort cheap.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys.view(np.uint64) & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        exact_order = np.argsort(sorted_keys, kind="stable")
        order = order[exact_order]
        sorted_keys = sorted_keys[exact_order]
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return order, np.flatnonzero(is_boundary)


class KeyIndex:
    """Index of sorted, well-mixed 64-bit keys by their high bits; lookups take about 1-2 probes."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys, ~np.uint64(0))
        buckets = (keys >> self._shift).view(np.int64)
        self._firsts = lengths_to_offsets(
            np.bincount(buckets, minlength=2**bits)
        ).astype(np.int32)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query among the keys, or -1 if not found."""
        indices = self._firsts[(queries >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[indices] < queries)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < queries[pending]]
        return np.where(
            (self._keys[indices] == queries) & (indices < len(self._keys) - 1),
            indices,
            -1,
        )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or -1 if not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of the minimum hashes in each sliding window, including ties.

    Two sequences that share `window` consecutive hashes therefore share a fingerprint (Schleimer,
    Wilkerson and Aiken, "Winnowing", 2003). A shorter sequence is treated as a single window.
    """
    window = min(window, len(hashes))
    if not window:
        return np.zeros(0, np.int64)
    window_minima = np.pad(sliding_reduce(np.minimum, hashes, window), window - 1)
    return np.flatnonzero(sliding_reduce(np.maximum, window_minima, window) == hashes)


def sliding_reduce(reducer: Callable, values: np.ndarray, window: int) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. Some values may be included twice."""
    span = 1
    while span < window:
        step = min(span, window - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values
