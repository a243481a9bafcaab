"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratelake.llm.arrays import run_start_mask

Q = 8
_SUFFIXES_PER_WAVE = 1 << 15


def qgrams(data: bytes) -> np.ndarray:
    """Return the ``Q`` bytes at each position as order-preserving integers, zero-padded past the end."""
    return np.ndarray(len(data), ">u8", data + bytes(Q), strides=1).astype(np.uint64)


def sort_suffixes(data: bytes, min_depth: int) -> np.ndarray:
    """Return the positions of ``data``, sorted by at least the first ``min_depth`` bytes of their suffixes.

    Suffixes are first bucketed by their leading ``Q`` bytes. A suffix's bucket pointer is its bucket's position in
    the sort order. A bucket with a common prefix of ``depth`` bytes is refined by sorting on the pointers of the
    suffixes ``depth`` bytes ahead, and each new bucket adds the depth of the bucket it points to. Buckets are refined
    in batches, and each batch reads the pointers updated by earlier ones, so depths at least double per pass.
    """
    size = len(data)
    grams = qgrams(data)
    order = np.argsort(grams)
    # The extra entry is a sentinel for all positions past the end.
    bucket_ptr = np.zeros(size + 1, np.int32)
    depth = np.full(size + 1, Q, np.int32)

    def assign_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers for these sorted slots and return the slots that need further refinement."""
        suffixes = order[slots]
        is_bucket_start = run_start_mask(keys)
        bucket_ptr[suffixes] = (
            np.maximum.accumulate(np.where(is_bucket_start, slots, 0)) + 1
        )
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        return slots[~is_singleton & (depth[suffixes] < min_depth)]

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        suffixes = order[slots]
        prefix_lengths = depth[suffixes]
        successors = np.minimum(suffixes + prefix_lengths, size)
        keys = bucket_ptr[suffixes].astype(np.int64) << 32 | bucket_ptr[successors]
        depth[suffixes] = np.minimum(prefix_lengths + depth[successors], min_depth)
        sort_indices = np.argsort(keys, kind="stable")
        order[slots] = suffixes[sort_indices]
        return assign_buckets(slots, keys[sort_indices])

    pending = assign_buckets(np.arange(size, dtype=np.int32), grams[order])
    while len(pending):
        batch_starts = np.searchsorted(
            pending, bucket_ptr[order[pending[::_SUFFIXES_PER_WAVE]]] - 1
        )
        pending = np.concatenate(
            [
                refine_buckets(batch)
                for batch in np.split(pending, np.unique(batch_starts)[1:])
            ]
        )
    return order


def find_duplicate_windows(data: bytes, is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of positions whose ``width``-byte window is duplicated, comparing only those in ``is_start``."""
    order = sort_suffixes(data, width)
    starts = order[is_start[order]]
    is_duplicate = np.zeros(len(data), bool)
    for offset in range(0, len(starts) - 1, _SUFFIXES_PER_WAVE):
        positions = starts[offset : offset + _SUFFIXES_PER_WAVE + 1]
        windows = sliding_window_view(np.frombuffer(data, np.uint8), width)[positions]
        equals_next = (windows[:-1] == windows[1:]).all(axis=1)
        is_duplicate[positions[:-1][equals_next]] = is_duplicate[
            positions[1:][equals_next]
        ] = True
    return is_duplicate
