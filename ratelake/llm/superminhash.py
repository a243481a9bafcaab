"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element seeds its own random permutation of the signature slots and gives the slot at rank ``j`` a candidate
value between ``j`` and ``j + 1``; each slot keeps its minimum. As with MinHash, two sets match in a slot with a
probability equal to their Jaccard similarity. However, an element uses each rank only once, which lowers the
variance, and a set can stop early once all its slots are filled, since later ranks only yield larger values. A large
set therefore costs one step per element rather than one per element and slot.
"""

import numpy as np

from ratelake.llm.arrays import combine_hashes, offsets_to_row_indices, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48
_ELEMENTS_PER_STEP = 1 << 16


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return one fixed-point signature per set. Set ``i`` has the hashes ``elements[offsets[i]:offsets[i + 1]]``."""
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT, np.uint64)
    set_ids = offsets_to_row_indices(offsets)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        batch = slice(start, start + _ELEMENTS_PER_STEP)
        _update_signatures(
            signatures[set_ids[start] : set_ids[batch][-1] + 1],
            elements[batch],
            set_ids[batch] - set_ids[start],
        )
    return signatures


def draw_swaps_and_values(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and candidate value for the given rank."""
    random_bits = combine_hashes(elements, np.uint64(rank))
    swap_indices = rank + (((random_bits >> 32) * (n_slots - rank)) >> 32).view(
        np.int64
    )
    return swap_indices, mix64(random_bits) >> (64 - _FRACTION_BITS) | np.uint64(
        rank << _FRACTION_BITS
    )


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * n_slots
    for rank in range(n_slots):
        can_improve = (signatures.max(axis=1) >> _FRACTION_BITS >= rank)[set_ids]
        if not can_improve.all():
            elements = elements[can_improve]
            set_ids = set_ids[can_improve]
            row_offsets = row_offsets[can_improve]
        if not len(elements):
            return
        swap_indices, candidates = draw_swaps_and_values(elements, rank, n_slots)
        slots = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)


def choose_band_width(similarity: float, n_slots: int, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    valid_widths = [
        width
        for width in range(1, n_slots + 1)
        if (1 - similarity**width) ** (n_slots // width) <= max_miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"{n_slots} slots cannot find a similarity of {similarity} reliably"
        )
    return max(valid_widths)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per signature and band of ``width`` slots, seeded by band index to keep bands distinct."""
    n_bands = signatures.shape[1] // width
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(width):
        keys = combine_hashes(keys, signatures[:, slot : n_bands * width : width])
    return keys.view(np.int64)
