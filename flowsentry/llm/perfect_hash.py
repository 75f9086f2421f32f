"""A minimal perfect hash for byte strings with vectorized batch lookups.

It is built in levels, as in Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets" (2017). Each key is assigned to the first level where its slot has no collision, and its
index is the number of occupied slots before that slot.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from flowsentry.llm.arrays import mix64, lengths_to_offsets

_SLOTS_PER_KEY = 2


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def _slot_indices(hashes: np.ndarray, level: int, num_slots: int) -> np.ndarray:
    return (mix64(hashes + level) % num_slots).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1 without storing the keys."""

    def __init__(self, keys: Sequence[bytes]):
        pending = _hash_keys(keys)
        if len(np.unique(pending)) < len(keys):
            raise ValueError("the keys and their hashes must be distinct")
        levels = []
        while len(pending):
            num_slots = _SLOTS_PER_KEY * len(pending)
            slots = _slot_indices(pending, len(levels), num_slots)
            levels.append(np.bincount(slots, minlength=num_slots) == 1)
            pending = pending[~levels[-1][slots]]
        self._offsets = lengths_to_offsets([len(level) for level in levels]).tolist()
        self._settled = np.concatenate([np.empty(0, bool), *levels])
        self._numbers = np.cumsum(self._settled, dtype=np.int32) - 1

    def numbers(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's index. Unknown keys get an arbitrary index, so callers must verify."""
        hashes = _hash_keys(keys)
        indices = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self._offsets, self._offsets[1:])):
            slots = start + _slot_indices(hashes[pending], level, end - start)
            found = self._settled[slots]
            indices[pending[found]] = self._numbers[slots[found]]
            pending = pending[~found]
        return indices
