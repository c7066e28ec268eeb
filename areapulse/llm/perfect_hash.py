"""A minimal perfect hash over the digests of one index shard.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive
key sets" (SEA 2017). Keys are hashed into a bit array. Keys without a collision set their bit, and
colliding keys are rehashed into the next, smaller array. A key's slot is the rank of its bit, that is,
the number of set bits before it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from areapulse.llm.tasks import mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the ``n`` keys it was built from to slots 0 to ``n - 1``, using about 3.3 bits per key."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash from ``keys``, which must be one or more distinct rows of unsigned 64-bit words."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys also map to a slot, so callers must verify the key stored there."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        state = mix64(state ^ word)
    return (state % np.uint64(size)).astype(np.int64)
