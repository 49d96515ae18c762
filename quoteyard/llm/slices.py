"""64-bit hashes of any slice of a byte or number sequence, from prefix sums."""

from __future__ import annotations

import functools

import numpy as np

# Callers cut longer sequences into parts of about this length where they can, to bound memory.
MOST = 1 << 19
_BASE, _SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(2)
def _powers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(most, base, np.uint64)), dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(29))


class SliceHashes:
    """Hashes of slices of a sequence; equal slices have equal hashes wherever they stand."""

    def __init__(self, sequence: np.ndarray):
        values = mix(sequence.astype(np.uint64) + np.uint64(1)) if sequence.dtype != np.uint8 else _byte_values()[sequence]
        power, self._inverse = _powers(max(MOST, 1 << len(sequence).bit_length()))
        self._sums = np.zeros(len(sequence) + 1, np.uint64)
        np.cumsum(values * power[: len(sequence)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._inverse[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the slice of this length at every place that has one."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))
