"""Rolling hashes over byte arrays, for whole batches of texts at once.

A hash is a polynomial over random byte values, modulo 2**64. From its running
sums the hash of any stretch follows in constant time. Two bases give two
independent hashes; a pair of them names a string by 128 bits.
"""

from __future__ import annotations

import numpy as np

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _inverse(base: np.uint64) -> np.uint64:
    """The number whose product with the odd base is 1 modulo 2**64."""
    return np.uint64(pow(int(base), -1, 2 ** 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all the others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of stretches of one byte array of at most `size` bytes."""

    def __init__(self, size: int, which: int = 0):
        base = BASES[which]
        self.values = np.random.default_rng(which + 1).integers(
            1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.power = _powers(base, size + 1)
        self.inverse = _powers(_inverse(base), size + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums, one more than there are bytes."""
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.power[:len(data)], out=out[1:])
        return out

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; equal stretches hash alike anywhere."""
        return mix((sums[end] - sums[start]) * self.inverse[start])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of every stretch of one length."""
        n = len(sums) - length
        return mix((sums[length:] - sums[:n]) * self.inverse[:n])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or, with np.maximum, largest) of each `width` neighbours."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out
