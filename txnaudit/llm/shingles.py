"""Word and shingle hashes of whole columns of text."""

from __future__ import annotations

import numpy as np

from txnaudit.llm.hashing import Rolling, mix

#: Bytes that are hashed at once.
CHUNK = 250_000
#: Bytes that part words: the blank, and the tab to the carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """Hashes of the words of texts, with A-Z in lower case unless told otherwise."""

    def __init__(self, lower: bool = True):
        self.rolling = Rolling(2 * CHUNK)
        self.letters = LOWER if lower else np.arange(256, dtype=np.uint8)

    def _stretches(self, data: np.ndarray, offsets: np.ndarray):
        """Stretches of about CHUNK bytes that cut no word and end rows where they can."""
        at, last = int(offsets[0]), int(offsets[-1])
        while at < last:
            end = int(offsets[np.searchsorted(offsets, at + CHUNK, "right") - 1])
            if end <= at:
                end = min(int(offsets[np.searchsorted(offsets, at, "right")]), at + CHUNK)
                while end < last and end not in offsets and not BLANK[data[end]]:
                    end += 1
            yield at, end
            at = end

    def hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word in order, and where each row's words begin."""
        out, counts = [], np.zeros(len(offsets) - 1, np.int64)
        for lo, hi in self._stretches(data, offsets):
            part = self.letters[data[lo:hi]]
            word = np.zeros(hi - lo + 2, bool)
            word[1:-1] = ~BLANK[part]
            edges = offsets[np.searchsorted(offsets, lo, "left"):np.searchsorted(offsets, hi, "left")] - lo
            begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
            begins[edges] = word[1:-1][edges]
            inner = edges[edges > 0] - 1
            ends[inner] = word[1:-1][inner]
            begins, ends = np.nonzero(begins)[0], np.nonzero(ends)[0] + 1
            if hi - lo > len(self.rolling.power) - 1:
                self.rolling = Rolling(hi - lo)
            out.append(self.rolling.stretch(self.rolling.sums(part), begins, ends))
            counts += np.bincount(np.searchsorted(offsets, begins + lo, "right") - 1, minlength=len(counts))
        return np.concatenate(out) if out else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(counts)])

    def shingles(self, data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
        """Each row's distinct shingles of `size` words, as sorted hashes of 63 bits.

        A row with fewer words has one shingle of all its words; without words, none.
        """
        words, starts = self.hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        factor = np.uint64(0x2545F4914F6CDD1D)
        for k in range(size):
            joined = joined * factor + words[k:k + len(joined)]
        joined = mix(joined) >> np.uint64(1)
        out = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= size:
                out.append(np.unique(joined[a:b - size + 1]))
            else:
                few = np.full(min(1, b - a), b - a, np.uint64)
                for k in range(a, b):
                    few = few * factor + words[k:k + 1]
                out.append(mix(few) >> np.uint64(1))
        return out
