"""Token ids of texts, made from the ids of their distinct words.

A tokenizer spends most of its time on words that it has seen before. Where no
token crosses from one word to the next, a text's ids are its words' ids in a row.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

#: Bytes that known words may take; beyond that the memory of words starts anew.
KNOWN_BYTES = 2 ** 26
#: What Python needs for a word and its ids besides their own bytes.
EACH = 200


class WordIds:
    """Remembers the ids of words, as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = KNOWN_BYTES):
        self.encode, self.most, self.known, self.size = encode, most, {}, 0

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, which is given as its words."""
        out, start = [], 0
        while start < len(texts):
            if self.size > self.most:
                self.known, self.size = {}, 0
            stop, new, size = start, {}, 0
            while stop < len(texts) and size < self.most:
                fresh = dict.fromkeys(w for w in texts[stop] if w not in self.known)
                size += EACH * len(fresh) + sum(map(len, fresh))
                new |= fresh
                stop += 1
            words = list(new)
            found = [array("I", x).tobytes() for x in self.encode(words)]
            self.known.update(zip(words, found, strict=True))
            self.size += size + sum(map(len, found))
            out += [b"".join(map(self.known.__getitem__, words)) for words in texts[start:stop]]
            start = stop
        return out
