"""Words and word shingles of a text as 64-bit hashes, computed with numpy inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """xxHash64 of words, remembered for up to REMEMBERED_WORDS words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of `text`, none for None."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """The hashes of the words of `text` in order."""
    words = split_words(text)
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """SplitMix64's finalizer: spreads every input bit over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` neighbouring values, in order; none if there are fewer values."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * FACTOR + hashes[k:k + count]
    return mix(total)


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of `size` words.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    hashes = word_hashes(text, known)
    if 0 < len(hashes) < size:
        return window_hashes(hashes, len(hashes))
    return np.unique(window_hashes(hashes, size))
