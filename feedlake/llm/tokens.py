"""Word and shingle hashing shared by the text operators, as NumPy work inside Spark tasks.

Words are maximal runs of characters other than space and the control characters tab to
carriage return. A-Z is lower-cased; every other character counts as it is. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered between documents of a task."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: bytes | None, lower: bool = True) -> list[bytes]:
    """The words of a UTF-8 text; bytes.split() cuts at exactly the white space named above."""
    if not text:
        return []
    return (text.lower() if lower else text).split()


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def window_hashes(words: list[bytes], width: int, hashes: WordHashes) -> np.ndarray:
    """A hash for each window of `width` words; one for the whole text if it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mix(out * _ODD + ids[k : k + count])
    return out


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(window_hashes(words_of(text), width, hashes))
