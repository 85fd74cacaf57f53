"""Words of UTF-8 texts, and 64-bit hashes of words and word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FINISHER = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


def words(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space (space and the codes 9 to 13)."""
    return text.split() if text else []


class WordHashes(dict):
    """Hash of every word looked up, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, sequence: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, sequence), np.uint64, len(sequence))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is a single run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(size):
        mixed = mixed * MULTIPLIER + hashes[k:k + count]
    mixed = (mixed ^ (mixed >> SHIFT)) * FINISHER
    return mixed ^ (mixed >> SHIFT)
