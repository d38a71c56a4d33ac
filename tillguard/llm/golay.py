"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Any two words within distance
2 have an intermediate word within distance 1 of both. Indexing each word by its own codeword and those of its 23
neighbours (either one or six distinct codewords) therefore guarantees that such pairs share a codeword (Berkovich and
El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. Two differing bits leave at least one segment unchanged, with at most
two errors in the next. Each key therefore combines one exact segment with a codeword index of the next segment.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
INDEX_BITS = LENGTH - CHECK_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
TOLERATED_BITS = 2


class GolayCode:
    """Vectorised decoder using syndrome lookup tables. A codeword's index is its upper 12 bits."""

    def __init__(self) -> None:
        patterns = (
            bits for weight in range(4) for bits in combinations(range(LENGTH), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
        self._errors = errors[np.argsort(_syndromes(errors))]
        # The code is linear, so XOR offsets from a word's codeword to nearby ones depend only on its error pattern.
        flip_masks = np.array([0, *(1 << bit for bit in range(LENGTH))])
        nearby = self.decode(self._errors[:, None] ^ flip_masks)
        self._nearby = np.array(
            [np.resize(np.unique(indices), 6) for indices in nearby]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._errors[_syndromes(words)]) >> CHECK_BITS

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices covering each word and its neighbours, repeating the index if there is only one."""
        return self.decode(words)[:, None] ^ self._nearby[_syndromes(words)]

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return 18 keys per fingerprint, possibly with duplicates. Fingerprints within two bits share at least one."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        keys = [
            (segment_index << LENGTH | exact)[:, None] << INDEX_BITS
            | self.nearby_indices(fuzzy)
            for segment_index, (exact, fuzzy) in enumerate(
                zip(segments, segments[1:] + segments[:1])
            )
        ]
        return np.concatenate(keys, axis=1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words
