"""A Bloom filter over the word windows (n-grams) of test items, used to prefilter texts for possible overlap.

The filter has a fixed size. With ten million windows, the false positive rate is about five per million lookups.
The rate grows with more windows, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

ADDRESS_BITS = 28
NUM_PROBES = 12

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter of word windows. ``bits`` is the packed bit array and ``sizes`` holds the window lengths in words."""

    bits: np.ndarray
    sizes: frozenset[int]

    @classmethod
    def of(
        cls, items: Iterable[Sequence[bytes]], window_size: int
    ) -> WindowBloomFilter:
        """Build a filter from all ``window_size``-word windows of each item. Shorter items are added whole."""
        bits = np.zeros(1 << ADDRESS_BITS - 3, np.uint8)
        sizes = set()
        for words in filter(None, items):
            sizes.add(size := min(window_size, len(words)))
            (hashes,) = _window_hashes(words, frozenset([size]))
            for _ in range(NUM_PROBES):
                hashes = _mix_hashes(hashes)
                np.bitwise_or.at(bits, *_byte_index_and_mask(hashes))
        return cls(bits, frozenset(sizes))

    def may_hit(self, words: Sequence[bytes]) -> bool:
        """Return whether ``words`` might contain a window in the filter, with no false negatives."""
        return any(map(self._has_any, _window_hashes(words, self.sizes)))

    def _has_any(self, hashes: np.ndarray) -> bool:
        for _ in range(NUM_PROBES):
            hashes = _mix_hashes(hashes)
            byte_index, mask = _byte_index_and_mask(hashes)
            hashes = hashes[self.bits[byte_index] & mask != 0]
            if not len(hashes):
                return False
        return True


def _window_hashes(
    words: Sequence[bytes], sizes: frozenset[int]
) -> Iterator[np.ndarray]:
    """Yield the rolling hashes of all word windows, one array per window size."""
    hashes = word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield hashes
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[size:]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _MULTIPLIER


def _byte_index_and_mask(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bit_index = (hashes >> 64 - ADDRESS_BITS).astype(np.int64)
    return bit_index >> 3, (1 << (bit_index & 7)).astype(np.uint8)
