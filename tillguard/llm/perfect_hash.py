"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

``n`` keys, each given as two 64-bit hashes, are assigned to ``n`` buckets. Each bucket has a *pilot* that maps its
keys to collision-free slots below ``n``. A single-key bucket stores its slot directly, encoded as a negative pilot.
"""

from __future__ import annotations

import numpy as np

PILOT = np.dtype("<i4")


def get_bucket(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket (its index into the pilot array) for a hash function over ``n_keys`` keys."""
    return _hash_to_range(hashes.view(np.uint64), n_keys)


def get_slot(
    hashes: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Keys outside the original key set map to arbitrary slots."""
    pilots = pilots.astype(np.int64)
    displaced_slots = _hash_to_range(
        hashes.view(np.uint64) ^ _mix((fingerprints + pilots).view(np.uint64)), n_keys
    )
    return np.where(pilots < 0, ~pilots, displaced_slots)


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys. Buckets are placed largest first, with equal-sized buckets processed together."""
    n_keys = len(hashes)
    if len(np.unique(np.stack([hashes, fingerprints], axis=1), axis=0)) < n_keys:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = get_bucket(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=n_keys)
    pilots = np.zeros(n_keys, PILOT)
    occupied = np.zeros(n_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
        pending = pending[np.argsort(buckets[pending])].reshape(-1, bucket_size)
        while len(pending):
            pilots[buckets[pending[:, 0]]] += 1
            slots = get_slot(
                hashes[pending], fingerprints[pending], pilots[buckets[pending]], n_keys
            )
            _, inverse, slot_counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse] == 1).reshape(slots.shape)
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _hash_to_range(values: np.ndarray, size: int) -> np.ndarray:
    return (_mix(values) % np.uint64(size)).astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
