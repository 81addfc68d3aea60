"""Cuckoo filters (Fan et al., "Cuckoo filter: practically better than Bloom"): approximate sets that allow deletion.

A filter is a matrix of 16-bit fingerprints, one row per bucket, with 0 in empty slots. Keys are random 64-bit integers.
Each key has two candidate buckets, and either can be computed from the other and the fingerprint.
"""

import random

import numpy as np

BUCKETS = 4096
SLOTS_PER_BUCKET = 4
SLOTS = BUCKETS * SLOTS_PER_BUCKET
FILTER_BYTES = 2 * SLOTS
MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when an insert finds no empty slot. An evicted key is lost, so the filter must be discarded."""


def deserialize_filter(data: bytes) -> np.ndarray:
    """Deserialize bytes into a mutable filter."""
    return np.frombuffer(data, "<u2").reshape(BUCKETS, SLOTS_PER_BUCKET).copy()


def insert(buckets: np.ndarray, keys: np.ndarray) -> None:
    """Insert ``keys``, evicting entries to their alternate bucket when both candidate buckets are full."""
    slots = buckets.tolist()
    randrange = random.Random(0).randrange
    for fingerprint, bucket in zip(
        *(array.tolist() for array in _fingerprints_and_buckets(keys))
    ):
        if 0 not in slots[bucket]:
            bucket = _alternate_bucket(bucket, fingerprint)
        for _ in range(MAX_EVICTIONS):
            if 0 in slots[bucket]:
                slots[bucket][slots[bucket].index(0)] = fingerprint
                break
            victim_slot = randrange(SLOTS_PER_BUCKET)
            fingerprint, slots[bucket][victim_slot] = (
                slots[bucket][victim_slot],
                fingerprint,
            )
            bucket = _alternate_bucket(bucket, fingerprint)
        else:
            raise FilterFullError
    buckets[:] = slots


def delete(buckets: np.ndarray, keys: np.ndarray) -> None:
    """Delete ``keys``. Each must have been inserted, or a colliding key's fingerprint could be removed instead."""
    for fingerprint, bucket in zip(*_fingerprints_and_buckets(keys)):
        if fingerprint not in buckets[bucket]:
            bucket = _alternate_bucket(bucket, fingerprint)
        buckets[bucket, buckets[bucket].tolist().index(fingerprint)] = 0


def may_contain(
    filters: np.ndarray, shards: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Test each key against its shard's filter, with no false negatives and about 1 in 10,000 false positives."""
    fingerprints, primary_buckets = _fingerprints_and_buckets(keys)
    slots = np.hstack(
        [
            filters[shards, primary_buckets],
            filters[shards, _alternate_bucket(primary_buckets, fingerprints)],
        ]
    )
    return (slots == fingerprints[:, None]).any(axis=1)


def _fingerprints_and_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32) % 0xFFFF + 1, keys % BUCKETS


def _alternate_bucket(bucket, fingerprint):
    return bucket ^ ((fingerprint * 0x5BD1E995 >> 15) % BUCKETS)
