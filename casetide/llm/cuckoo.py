"""A cuckoo filter (Fan et al., 2014): a compact set with deletions and rare false positives."""

import random
from collections.abc import Sequence
from typing import Self

import numpy as np

_BUCKET_SIZE = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.7
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores a fingerprint of each 16-byte digest in one of its two candidate buckets.

    The number of buckets is a power of two, and 0 marks an empty slot.
    """

    def __init__(self, content: bytes, fingerprint_bits: int):
        self._buckets = (
            np.frombuffer(content, np.uint32).reshape(-1, _BUCKET_SIZE).copy()
        )
        self._last_bucket = len(self._buckets) - 1
        self._fingerprints = 2**fingerprint_bits - 1

    @classmethod
    def holding(cls, digests: Sequence[bytes], fingerprint_bits: int) -> Self:
        """Build a filter from distinct ``digests``, with spare capacity for later inserts."""
        num_buckets = (
            2 ** int(len(digests) / _BUCKET_SIZE / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            instance := cls(bytes(4 * _BUCKET_SIZE * num_buckets), fingerprint_bits)
        ).insert(digests):
            num_buckets *= 2
        return instance

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, digests: Sequence[bytes]) -> np.ndarray:
        fingerprints, buckets, alt_buckets = self._locate(digests)
        slots = np.hstack([self._buckets[buckets], self._buckets[alt_buckets]])
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, digests: Sequence[bytes]) -> bool:
        """Insert digests not yet present. Return False on overflow, which requires a rebuild."""
        rng = random.Random(0)
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._locate(digests)
        ).tolist():
            if self._replace(alt_bucket, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, 0, fingerprint):
                    break
                evicted = int(self._buckets[bucket, rng.randrange(_BUCKET_SIZE)])
                self._replace(bucket, evicted, fingerprint)
                fingerprint = evicted
                bucket = self._other_bucket(bucket, evicted)
            else:
                return False
        return True

    def delete(self, digests: Sequence[bytes]) -> None:
        """Delete previously inserted digests. Deleting any other may remove a colliding entry."""
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._locate(digests)
        ).tolist():
            if not (
                self._replace(bucket, fingerprint, 0)
                or self._replace(alt_bucket, fingerprint, 0)
            ):
                raise KeyError(
                    "the filter does not hold a digest that is to be deleted"
                )

    def _locate(
        self, digests: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        digest_halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        fingerprints = digest_halves[:, 0] % self._fingerprints + 1
        buckets = digest_halves[:, 1] & self._last_bucket
        return fingerprints, buckets, self._other_bucket(buckets, fingerprints)

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8)) & self._last_bucket

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
