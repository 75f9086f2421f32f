"""A cuckoo filter of 64-bit digests, for one bucket of the exact-duplicate index.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). With four 16-bit fingerprints
per filter bucket, the false positive rate is about 1 in 8,000 and there are no false negatives.
"""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY = 0


def _mix_hash(value: int) -> int:
    """Return a uniform 48-bit hash, even though digests in one index bucket share a remainder."""
    return (value * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 16


class CuckooFilter:
    """A filter with a power-of-two bucket count and two candidate buckets per fingerprint."""

    def __init__(self, slots: list[int]):
        self._slots = slots
        self.nests = len(slots) // _SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, num_buckets: int = 16) -> "CuckooFilter":
        return cls([_EMPTY] * (num_buckets * _SLOTS_PER_BUCKET))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").tolist())

    def to_bytes(self) -> bytes:
        return np.array(self._slots, "<u2").tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, buckets = self._locate(digest)
        return any(fingerprint in self._nest(bucket) for bucket in buckets)

    def add(self, digest: int) -> bool:
        """Add a digest. Return False on overflow, which drops a fingerprint and needs a rebuild."""
        fingerprint, (primary_bucket, bucket) = self._locate(digest)
        if self._replace(primary_bucket, _EMPTY, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
            slot = (
                bucket * _SLOTS_PER_BUCKET
                + _mix_hash(fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: int) -> None:
        """Remove a digest. If it was never added, this may delete a colliding fingerprint."""
        fingerprint, buckets = self._locate(digest)
        if not any(self._replace(bucket, fingerprint, _EMPTY) for bucket in buckets):
            raise KeyError(digest)

    def _locate(self, digest: int) -> tuple[int, tuple[int, int]]:
        bucket_hash, fingerprint = divmod(_mix_hash(digest), 0xFFFF)
        bucket = bucket_hash % self.nests
        return fingerprint + 1, (bucket, self._other(bucket, fingerprint + 1))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ _mix_hash(fingerprint)) % self.nests

    def _nest(self, bucket: int) -> list[int]:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        if found := old in (entries := self._nest(bucket)):
            self._slots[bucket * _SLOTS_PER_BUCKET + entries.index(old)] = new
        return found


class CountingDigestFilter:
    """A cuckoo filter backed by an exact reference count for each live digest.

    The counts make deletion safe and are used to rebuild the filter at twice the size on overflow.
    """

    def __init__(
        self,
        cuckoo_filter: CuckooFilter | None = None,
        copies: dict[int, int] | None = None,
    ):
        self.filter = cuckoo_filter or CuckooFilter.empty()
        self.copies = copies or {}

    def insert(self, digest: int, copies: int = 1) -> bool:
        """Insert copies of a digest and return whether any of them was a filter hit."""
        hit = digest in self.filter
        if hit and digest in self.copies:
            self.copies[digest] += copies
            return True
        self.copies[digest] = copies
        inserted = self.filter.add(digest)
        while not inserted:
            self.filter = CuckooFilter.empty(2 * self.filter.nests)
            inserted = all(map(self.filter.add, self.copies))
        return hit or copies > 1

    def delete(self, digest: int, copies: int = 1) -> bool:
        """Decrement a digest's count, removing it at zero, and return whether it was present."""
        if digest not in self.copies:
            return False
        self.copies[digest] -= copies
        if self.copies[digest] <= 0:
            del self.copies[digest]
            self.filter.remove(digest)
        return True
