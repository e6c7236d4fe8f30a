"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each digest is stored as a 16-bit tag (fingerprint) in one of two four-slot buckets. The filter has
no false negatives and a false positive rate of about 1 in 8,000.
"""

from __future__ import annotations

from array import array

import numpy as np

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_TAG_HASH_MULTIPLIER = 0x5BD1E995


def _tag_and_bucket(digest, num_buckets: int):
    """Return the tag and primary bucket of one or more signed digests. Tag 0 means empty slot."""
    return (digest >> 48) % 0xFFFF + 1, (digest >> 20) & (num_buckets - 1)


def _alternate_bucket(bucket, tag, num_buckets: int):
    """Return a tag's other bucket. The mapping is symmetric, so relocation needs no digest."""
    return (bucket ^ (tag * _TAG_HASH_MULTIPLIER >> 8)) & (num_buckets - 1)


def might_contain(tags: bytes, digests: np.ndarray) -> np.ndarray:
    """Test an array of signed digests for membership in a filter's serialised ``tags``."""
    table = np.frombuffer(tags, np.uint16).reshape(-1, SLOTS_PER_BUCKET)
    tag, primary = _tag_and_bucket(digests, len(table))
    alternate = _alternate_bucket(primary, tag, len(table))
    return ((table[primary] == tag[:, None]) | (table[alternate] == tag[:, None])).any(
        axis=1
    )


class CountingCuckooFilter:
    """A cuckoo filter that also stores each key with its row count.

    Storing the keys makes deletion safe and allows the filter to be resized.
    """

    def __init__(
        self, tags: bytes = bytes(2 * SLOTS_PER_BUCKET), keys: bytes = b""
    ) -> None:
        self._tags = array("H", tags)
        self.holders: dict[int, int] = dict(
            np.frombuffer(keys, np.int64).reshape(-1, 2).tolist()
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialise the tags and keys for the constructor, first shrinking the filter if sparse."""
        if 4 * len(self.holders) < len(self._tags):
            self._rebuild(1 << (len(self.holders) // SLOTS_PER_BUCKET).bit_length())
        return (
            self._tags.tobytes(),
            np.array(list(self.holders.items()), np.int64).tobytes(),
        )

    def insert(self, digest: int, count: int = 1) -> None:
        """Add ``count`` occurrences of ``digest``, doubling the filter if its tag does not fit."""
        if self._slot_of(digest) is not None and digest in self.holders:
            self.holders[digest] += count
            return
        self.holders[digest] = count
        if not self._place(digest):
            self._rebuild(2 * self._buckets)

    def delete(self, digest: int, count: int = 1) -> None:
        """Decrement a digest's count and remove its tag at zero. Unknown digests are ignored."""
        if self.holders.get(digest, 0) > count:
            self.holders[digest] -= count
        elif self.holders.pop(digest, None):
            self._tags[self._slot_of(digest)] = 0

    @property
    def _buckets(self) -> int:
        return len(self._tags) // SLOTS_PER_BUCKET

    def _find(self, tag: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self._tags[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if tag in slots:
                return bucket * SLOTS_PER_BUCKET + slots.index(tag)
        return None

    def _slot_of(self, digest: int) -> int | None:
        tag, bucket = _tag_and_bucket(digest, self._buckets)
        return self._find(tag, bucket, _alternate_bucket(bucket, tag, self._buckets))

    def _place(self, digest: int) -> bool:
        """Insert a tag, evicting others to their alternate buckets. On failure one tag is lost."""
        num_buckets = self._buckets
        tag, bucket = _tag_and_bucket(digest, num_buckets)
        for kick in range(_MAX_KICKS):
            free_slot = self._find(
                0, bucket, _alternate_bucket(bucket, tag, num_buckets)
            )
            if free_slot is not None:
                self._tags[free_slot] = tag
                return True
            victim_slot = bucket * SLOTS_PER_BUCKET + (tag + kick) % SLOTS_PER_BUCKET
            tag, self._tags[victim_slot] = self._tags[victim_slot], tag
            bucket = _alternate_bucket(bucket, tag, num_buckets)
        return False

    def _rebuild(self, num_buckets: int) -> None:
        self._tags = array("H", bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        if not all(map(self._place, self.holders)):
            self._rebuild(2 * num_buckets)
