"""NumPy views of Arrow string arrays, and vectorised span hashing."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process texts in chunks of about this size so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 64

_HASH_BASE = 0x9E3779B97F4A7C15
_NUM_CACHED_POWERS = 2 * CHUNK_BYTES


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each ``(left, right)`` pair."""
    return mix64(left * _HASH_BASE + right)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    num_offsets = texts.offset + len(texts) + 1
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if is_large_type else np.int32, num_offsets
    )[texts.offset :]
    utf8_bytes = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return utf8_bytes, (offsets - offsets[0]).astype(np.int64)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes, without ever splitting a text."""
    if len(texts):
        ends = to_utf8_buffers(texts)[1][1:] + _BYTES_PER_ROW * np.arange(len(texts))
        split_indices = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
            yield texts[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


class SpanHasher:
    """Computes a position-independent Rabin-Karp hash of any sequence span in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        powers, self._inverses = (
            _get_cached_powers()
            if count <= _NUM_CACHED_POWERS
            else _compute_powers(count)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(symbols * powers[:count], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Spans must be non-empty."""
        content_hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[
            starts
        ]
        return combine_hashes(content_hashes, (ends - starts).view(np.uint64))


def _compute_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _get_cached_powers() -> list[np.ndarray]:
    return _compute_powers(_NUM_CACHED_POWERS)
