"""Tokenisation of a chunk of texts into words, represented as byte spans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemill.llm.arrays import SpanHasher, offsets_to_segment_ids, to_utf8_buffers


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def plain(cls, texts: pa.Array) -> WordSpans:
        """Lowercase the texts and split them on whitespace and punctuation."""
        data, text_offsets = to_utf8_buffers(pc.utf8_lower(texts))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        word_mask[_find_multibyte_punctuation(data)] = False
        return cls._from_mask(data, text_offsets, word_mask)

    @classmethod
    def as_written(cls, texts: pa.Array) -> WordSpans:
        """Split the texts on ASCII whitespace, preserving case and punctuation."""
        data, text_offsets = to_utf8_buffers(texts)
        return cls._from_mask(
            data, text_offsets, (data != ord(" ")) & (data - ord("\t") > 4)
        )

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> WordSpans:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def _hasher(self) -> SpanHasher:
        return SpanHasher(self.data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hasher(self.starts, self.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and ``length``-byte prefix hashes for words longer than the prefix."""
        word_ids = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_ids]
        return self.texts[word_ids], ~self._hasher(starts, starts + length)


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F."""
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] - 0xE2 < 2) & (data[1:] == 0x80))
    return np.concatenate(
        [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
    )
