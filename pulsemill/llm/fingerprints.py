"""Document fingerprinting by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is split into phrases of a few symbols, each phrase is hashed, and the hashes are parsed
recursively until one remains. Phrase boundaries are chosen by deterministic coin tossing (Cole and
Vishkin, 1986), which depends only on a few neighbouring symbols. A passage therefore produces the
same phrase hashes wherever it occurs, except for a few at its ends on each level.

A fingerprint is the root hash of the text followed by a MinHash sketch of its phrase hashes. Null
and empty texts have the same fingerprint and no phrases. Nothing here requires a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    iter_chunks,
    combine_hashes,
    run_start_mask,
    to_utf8_buffers,
)
from pulsemill.llm.tasks import Batches, map_batches, map_columns, readable_text

SKETCH_BINS = 128

# Shorter phrases are common to all texts in a language, so they are excluded from the sketch.
MIN_SKETCHED_CHARS = 8
# Short texts need shorter phrases, so the minimum is capped at the text length divided by this.
MIN_SKETCHED_PARTS = 32

_EMPTY_BIN = np.iinfo(np.uint64).max

_PHRASE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "level", "start", "length", "name"], pa.int64())
)


class PhraseLevel(NamedTuple):
    """The phrases of one parse level: their hashes, text indices, and spans in code points."""

    names: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def parse_phrase_levels(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield the phrase levels of a chunk of texts bottom-up, stopping at each text's root."""
    hashes = np.frombuffer(
        str(to_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    text_offsets = sizes_to_offsets(sizes)
    active = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[active])
    positions = np.arange(len(hashes))
    while len(active):
        hashes, positions, offsets = _collapse_runs(hashes, positions, offsets)
        landmarks = np.flatnonzero(_find_landmarks(hashes, offsets))
        hashes = SpanHasher(hashes)(landmarks, np.append(landmarks[1:], len(hashes)))
        positions = positions[landmarks]
        offsets = np.searchsorted(landmarks, offsets)
        counts = np.diff(offsets)
        text_ids = np.repeat(active, counts)
        ends = np.roll(positions, -1)
        ends[offsets[1:] - 1] = text_offsets[active + 1]
        yield PhraseLevel(
            hashes, text_ids, positions - text_offsets[text_ids], ends - positions
        )
        if counts.min() == 1:
            unfinished = np.repeat(counts > 1, counts)
            hashes = hashes[unfinished]
            positions = positions[unfinished]
            active = active[counts > 1]
            offsets = sizes_to_offsets(counts[counts > 1])


def _collapse_runs(
    hashes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Hash each run by its symbol and length, as coin tossing needs adjacent symbols to differ."""
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(starts, append=len(hashes))
    hashes = hashes[starts].astype(np.uint64)
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = combine_hashes(hashes[runs], run_lengths[runs].view(np.uint64))
    return hashes, positions[starts], np.searchsorted(starts, offsets)


def _find_landmarks(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag phrase starts: the local maxima of a three-colouring, two to four symbols apart."""
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1

    def get_neighbours(colours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = np.roll(colours, 1)
        right = np.roll(colours, -1)
        left[first_idx], right[last_idx] = colours[first_idx], colours[last_idx]
        return left, right

    # Each round replaces a colour with the index and value of the lowest bit that differs from its
    # left neighbour. Neighbours stay distinct, and 64 bits reduce to 128, 14, 8 and 6 colours.
    colours = hashes
    for _ in range(4):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[first_idx] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    for extra_colour in (5, 4, 3):
        left, right = get_neighbours(colours)
        has_zero = (left == 0) | (right == 0)
        has_one = (left == 1) | (right == 1)
        free_colour = has_zero.view(np.uint8) + (has_zero & has_one)
        colours -= (colours == extra_colour) * (extra_colour - free_colour)
    left, right = get_neighbours(colours)
    is_landmark = (colours > left) & (colours > right)
    is_landmark[np.minimum(first_idx + 1, last_idx)] = False
    is_landmark[first_idx] = True
    return is_landmark


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Return the hex-encoded fingerprints of non-null texts."""
    encoded = (
        row.tobytes().hex()
        for chunk in iter_chunks(texts)
        for row in _compute_sketches(chunk)
    )
    return pa.array(encoded, pa.string())


def _compute_sketches(texts: pa.Array) -> np.ndarray:
    """Return a uint16 row per text: its root hash, then a MinHash tag per bin (0 if empty)."""
    sizes = pc.utf8_length(texts).to_numpy()
    min_lengths = np.minimum(sizes // MIN_SKETCHED_PARTS, MIN_SKETCHED_CHARS)
    roots = np.zeros((len(texts), 1), np.uint64)
    bins = np.full(len(texts) * SKETCH_BINS, _EMPTY_BIN, np.uint64)
    for hashes, text_ids, _, lengths in parse_phrase_levels(texts):
        idx = np.flatnonzero(lengths >= min_lengths[text_ids])
        hashes, text_ids, is_root = (
            hashes[idx],
            text_ids[idx],
            lengths[idx] == sizes[text_ids[idx]],
        )
        np.minimum.at(
            bins, text_ids * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64), hashes
        )
        roots[text_ids[is_root], 0] = hashes[is_root]
    tags = np.where(bins == _EMPTY_BIN, 0, (bins // SKETCH_BINS) % 0xFFFF + 1).astype(
        np.uint16
    )
    return np.hstack([roots.view(np.uint16), tags.reshape(len(texts), SKETCH_BINS)])


def fingerprint(text: Column | str = "text") -> Column:
    """Return the fingerprint of the whole text. Equal texts have equal fingerprints."""
    return map_columns(fingerprint_texts, "string", readable_text(text))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns the fraction of non-empty bins that match: 1 for two empty texts, null for a null input.
    """

    def extract_tags(column: Column | str) -> Column:
        return F.regexp_extract_all(
            F.right(column, F.lit(4 * SKETCH_BINS)), F.lit("...."), 0
        )

    def compare_tags(left_tag: Column, right_tag: Column) -> Column:
        return F.when(
            (left_tag != "0000") | (right_tag != "0000"), left_tag == right_tag
        )

    bin_matches = F.array_compact(
        F.zip_with(extract_tags(left), extract_tags(right), compare_tags)
    )
    # Wrap the bins in a one-element array so they are evaluated once instead of three times.
    return F.transform(
        F.array(bin_matches),
        lambda bins: F.when(F.array_size(bins) == 0, 1.0).otherwise(
            F.array_size(F.array_remove(bins, False)) / F.array_size(bins)
        ),
    )[0]


def extract_phrases(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return ``name``, ``level``, ``start`` and ``length`` for phrases of at least ``min_chars``.

    Phrases are emitted per input row with its ``doc_id``. ``name`` is the phrase hash, so grouping
    by it finds passages shared between documents. Offsets are zero-based and in code points.
    """
    texts = docs.select(F.col("doc_id").cast("long"), readable_text().alias("text"))
    return map_batches(
        texts, partial(_extract_phrase_batches, min_chars), _PHRASE_SCHEMA
    )


def _extract_phrase_batches(min_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_chunks(batch["text"]):
            for level, (hashes, text_ids, starts, lens) in enumerate(
                parse_phrase_levels(texts), 1
            ):
                idx = np.flatnonzero(lens >= min_chars)
                span_columns = [np.full(len(idx), level), starts[idx], lens[idx]]
                columns = [
                    doc_ids.take(text_ids[idx]),
                    *span_columns,
                    hashes[idx].view(np.int64),
                ]
                yield pa.record_batch(columns, schema=_PHRASE_SCHEMA)
            doc_ids = doc_ids[len(texts) :]
