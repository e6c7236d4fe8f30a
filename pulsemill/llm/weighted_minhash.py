"""TF-IDF weighted word shingles, weighted MinHash signatures, and exact Jaccard similarity."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pulsemill.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    iter_chunks,
    combine_hashes,
    offsets_to_segment_ids,
    run_start_mask,
)
from pulsemill.llm.words import WordSpans

# Number of hash buckets for document frequencies, independent of corpus size.
FREQUENCY_BUCKETS = 1 << 20

_TABLE_BITS = 12
_SHINGLES_PER_STEP = 256
_COLUMNS_PER_STEP = 2048


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's ``width``-word shingles, including duplicates.

    A text shorter than ``width`` produces one shingle, and a text without words produces none.
    """
    for chunk in iter_chunks(texts):
        words = WordSpans.plain(chunk)
        word_counts = np.diff(words.bounds)
        offsets = sizes_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
        text_ids = offsets_to_segment_ids(offsets)
        starts = np.arange(offsets[-1]) + (words.bounds - offsets)[text_ids]
        hashes = SpanHasher(words.hashes())(
            starts, starts + np.minimum(word_counts, width)[text_ids]
        )
        for start, end in pairwise(offsets.tolist()):
            yield np.sort(hashes[start:end])


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Map shingle hashes to document frequency buckets, preserving sort order."""
    return (hashes // (2**64 // FREQUENCY_BUCKETS)).view(np.int64)


def compute_idf(doc_freqs: np.ndarray, num_docs: int, smoothing: float) -> np.ndarray:
    """Compute the smoothed inverse document frequency for each entry in ``doc_freqs``.

    Each shingle is assumed to occur in an extra ``smoothing`` fraction of the corpus. Otherwise, a
    large cluster of near-duplicates would downweight its shared shingles and go undetected.
    """
    doc_fraction = (np.minimum(doc_freqs, num_docs) + 1) / (num_docs + 1)
    return (1 - np.log((doc_fraction + smoothing) / (1 + smoothing))).astype(np.float32)


def compute_tf_idf(
    hashes: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in sorted ``hashes`` and their TF-IDF weights."""
    run_starts = np.flatnonzero(run_start_mask(hashes))
    unique_hashes = hashes[run_starts]
    return (
        unique_hashes,
        np.diff(run_starts, append=len(hashes)) * idf[buckets(unique_hashes)],
    )


@cache
def _build_variate_tables(samples: int) -> list[np.ndarray]:
    """Build tables of r ~ Gamma(2), beta ~ Uniform, and two exponentials that sum to c ~ Gamma(2).

    A shingle's hash indexes one row per table, which is much cheaper than drawing new variates.
    """
    rng = np.random.RandomState(0)
    shape = (1 << _TABLE_BITS, samples)
    tables = [rng.gamma(2, size=shape), rng.random(shape)]
    tables.extend(rng.exponential(size=(2, *shape)))
    return [table.astype(np.float32) for table in tables]


def compute_signature(
    hashes: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a non-empty weighted set.

    Uses improved consistent weighted sampling (Ioffe, 2010). The probability that two sets match
    on a sample equals their weighted Jaccard similarity.
    """
    r_table, beta_table, *exp_tables = _build_variate_tables(samples)
    shifts = _TABLE_BITS * np.arange(4, dtype=np.uint64)[:, None]
    table_rows = (hashes >> shifts & (1 << _TABLE_BITS) - 1).view(np.int64)
    log_weights = np.log(weights).astype(np.float32)
    sample_ids = np.arange(samples)
    min_log_a = np.full(samples, np.inf, np.float32)
    argmin = np.zeros(samples, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        batch = slice(start, start + _SHINGLES_PER_STEP)
        r = r_table.take(table_rows[0, batch], 0)
        beta = beta_table.take(table_rows[1, batch], 0)
        # log a = log c - r (t - beta + 1), where t = floor(log weight / r + beta); done in place.
        log_a = exp_tables[0].take(table_rows[2, batch], 0)
        log_a += exp_tables[1].take(table_rows[3, batch], 0)
        np.log(log_a, out=log_a)
        level = log_weights[batch, None] / r
        level += beta
        np.floor(level, out=level)
        level -= beta
        level += 1
        level *= r
        log_a -= level
        batch_argmin = log_a.argmin(axis=0)
        batch_min = log_a[batch_argmin, sample_ids]
        argmin = np.where(batch_min < min_log_a, batch_argmin + start, argmin)
        min_log_a = np.minimum(batch_min, min_log_a)
    r = r_table[table_rows[0, argmin], sample_ids]
    beta = beta_table[table_rows[1, argmin], sample_ids]
    levels = np.floor(log_weights[argmin] / r + beta).astype(np.int64)
    return combine_hashes(hashes[argmin], levels.view(np.uint64))


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute the LSH keys of each signature by hashing each band with its band index."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for samples in np.moveaxis(banded, 2, 0):
        keys = combine_hashes(keys, samples)
    return keys


def pairwise_weighted_jaccard(texts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Compute the exact weighted Jaccard matrix from the shingles of a few non-empty texts.

    The n-th occurrence of a shingle in a text is treated as a distinct element. Each sum of minima
    then equals an intersection weight, so a matrix product over shared elements covers all pairs.
    """
    hashes = np.concatenate(texts)
    text_ids = offsets_to_segment_ids(sizes_to_offsets([len(text) for text in texts]))
    weights = idf[buckets(hashes)].astype(float)
    positions = np.arange(len(hashes))
    occurrence = positions - np.maximum.accumulate(
        positions * (run_start_mask(hashes) | run_start_mask(text_ids))
    )
    elements = combine_hashes(hashes, occurrence.view(np.uint64))
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    shared_indices = order[is_shared]
    column_ids = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(texts), len(texts)))
    batch_starts = np.flatnonzero(run_start_mask(column_ids // _COLUMNS_PER_STEP))
    for start, end in pairwise([*batch_starts, len(shared_indices)]):
        entries = shared_indices[start:end]
        columns = column_ids[start:end] % _COLUMNS_PER_STEP
        sqrt_weights = np.zeros((len(texts), columns[-1] + 1))
        sqrt_weights[text_ids[entries], columns] = np.sqrt(weights[entries])
        intersection += sqrt_weights @ sqrt_weights.T
    totals = np.bincount(text_ids, weights)
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)
