"""Line-level deduplication across documents using a sharded minimal perfect hash.

Lines are counted by shuffling only their 128-bit hashes. Distinct hashes that occur in more than
one document are partitioned into shards. In each shard, a perfect hash indexes three compact
arrays: a fingerprint to reject unindexed lines, the document count, and the largest ``doc_id``.
Each document's lines are looked up in those arrays, so lines are never joined or regrouped.

Lines are split on line feeds, and an empty or null text is one empty line. A line's key is the line
stripped of leading and trailing ASCII whitespace, with A to Z lowercased. Every row counts as a
document, including duplicate rows, and a null ``doc_id`` sorts lowest.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pulsemill.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from pulsemill.llm.perfect_hash import PerfectHash
from pulsemill.llm.shards import (
    probe_shards,
    broadcast_shards,
    group_by_shard,
    estimate_shard_count,
)
from pulsemill.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    map_groups,
    readable_text,
    rows_in,
)
from pulsemill.session import checkpointed

_NULL_ID_SENTINEL = -(2**63)
_DOCS_PER_STEP = 2048

_HASH_SCHEMA = pa.schema([(name, pa.int64()) for name in ("holder", "high", "low")])
_SHARD_SCHEMA = pa.schema([("shard", pa.int64()), ("arrays", pa.binary())])
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_dropped": pa.int64(),
    }
)


class LineShard(NamedTuple):
    """The arrays of one shard. The last three are indexed by perfect hash slot."""

    words: np.ndarray
    levels: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def pack(self) -> bytes:
        """Serialise all arrays into a single byte string."""
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> LineShard:
        """Deserialise a shard written by :meth:`pack`."""
        stream = io.BytesIO(packed)
        return cls(*(np.load(stream) for _ in cls._fields))

    def surplus(
        self, doc_ids: np.ndarray, hashes: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given their document IDs and (high, low) hashes."""
        high, low = hashes.view(np.uint64).T
        slots = PerfectHash(self.words, self.levels).slots(high, low)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        return (
            is_indexed
            & (self.counts[slots] >= min_docs)
            & (self.keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """An index of lines of at least ``min_chars`` code points that occur in multiple documents."""

    table: DataFrame
    shards: int
    min_chars: int

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = 20) -> LineIndex:
        """Build the index from ``docs``. Map-side aggregation avoids skew from frequent lines."""
        duplicates = checkpointed(
            _line_hashes(docs, min_chars)
            .groupBy("high", "low")
            .agg(F.count("*").alias("count"), F.max("holder").alias("keeper"))
            .filter(F.col("count") > 1)
        )
        shards = estimate_shard_count(duplicates)
        table = map_groups(
            _dealt(duplicates, shards), ["shard"], _build_shard, _SHARD_SCHEMA
        )
        return cls(checkpointed(table), shards, min_chars)

    def clean(self, docs: DataFrame, min_docs: int = 3) -> DataFrame:
        """Return ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped`` for each row.

        Lines whose key occurs in at least ``min_docs`` documents are dropped from all but the one
        with the largest ``doc_id``.
        """
        texts = _select_texts(docs)
        if arrays := broadcast_shards(self.table):
            clean_fn = partial(
                _probe_and_clean, arrays, self.shards, self.min_chars, min_docs
            )
            return map_batches(texts, clean_fn, _CLEANED_SCHEMA)
        probes = _dealt(_line_hashes(docs, self.min_chars), self.shards)
        duplicates_by_doc = (
            probe_shards(
                probes,
                self.table,
                partial(_find_duplicate_lines, min_docs),
                _HASH_SCHEMA,
            )
            .groupBy("holder")
            .agg(F.collect_list(F.array("high", "low")).alias("surplus"))
        )
        flagged = texts.join(checkpointed(duplicates_by_doc), "holder", "left")
        flagged = flagged.select(*texts.columns, "surplus")
        return map_batches(
            flagged, partial(_drop_flagged_lines, self.min_chars), _CLEANED_SCHEMA
        )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Build a line index from ``docs`` and apply :meth:`LineIndex.clean` to the same documents."""
    return LineIndex.of(docs, min_chars).clean(docs, min_docs)


def _select_texts(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    non_null_id = F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("holder")
    return docs.select(
        doc_id, non_null_id, readable_text().cast("binary").alias("text")
    )


def _dealt(hashes: DataFrame, shards: int) -> DataFrame:
    return hashes.withColumn("shard", F.pmod("high", F.lit(shards)))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for chunk in _split_documents(batches, min_chars):
            doc_ids, hashes, _ = _distinct_hashes(chunk)
            yield pa.record_batch([doc_ids, *hashes.T], schema=_HASH_SCHEMA)

    return map_batches(_select_texts(docs), hash_batches, _HASH_SCHEMA)


class _Document(NamedTuple):
    """A document's lines and their key digests (None for keys shorter than ``min_chars``)."""

    doc_id: int | None
    holder: int
    lines: list[bytes]
    digests: list[bytes | None]

    @classmethod
    def split(
        cls, doc_id: int | None, non_null_id: int, text: bytes, min_chars: int
    ) -> _Document:
        lines = text.split(b"\n")
        digests = [
            (
                xxh3_128_digest(key.lower())
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars
                else None
            )
            for key in map(bytes.strip, lines)
        ]
        return cls(doc_id, non_null_id, lines, digests)

    def without(self, duplicate_hashes: np.ndarray) -> tuple:
        digests_to_drop = {hash_pair.tobytes() for hash_pair in duplicate_hashes}
        pairs = zip(self.lines, self.digests, strict=True)
        retained = [line for line, digest in pairs if digest not in digests_to_drop]
        return (
            self.doc_id,
            b"\n".join(retained),
            len(self.lines),
            len(self.lines) - len(retained),
        )


def _split_documents(batches: Batches, min_chars: int) -> Iterator[list[_Document]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DOCS_PER_STEP):
            rows = rows_in(batch.slice(start, _DOCS_PER_STEP))
            yield [_Document.split(*row, min_chars) for row in rows]


def _distinct_hashes(
    docs: list[_Document],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten each document's distinct keys into document IDs, (high, low) hashes and offsets."""
    digest_sets = [set(doc.digests) - {None} for doc in docs]
    offsets = sizes_to_offsets([len(digests) for digests in digest_sets])
    hashes = np.frombuffer(b"".join(map(b"".join, digest_sets)), np.int64).reshape(
        -1, 2
    )
    return (
        np.array([doc.holder for doc in docs])[offsets_to_segment_ids(offsets)],
        hashes,
        offsets,
    )


def _build_shard(lines: pa.Table) -> pa.RecordBatch:
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.of(high, low)
    order = np.argsort(perfect_hash.slots(high, low))
    counts, keep_ids = (lines[name].to_numpy()[order] for name in ("count", "keeper"))
    compact_counts = counts.astype(np.min_scalar_type(counts.max()))
    shard = LineShard(
        perfect_hash.words, perfect_hash.levels, low[order], compact_counts, keep_ids
    )
    return rows_to_batch([(lines["shard"][0].as_py(), shard.pack())], _SHARD_SCHEMA)


def _probe_and_clean(
    arrays: Broadcast, shards: int, min_chars: int, min_docs: int, batches: Batches
) -> Batches:
    load_shard = cache(lambda shard_id: LineShard.unpack(arrays.value[shard_id]))
    for docs in _split_documents(batches, min_chars):
        doc_ids, hashes, offsets = _distinct_hashes(docs)
        drop_mask = np.zeros(len(doc_ids), bool)
        for shard_id, idx in group_by_shard(hashes[:, 0], shards):
            if shard_id in arrays.value:
                drop_mask[idx] = load_shard(shard_id).surplus(
                    doc_ids[idx], hashes[idx], min_docs
                )
        duplicates_by_doc = np.split(
            hashes[drop_mask], sizes_to_offsets(drop_mask)[offsets[1:-1]]
        )
        yield rows_to_batch(
            map(_Document.without, docs, duplicates_by_doc), _CLEANED_SCHEMA
        )


def _find_duplicate_lines(
    min_docs: int, arrays: bytes, probes: pa.Table
) -> pa.RecordBatch:
    doc_ids, *hash_cols = (probes[name].to_numpy() for name in _HASH_SCHEMA.names)
    drop_mask = LineShard.unpack(arrays).surplus(
        doc_ids, np.column_stack(hash_cols), min_docs
    )
    return pa.record_batch(
        [col[drop_mask] for col in (doc_ids, *hash_cols)], schema=_HASH_SCHEMA
    )


def _drop_flagged_lines(min_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        rows = (
            _Document.split(*row, min_chars).without(
                np.array(duplicate_hashes or (), np.int64)
            )
            for *row, duplicate_hashes in rows_in(batch)
        )
        yield rows_to_batch(rows, _CLEANED_SCHEMA)
