"""Exact deduplication using a sharded cuckoo filter of document digests.

All digests are inserted, those that occur only once are deleted, and documents are probed against
the rest. A miss is guaranteed to be unique, so its text is never shuffled. Hits are grouped by
digest and full text, so false positives and hash collisions cannot merge different texts.

Texts are compared bytewise, with null treated as empty. The largest ``doc_id`` is kept, nulls last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.llm.cuckoo import CountingCuckooFilter, might_contain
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
    map_cogroups,
    map_columns,
    rows_in,
    text_or_empty,
)
from pulsemill.operators.joins import lookup_join
from pulsemill.session import checkpointed

_SHARDS = pa.schema(
    [("shard", pa.int64()), ("arrays", pa.binary()), ("keys", pa.binary())]
)
_TALLIES = pa.schema([("digest", pa.int64()), ("rows", pa.int64())])
_HITS = pa.schema([("digest", pa.int64()), ("hit", pa.bool_())])


def text_digest() -> Column:
    """Return the 64-bit hash of the text, used as the index key."""
    return F.xxhash64(text_or_empty()).alias("digest")


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of document digests. Each update returns a new index.

    ``table`` has one row per non-empty shard, with its filter and keys. To persist an index, write
    that table and record the number of ``shards``. Input rows must have a ``digest`` column.
    """

    table: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> DigestIndex:
        """Create an empty index. Each shard's filter grows as needed."""
        return cls(spark.createDataFrame(_SHARDS.empty_table()), shards)

    def insert(self, rows: DataFrame) -> DigestIndex:
        """Add the digests of ``rows``, counting every occurrence."""
        return self._change(rows, CountingCuckooFilter.insert)

    def delete(self, rows: DataFrame) -> DigestIndex:
        """Decrement the digest counts for ``rows``, removing digests whose count reaches zero."""
        return self._change(rows, CountingCuckooFilter.delete)

    def repeated(self) -> DigestIndex:
        """Return an index of only the digests that occur more than once."""
        return replace(
            self, table=checkpointed(map_batches(self.table, _drop_singletons, _SHARDS))
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add a ``hit`` column, true for every indexed digest and for rare false positives."""
        if filters := broadcast_shards(self.table):
            probe_fn = partial(_probe_all_shards, filters, self.shards)
            return rows.withColumn("hit", map_columns(probe_fn, "boolean", "digest"))
        hits = probe_shards(
            self._dealt(rows.select("digest")), self.table, _probe_shard, _HITS
        )
        return lookup_join(rows, checkpointed(hits), "digest", "left").fillna(
            False, ["hit"]
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", F.pmod("digest", F.lit(self.shards)))

    def _change(self, rows: DataFrame, action: Callable) -> DigestIndex:
        counts = self._dealt(
            map_batches(rows.select("digest"), _count_digests, _TALLIES)
        )
        table = map_cogroups(
            counts, self.table, ["shard"], partial(_update_shard, action), _SHARDS
        )
        return replace(self, table=checkpointed(table))


def _count_digests(batches: Batches) -> Batches:
    """Pre-aggregate digest counts per batch so that a hot key does not skew the shuffle."""
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch([digests, counts], schema=_TALLIES)


def _update_shard(
    action: Callable, tallies: pa.Table, stored: pa.Table
) -> pa.RecordBatch:
    shard_id, *packed = next(rows_in(stored), None) or [tallies["shard"][0].as_py()]
    cuckoo = CountingCuckooFilter(*packed)
    for digest, count in rows_in(tallies.select(_TALLIES.names)):
        action(cuckoo, digest, count)
    return _serialise_shard(shard_id, cuckoo)


def _drop_singletons(batches: Batches) -> Batches:
    for batch in batches:
        for shard_id, *packed in rows_in(batch, step=1):
            cuckoo = CountingCuckooFilter(*packed)
            for digest in [
                digest for digest, count in cuckoo.holders.items() if count == 1
            ]:
                cuckoo.delete(digest)
            yield _serialise_shard(shard_id, cuckoo)


def _serialise_shard(shard_id: int, cuckoo: CountingCuckooFilter) -> pa.RecordBatch:
    return rows_to_batch(
        [(shard_id, *cuckoo.pack())] if cuckoo.holders else [], _SHARDS
    )


def _probe_all_shards(filters: Broadcast, shards: int, digests: pa.Array) -> pa.Array:
    digests = digests.to_numpy()
    hits = np.zeros(len(digests), bool)
    for shard_id, indices in group_by_shard(digests, shards):
        if shard_id in filters.value:
            hits[indices] = might_contain(filters.value[shard_id], digests[indices])
    return pa.array(hits)


def _probe_shard(tags: bytes, probes: pa.Table) -> pa.RecordBatch:
    digests = probes["digest"].to_numpy()
    hits = might_contain(tags, digests)
    return pa.record_batch([digests[hits], hits[hits]], schema=_HITS)


def _build_duplicate_index(digests: DataFrame) -> DigestIndex:
    return (
        DigestIndex.empty(digests.sparkSession, estimate_shard_count(digests))
        .insert(digests)
        .repeated()
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Identical rows each count towards ``group_size`` and all get the same ``kept`` value.
    """
    sha256 = F.sha2(text_or_empty(), 256).alias("text_sha256")
    hashed = checkpointed(docs.select("doc_id", text_digest(), sha256))
    texts = docs.select("doc_id", text_digest(), text_or_empty().alias("text"))
    duplicate_groups = (
        _build_duplicate_index(hashed)
        .probe(texts)
        .filter("hit")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("largest"), F.count("*").alias("copies"))
        .select(sha256, "largest", "copies")
    )
    keep_id = F.coalesce("largest", "doc_id")
    return lookup_join(
        hashed, checkpointed(duplicate_groups), "text_sha256", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per distinct text."""
    hashed = docs.select(text_digest(), F.struct("*").alias("row"))
    probed = _build_duplicate_index(hashed).probe(hashed)
    deduped = (
        probed.filter("hit")
        .groupBy("digest", text_or_empty("row.text"))
        .agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    )
    return (
        probed.filter(~F.col("hit"))
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def deduplicate_against_stored(
    new_docs: DataFrame, stored: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return the ``new_docs`` whose text is not in the ``stored`` documents covered by ``index``.

    Only new documents that hit the index, and their candidate matches, are shuffled and compared.
    """
    key_columns = [text_digest(), text_or_empty().alias("text")]
    probed = index.probe(new_docs.select(*key_columns, F.struct("*").alias("row")))
    hits = checkpointed(probed.filter("hit"))
    hit_index = DigestIndex.empty(hits.sparkSession, estimate_shard_count(hits)).insert(
        hits
    )
    candidates = hit_index.probe(stored.select(*key_columns)).filter("hit").distinct()
    unmatched = hits.join(checkpointed(candidates), ["digest", "text"], "anti")
    return (
        probed.filter(~F.col("hit"))
        .select("row")
        .union(unmatched.select("row"))
        .select("row.*")
    )
