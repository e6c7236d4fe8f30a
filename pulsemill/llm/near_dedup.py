"""Near-duplicate detection with weighted MinHash of TF-IDF shingles, LSH and exact verification.

1. The first pass computes the document frequency of each hashed shingle across the corpus.
2. The second pass computes each text's signature by consistent weighted sampling. Texts whose
   signatures match on an entire band share an LSH bucket.
3. Overlapping buckets are merged into a candidate group (``family``), so each text is shuffled
   about once rather than once per band.
4. Groups are split into tiles of bounded size. Each tile computes exact weighted Jaccard
   similarities and emits only a spanning forest of its matches rather than every matching pair.
5. The connected components of these links are the duplicate clusters (``class_id``).

Identical texts, including null and empty ones, are merged first and always share a cluster. A text
with no words matches only its exact duplicates. Rows are keyed by text, so ids may be null or
duplicated.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.graph.components import connected_components
from pulsemill.llm import weighted_minhash as minhash
from pulsemill.llm.arrays import sizes_to_offsets
from pulsemill.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    map_groups,
    readable_text,
    rows_in,
    text_or_empty,
)
from pulsemill.operators.joins import lookup_join
from pulsemill.session import checkpointed

_COUNT_SLICES = 256
# Fixed cost per text, in shingles, counted against a block's budget.
_TEXT_OVERHEAD = 1000
# Counting a candidate group's shingles costs about as much as comparing it with this many blocks.
_BLOCKS_PER_COUNT = 4
_ROUNDING = 1e-9

_COUNTS = pa.schema(
    [("slice", pa.int32()), ("documents", pa.int64()), ("counts", pa.binary())]
)
_SIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("key", pa.binary()),
        ("shingles", pa.int64()),
        ("buckets", pa.list_(pa.int64())),
    ]
)
_LINKS = pa.schema(
    [("family", pa.int64()), ("key", pa.binary()), ("root", pa.binary())]
)
_WEIGHED = pa.schema(
    [("family", pa.int64()), ("key", pa.binary()), ("total", pa.float64())]
    + [("shingle", pa.int64()), ("weight", pa.float64())]
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 7 in 10,000 at similarity 0.8 and 1 in 80
    million at 0.9. ``block_shingles`` bounds task memory without limiting which texts are compared.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    samples_per_band: int = 6
    idf_smoothing: float = 0.01
    block_shingles: int = 400_000


def near_duplicate_classes(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    ``class_id`` is the smallest ``doc_id`` in the cluster. ``kept`` marks the rows that have that
    document's id and text.
    """
    signatures, texts, linked_texts = _cluster_near_duplicates(docs, settings)
    text_clusters = texts.select("key", "first", "copies").join(
        linked_texts, "key", "left"
    )
    assignments = text_clusters.select(
        "key",
        F.coalesce("leader.first", "first").alias("class_id"),
        F.coalesce("class_size", "copies").alias("class_size"),
        (F.coalesce("leader.key", "key") == F.col("key")).alias("leads"),
    )
    is_canonical = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    doc_clusters = lookup_join(
        signatures.select("doc_id", "key"), checkpointed(assignments), "key"
    )
    return doc_clusters.select(
        "doc_id", "class_id", "class_size", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, keeping the smallest ``doc_id`` (nulls last)."""
    _, _, linked_texts = _cluster_near_duplicates(docs, settings)
    duplicate_keys = linked_texts.filter(F.col("leader.key") != F.col("key")).select(
        "key"
    )
    return (
        docs.select(_text_key(), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(
            F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id")).alias("row")
        )
        .join(duplicate_keys, "key", "anti")
        .select("row.*")
    )


def _text_key() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("key")


def _cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row LSH signatures, the distinct texts and the cluster of each linked text."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _text_key(), readable_text().alias("text")
    )
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs, settings))
    signatures = checkpointed(
        map_batches(keyed_docs, partial(_compute_signatures, settings, idf), _SIGNED)
    )
    texts = checkpointed(
        signatures.groupBy("key", "shingles", "buckets").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    candidate_groups = checkpointed(_build_candidate_groups(texts))
    # The candidate set grows with the corpus, so use a sort-merge join regardless of input size.
    contents = keyed_docs.select("key", "text").dropDuplicates(["key"])
    contents = contents.join(candidate_groups.hint("merge"), "key", "semi")
    verifier = _CandidateVerifier(checkpointed(contents), settings, idf)
    links = verifier.links(candidate_groups)
    endpoints = [F.col("key"), F.col("root")]
    directions = [
        F.struct(src.alias("src"), dst.alias("dst"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    edges = links.select(
        F.inline(F.array(*directions)), F.lit(1).cast("long").alias("weight")
    )
    components = connected_components(edges).select(
        F.col("user_id").alias("key"), "component_id"
    )
    members = components.join(texts.select("key", "first", "copies"), "key")
    members = checkpointed(members, replaces=[candidate_groups, verifier.contents])
    clusters = members.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("first"), "first", "key")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    linked_texts = lookup_join(members, clusters, "component_id").select(
        "key", "leader", "class_size"
    )
    return signatures, texts, linked_texts


def shingle_weights(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> np.ndarray:
    """Compute the inverse document frequency of each shingle bucket (4 MB for any corpus size)."""
    texts = docs.select(readable_text().alias("text"))
    partial_counts = map_batches(
        texts, partial(_count_document_frequencies, settings.shingle_words), _COUNTS
    )
    doc_freqs = np.zeros(minhash.FREQUENCY_BUCKETS, np.int64)
    num_docs = 0
    for slice_id, num_docs, counts in rows_in(
        map_batches(
            partial_counts.repartition("slice"), _merge_document_frequencies, _COUNTS
        ).toArrow()
    ):
        doc_freqs.reshape(_COUNT_SLICES, -1)[slice_id] = _unpack_counts(
            counts, num_docs
        )
    return minhash.compute_idf(doc_freqs, num_docs, settings.idf_smoothing)


def _pack_counts(counts: np.ndarray, num_docs: int) -> bytes:
    return counts.astype(np.min_scalar_type(num_docs)).tobytes()


def _unpack_counts(counts: bytes, num_docs: int) -> np.ndarray:
    return np.frombuffer(counts, np.min_scalar_type(num_docs)).astype(np.int64)


def _count_document_frequencies(width: int, batches: Batches) -> Batches:
    doc_freqs, num_docs = np.zeros(minhash.FREQUENCY_BUCKETS, np.uint32), 0
    for batch in batches:
        num_docs += batch.num_rows
        for hashes in minhash.shingles(batch["text"], width):
            # NumPy increments a repeated index only once, so each bucket counts once per document.
            doc_freqs[minhash.buckets(hashes)] += 1
    if num_docs:
        slices = enumerate(doc_freqs.reshape(_COUNT_SLICES, -1))
        yield rows_to_batch(
            [(i, num_docs, _pack_counts(c, num_docs)) for i, c in slices], _COUNTS
        )


def _merge_document_frequencies(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for slice_id, num_docs, counts in rows_in(batch):
            total_docs, total_counts = totals.get(slice_id, (0, 0))
            totals[slice_id] = total_docs + num_docs, total_counts + _unpack_counts(
                counts, num_docs
            )
    yield rows_to_batch(
        [
            (i, total_docs, _pack_counts(c, total_docs))
            for i, (total_docs, c) in totals.items()
        ],
        _COUNTS,
    )


def _compute_signatures(
    settings: NearDedupConfig, idf: Broadcast, batches: Batches
) -> Batches:
    num_samples = settings.bands * settings.samples_per_band
    for batch in batches:
        shingle_counts = np.zeros(batch.num_rows, np.int64)
        signatures = np.zeros((batch.num_rows, num_samples), np.uint64)
        for row, hashes in enumerate(
            minhash.shingles(batch["text"], settings.shingle_words)
        ):
            if len(hashes):
                shingle_counts[row] = len(hashes)
                signatures[row] = minhash.compute_signature(
                    *minhash.compute_tf_idf(hashes, idf.value), num_samples
                )
        keys = (
            minhash.band_keys(signatures[shingle_counts > 0], settings.bands)
            .ravel()
            .view(np.int64)
        )
        offsets = sizes_to_offsets((shingle_counts > 0) * settings.bands).astype(
            np.int32
        )
        buckets = pa.ListArray.from_arrays(offsets, keys)
        yield pa.record_batch(
            [batch["doc_id"], batch["key"], shingle_counts, buckets], schema=_SIGNED
        )


def _build_candidate_groups(texts: DataFrame) -> DataFrame:
    """Assign texts to candidate groups (``family``) so that texts sharing a bucket share a group.

    A text's ``home`` is its largest bucket, and each bucket is assigned to the largest ``home``
    among its texts. ``reach`` sums the sizes of a text's shared buckets and measures its centrality
    within a group.
    """
    bucket_entries = texts.select(
        "key", "shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = checkpointed(
        bucket_entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    candidates = lookup_join(
        bucket_entries, shared_buckets.hint("merge"), "bucket"
    ).groupBy("key", "shingles")
    memberships = checkpointed(
        candidates.agg(
            F.max(F.struct("count", "bucket")).alias("home"),
            F.sum("count").alias("reach"),
            F.collect_list("bucket").alias("buckets"),
        )
    ).withColumn("bucket", F.explode("buckets"))
    bucket_groups = memberships.groupBy("bucket").agg(
        F.max("home")["bucket"].alias("family")
    )
    memberships = memberships.select("bucket", "key", "shingles", "reach")
    return lookup_join(memberships, bucket_groups, "bucket").drop("bucket").distinct()


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates by exact similarity. ``contents`` maps each ``key`` to its ``text``."""

    contents: DataFrame
    settings: NearDedupConfig
    idf: Broadcast

    def links(self, members: DataFrame) -> DataFrame:
        """Return ``key``-to-``root`` links that connect all near duplicates within each group.

        Each block of a group is first compared with itself and with the group's most central text,
        which resolves a set of duplicates of any size in linear time. Only the unresolved texts
        (those not linked to the central text) are then compared with the group's other blocks.
        """
        centre = F.max(F.struct("reach", "key"))["key"].alias("root")
        num_blocks = self._blocks(F.lit(True)).alias("blocks")
        group_stats = checkpointed(members.groupBy("family").agg(num_blocks, centre))
        members = lookup_join(members, group_stats, "family")
        assigned_block = F.array(F.pmod(F.xxhash64("key"), "blocks"))
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        is_centre = F.col("key") == F.col("root")
        is_multi_block = F.col("blocks") > 1
        links = self._compare(
            members, F.when(is_centre, all_blocks).otherwise(assigned_block)
        )
        if group_stats.filter(is_multi_block).isEmpty():
            return links

        resolved = links.withColumn("is_open", F.lit(False))
        remaining = members.filter(is_multi_block & ~is_centre).join(
            resolved, ["family", "key", "root"], "left"
        )
        remaining = self._reblocked(remaining.fillna(True, ["is_open"]))
        large_groups = remaining.filter(F.col("open") > _BLOCKS_PER_COUNT)
        if not large_groups.isEmpty():
            remaining = self._reblocked(
                remaining.join(self._loners(large_groups), ["family", "key"], "anti")
            )
        tiles = _candidate_block_pairs(F.col("is_open"))
        return links.unionByName(self._compare(remaining, tiles))

    def _blocks(self, condition: Column) -> Column:
        cost = F.when(condition, F.col("shingles") + _TEXT_OVERHEAD).otherwise(0)
        return F.ceil(F.sum(cost) / self.settings.block_shingles)

    def _reblocked(self, members: DataFrame) -> DataFrame:
        """Keep the groups that have unresolved texts and recompute their block counts.

        ``open`` counts the blocks of unresolved texts and ``shut`` the blocks of resolved ones.
        """
        members = checkpointed(members.drop("open", "shut"))
        is_unresolved = F.col("is_open")
        block_counts = members.groupBy("family").agg(
            self._blocks(is_unresolved).alias("open"),
            self._blocks(~is_unresolved).alias("shut"),
        )
        return lookup_join(
            members, checkpointed(block_counts.filter(F.col("open") > 0)), "family"
        )

    def _compare(self, members: DataFrame, tiles: Column) -> DataFrame:
        tiled_texts = (
            members.select("family", "key", "reach", F.explode(tiles).alias("tile"))
            .hint("merge")
            .join(self.contents, "key")
        )
        cluster_tile = partial(_cluster_block_pair, self.settings, self.idf)
        return checkpointed(
            map_groups(tiled_texts, ["family", "tile"], cluster_tile, _LINKS)
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return members with too much weight in unshared shingles to match any other member.

        This prunes, in linear time, large groups of texts that only have a long passage in common.
        """
        members = members.select("family", "key")
        texts = members.join(self.contents, "key").select("family", "key", "text")
        compute_weights = partial(
            _compute_text_weights, self.settings.shingle_words, self.idf
        )
        unshared_weights = (
            map_batches(texts, compute_weights, _WEIGHED)
            .groupBy("family", "shingle")
            .agg(
                F.count("*").alias("texts"),
                F.max(F.struct("key", "total", "weight")).alias("of"),
            )
            .filter(F.col("texts") == 1)
            .groupBy("family", "of.key", "of.total")
            .agg(F.sum("of.weight").alias("own"))
        )
        unshared_weights = checkpointed(
            members.join(unshared_weights, ["family", "key"], "left").fillna(0, ["own"])
        )
        min_weights = unshared_weights.groupBy("family").agg(
            F.min("own").alias("least")
        )
        max_similarity = (F.col("total") - F.col("own")) / (
            F.col("total") + F.col("least")
        )
        is_below_threshold = max_similarity < self.settings.threshold - _ROUNDING
        return lookup_join(unshared_weights, min_weights, "family").filter(
            is_below_threshold
        )


def _compute_text_weights(width: int, idf: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        text_shingles = minhash.shingles(batch["text"], width)
        for group_id, key, hashes in zip(
            batch["family"], batch["key"], text_shingles, strict=True
        ):
            shingles, weights = minhash.compute_tf_idf(hashes, idf.value)
            constant_columns = [
                pa.repeat(value, len(weights))
                for value in (group_id, key, weights.sum())
            ]
            columns = [*constant_columns, shingles.view(np.int64), weights]
            yield pa.record_batch(columns, schema=_WEIGHED)


def _candidate_block_pairs(is_unresolved: Column) -> Column:
    """Return the ids of the block pairs (tiles) that contain a text.

    Unresolved (``open``) blocks are numbered first, followed by resolved (``shut``) blocks.
    """
    key_hash = F.xxhash64("key")
    num_unresolved = F.col("open")
    block = F.when(is_unresolved, F.pmod(key_hash, "open")).otherwise(
        num_unresolved + F.pmod(key_hash, "shut")
    )
    num_pairs = F.when(is_unresolved, num_unresolved + F.col("shut")).otherwise(
        num_unresolved
    )
    return F.transform(
        F.sequence(F.lit(0), num_pairs - 1),
        lambda other_block: F.greatest(block, other_block) * num_unresolved
        + F.least(block, other_block),
    )


def _cluster_block_pair(
    settings: NearDedupConfig, idf: Broadcast, tile: pa.Table
) -> pa.RecordBatch:
    """Link each text in a tile to the most central text of its near-duplicate connected component."""
    tile = tile.sort_by([("reach", "descending"), ("key", "descending")])
    text_shingles = list(
        minhash.shingles(tile["text"].combine_chunks(), settings.shingle_words)
    )
    adjacency = (
        minhash.pairwise_weighted_jaccard(text_shingles, idf.value)
        >= settings.threshold - _ROUNDING
    )
    roots = indices = np.arange(len(text_shingles))
    while (
        roots
        != (min_roots := np.where(adjacency, roots, len(text_shingles)).min(axis=1))
    ).any():
        roots = min_roots[min_roots]
    non_roots = np.flatnonzero(roots != indices)
    keys = tile["key"].combine_chunks()
    group_ids = tile["family"].combine_chunks().take(non_roots)
    return pa.record_batch(
        [group_ids, keys.take(non_roots), keys.take(roots[non_roots])], schema=_LINKS
    )
