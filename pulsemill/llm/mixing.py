"""Mix sources to target weights using a hypergeometric splitting tree, in pure Spark SQL.

1. Each source gets a target word count, which is divided into an exact quota of equal-sized blocks.
2. A source's documents are concatenated in pseudo-random order, once per allowed repeat. Each copy
   is assigned to the block containing its midpoint, so documents are never split and a source
   misses its target by at most half a document.
3. The tree splits the quotas among the output shards, which receive disjoint ranges of blocks.
4. Each shard is shuffled locally.

Null is treated as a separate source. Documents with no words are never sampled. Every row counts as
a document, even if its id is null or duplicated. The sources table is processed in a single task,
so there should be at most thousands of sources; an individual source can be of any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.llm.hypergeometric import split_among_shards
from pulsemill.operators.joins import lookup_join
from pulsemill.session import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The mix targets ``volume`` times the corpus word count and includes each document at most
    ``max_repeats`` times.
    """

    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with null last."""
    return F.lit([float(weight) for weight in weights])[F.col("kind") % len(weights)]


def mix_usage(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each input row's word count (``size``) and the words it adds to the mix (``taken``).

    ``source_size`` and ``target`` describe the row's source, and ``shards`` lists its output shards.
    """
    doc_columns = ["doc_id", "size", "source_size", "target", "source"]
    return (
        _assign_copies_to_shards(docs, weight, config)
        .groupBy("kind", "lane", "place", *doc_columns)
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        .withColumn("taken", F.col("size") * F.size("shards"))
        .select(*doc_columns[:-1], "taken", "source", "shards")
    )


def mix_shards(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the ``shard`` and input ``row`` of each sampled copy.

    Each shard's rows are placed in a single partition, in pseudo-random order.
    """
    sampled = (
        _assign_copies_to_shards(docs, weight, config)
        .filter(F.isnotnull("shard"))
        .select("key", "copy", "shard")
    )
    unique_rows = docs.select(_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return (
        unique_rows.join(sampled, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64("copy", "key", F.lit(config.seed)))
        .select("shard", "row")
    )


def mix_documents(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows of ``docs`` in :func:`mix_shards` order, once per sampled copy."""
    return mix_shards(docs, weight, config).select("row.*")


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "key"
    )


def _assign_copies_to_shards(
    docs: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Return every allowed copy of each document with its ``shard``, which is null if unsampled."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    doc_sizes = checkpointed(
        docs.select(_row_key(), source_key, word_count.alias("size"))
    )
    sources = checkpointed(_compute_quotas(doc_sizes, weight, config))
    copies = _shuffle_with_word_offsets(
        lookup_join(doc_sizes, sources, "origin"), config.seed
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1))))
    midpoint = F.col("copy") * F.col("source_size") + F.col("end") - F.col("size") / 2
    block_words = F.coalesce(F.try_divide("target", "quota"), F.lit(config.block_words))
    # Documents with no words get negative block ids, which are never assigned to a shard.
    block = F.when(F.col("size") > 0, F.floor(midpoint / block_words)).otherwise(
        -1 - F.col("lane")
    )
    copies = copies.withColumns({"block": block, "doc_id": F.col("key.doc_id")})
    return copies.join(
        _assign_blocks_to_shards(sources, config), ["kind", "block"], "left"
    )


def _compute_quotas(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` word count and block ``quota`` by water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming that all
    earlier ones are saturated gives a lower bound on the words per unit of weight. The largest of
    these bounds is the exact value.
    """
    cap = F.col("source_size") * config.max_repeats
    source_weight = F.col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, source_weight).asc_nulls_last(), "kind"
    )
    budget = F.sum("source_size").over(global_window) * config.volume
    saturated_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum(source_weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    words_per_weight = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("lanes"),
        )
        .withColumn("source", F.col("origin.source"))
        .withColumn(
            "kind", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", weight)
        .withColumn("level", F.try_divide(budget - saturated_words, remaining_weight))
        .withColumn(
            "target", F.least(cap.cast("double"), words_per_weight * source_weight)
        )
        .withColumn("quota", F.ceil(F.col("target") / config.block_words))
        .drop("weight", "level")
    )


def _shuffle_with_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Permute each source's documents and add the running word count at the ``end`` of each one.

    A source with n documents is hashed into sqrt(n) buckets (``lane``), which keeps each window
    partition to roughly sqrt(n) rows.
    """
    docs = docs.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    docs = docs.withColumn("lane", F.pmod("draw", "lanes"))
    bucket_sizes = docs.groupBy("kind", "lane").agg(F.sum("size").alias("words"))
    bucket_start = F.sum("words").over(
        Window.partitionBy("kind").orderBy("lane")
    ) - F.col("words")
    bucket_window = Window.partitionBy("kind", "lane").orderBy("draw", "key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = bucket_sizes.select("kind", "lane", bucket_start.alias("before"))
    return docs.join(offsets, ["kind", "lane"]).withColumns(
        {
            "end": F.col("before") + running_total,
            "place": F.row_number().over(bucket_window),
        }
    )


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each ``block`` of each source (indexed by ``kind``) to a ``shard``."""
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(1, -(-num_blocks // config.blocks_per_shard))
    quotas = F.sort_array(F.collect_list(F.struct("kind", "quota")))["quota"]
    ranges = split_among_shards(
        sources.agg(quotas.alias("counts")), num_shards, config.seed
    )
    block = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    # This is derived from a single row, so without the merge hint Spark would underestimate its
    # size and broadcast it.
    assignments = ranges.filter(F.col("count") > 0).select(
        "kind", block.alias("block"), "shard"
    )
    return assignments.hint("merge")
