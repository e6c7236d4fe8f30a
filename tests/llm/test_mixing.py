"""Tests for hypergeometric sampling, tree-based shard splitting and source mixing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.llm.hypergeometric import multivariate_hypergeometric, split_among_shards
from pulsemill.llm.mixing import (
    MixConfig,
    cycled_weights,
    mix_documents,
    mix_shards,
    mix_usage,
    named_weights,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

SMALL_SHARD_RECIPE = MixConfig(
    volume=1.5, max_repeats=2, block_words=40, blocks_per_shard=25
)


def make_counts_column(*counts: int):
    return F.lit(list(counts)).cast("array<bigint>").alias("counts")


def test_samples_follow_hypergeometric_distribution(spark):
    counts, trials = (3, 0, 5, 2), 20_000
    draw = multivariate_hypergeometric(
        make_counts_column(*counts), F.lit(4).cast("long"), F.col("id")
    )
    histogram = spark.range(trials).groupBy(draw).count().collect()
    assert len(histogram) == 11
    for sample, observed in histogram:
        expected = trials * math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_split_assigns_each_item_once_to_equal_sized_shards(spark):
    counts, num_shards = (20_000, 0, 7, 9_993), 300
    ranges = split_among_shards(
        spark.range(1).select(make_counts_column(*counts)), num_shards, seed=0
    ).collect()
    items, shard_sizes = defaultdict(list), Counter()
    for shard, category, start, count in ranges:
        items[category] += range(start, start + count)
        shard_sizes[shard] += count
    assert [sorted(items[category]) for category in range(4)] == [
        list(range(count)) for count in counts
    ]
    assert shard_sizes == dict.fromkeys(range(num_shards), 100)
    variance = np.var([count for _, category, _, count in ranges if category == 0])
    assert variance == pytest.approx(100 * 2 / 9, rel=0.25)


def test_targets_are_capped_redistributed_and_met(spark):
    # Of 9,000 words, B's weight of 5 would give it 3,462, but its cap is 1,000. The null source
    # would then get 5,000, but is capped at 4,000. That leaves 4,000 for weights of 2 and 1.
    word_counts = {"B": 500, "a": 2000, "é": 1500, None: 2000}
    targets = {"B": 1000, "a": 8000 / 3, "é": 4000 / 3, None: 4000}
    sources = [
        source for source, count in word_counts.items() for _ in range(count // 10)
    ]
    docs = documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 2 * 10), source)
            for n, source in enumerate(sources)
        ],
    )
    weight = cycled_weights([5, 2, 1])
    usage = mix_usage(docs, weight, SMALL_SHARD_RECIPE)
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    rows = usage.collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {word_counts[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * (word_counts[source] // 10)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 7.5
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)

    mixed = mix_shards(docs.repartition(5), weight, SMALL_SHARD_RECIPE).collect()
    assignments = [(row.doc_id, shard) for row in rows for shard in row.shards]
    assert_rows_equal([(row.doc_id, shard) for shard, row in mixed], assignments)
    order = [row.source for shard, row in mixed if shard == 0]
    assert len({shard for shard, _ in mixed}) == 10
    assert sum(a != b for a, b in zip(order, order[1:], strict=False)) > len(order) / 2


def test_edge_case_rows(spark, odd_docs):
    config = MixConfig(volume=2, max_repeats=2)
    usage = mix_usage(odd_docs, cycled_weights([1]), config).select(
        "doc_id", "size", "taken"
    )
    sizes = [(doc_id, len((text or "").split())) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows_equal(usage, [(doc_id, size, 2 * size) for doc_id, size in sizes])
    sampled_rows = [row for row in EDGE_CASE_ROWS if row[2] in ("a", None) and row[1]]
    mixed = mix_documents(odd_docs, named_weights({"a": 1, None: 3}), config)
    assert_rows_equal(mixed, documents(spark, 2 * sampled_rows))


def test_empty_input(no_docs):
    assert mix_usage(no_docs, cycled_weights([1])).collect() == []
