"""Sampling without replacement in pure Spark SQL, using seeded hashes for reproducibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of tree levels between repartitions.
_LEVELS_PER_STAGE = 8


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items are picked in ``draws`` draws.

    Uses the Gumbel-max trick: the result is the outcome with the highest log probability plus
    Gumbel noise. Outcomes far from the mean are skipped; by Hoeffding's bound, their combined
    probability is below 1e-21.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    min_k = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    max_k = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_mass: Column, best: Column) -> Column:
        return F.struct(log_mass.alias("log_mass"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("amount"), outcome.alias("outcome"))

    def step(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / float(2**52)
        candidate = make_candidate(acc["log_mass"] - F.log(-F.log(uniform)), k)
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        return make_state(
            acc["log_mass"] + F.log(pmf_ratio), F.greatest(acc["best"], candidate)
        )

    initial_state = make_state(F.lit(0.0), make_candidate(F.lit(float("-inf")), min_k))
    return F.aggregate(F.sequence(min_k, max_k), initial_state, step)["best"]["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items from categories sized by ``counts``, returning the number per category."""

    def make_state(total: Column, needed: Column, sampled: Column) -> Column:
        return F.struct(
            total.alias("total"), needed.alias("wanted"), sampled.alias("taken")
        )

    def step(acc: Column, count: Column) -> Column:
        total = acc["total"]
        needed = acc["wanted"]
        sampled = acc["taken"]
        draw = hypergeometric(total, count, needed, F.xxhash64(seed, F.size(sampled)))
        # Wrap the draw in a one-element array so it is evaluated once instead of twice.
        return F.transform(
            F.array(draw),
            lambda n: make_state(total - count, needed - n, F.array_append(sampled, n)),
        )[0]

    initial_state = make_state(
        _array_sum(counts), draws, F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, step)["taken"]


def split_among_shards(counts_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split a population, given as one row with a ``counts`` array, evenly across ``shards``.

    The population is bisected recursively with multivariate hypergeometric draws. This gives the
    same distribution as a full random shuffle without materialising individual items. Items of each
    ``kind`` are indexed from 0, and a ``shard`` gets ``count`` of them starting at ``first``.
    """
    width, counts, offsets, left_counts = map(
        F.col, ("width", "counts", "firsts", "left")
    )
    left_width = F.shiftright(width, 1)
    draws = F.floor(
        _array_sum(counts).cast("decimal(19, 0)") * left_width / width
    ).cast("long")
    sample = multivariate_hypergeometric(
        counts, draws, F.xxhash64(F.lit(seed), "shard", width)
    )
    children = F.array(
        _make_shard_range(F.col("shard"), left_width, offsets, left_counts),
        _make_shard_range(
            F.col("shard") + left_width,
            width - left_width,
            F.zip_with(
                offsets, left_counts, lambda offset, left_count: offset + left_count
            ),
            F.zip_with(
                counts, left_counts, lambda count, left_count: count - left_count
            ),
        ),
    )
    root = _make_shard_range(
        F.lit(0), F.lit(shards), F.transform(counts, lambda count: count * 0), counts
    )
    nodes = counts_df.select(F.inline(F.array(root)))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", sample)
            .select(F.inline(children))
            .filter(width > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                counts_df.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    ranges = nodes.select("shard", F.posexplode(F.arrays_zip(offsets, counts)))
    return ranges.select("shard", "pos", "col.*").toDF(
        "shard", "kind", "first", "count"
    )


def _make_shard_range(
    shard: Column, width: Column, offsets: Column, counts: Column
) -> Column:
    """Build a struct of the item ranges assigned to ``width`` shards starting at ``shard``."""
    return F.struct(
        shard.alias("shard"),
        width.alias("width"),
        offsets.alias("firsts"),
        counts.alias("counts"),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
