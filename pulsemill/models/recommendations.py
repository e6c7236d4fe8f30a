"""Post recommendations based on the recent views and likes of similar users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.clock import DAY, start_of_day, seconds_between
from pulsemill.functions.metrics import is_like, is_view, known
from pulsemill.functions.stats import smoothed_rate
from pulsemill.models.fitting import fit_clusters
from pulsemill.models.likes import RATE_STRENGTH
from pulsemill.operators.joins import SaltedDataFrame, salted_join
from pulsemill.operators.ordering import with_rank, get_top_n_per_group
from pulsemill.periods import Period, date_literal
from pulsemill.session import checkpointed

EMBEDDING = [f"x{dim}" for dim in range(16)]

# Engagement with a post halves in about a day, so view weights decay at the same rate.
HALF_LIFE = DAY

# Weight of a view at the cutoff. Integer weights keep the sums, and therefore the ranking,
# deterministic regardless of the order in which tasks aggregate them.
FULL_WEIGHT = 2**24

# Prior strength, in viewers, for smoothing a post's taste cluster distribution towards uniform.
TASTE_STRENGTH = 5

# Each user's candidate ranks are generated in blocks of this size to limit row size.
RANKS_PER_BLOCK = 1000


def recommend_posts(
    feed: DataFrame,
    cutoff: date,
    count: int = 10,
    num_clusters: int = 16,
    embedding_steps: int = 3,
    clustering_passes: int = 10,
) -> DataFrame:
    """Recommend the top ``count`` posts for each user with a like, using events before ``cutoff``.

    Users are grouped into ``num_clusters`` taste clusters. A post's score for a cluster is the
    product of its time-decayed views, its like rate and the share of its viewers in that cluster.
    A user's candidates are all the posts that someone else has liked and the user has not.

    ``embedding_steps`` is the number of averaging iterations between user and post embeddings: more
    steps give broader clusters. ``clustering_passes`` caps the k-means iterations. Both stages use
    all the rows.
    """
    age = seconds_between(F.min("time"), start_of_day(date_literal(cutoff)))
    recency_weight = F.ceil(
        FULL_WEIGHT * F.pow(F.lit(0.5), age / HALF_LIFE.total_seconds())
    )
    pairs = checkpointed(
        feed.filter(known("user_id", "post_id") & (is_view() | is_like()))
        .filter(Period.all_before(cutoff).covers())
        .groupBy("user_id", "post_id")
        .agg(F.bool_or(is_like()).alias("liked"), recency_weight.alias("freshness"))
    )
    users = checkpointed(
        _cluster_users(pairs, num_clusters, embedding_steps, clustering_passes)
    )
    ranking = with_rank(
        _score_posts(pairs, users, num_clusters),
        ["taste"],
        [F.desc("score"), "post_id"],
    )
    top_posts = _get_top_unliked_posts(ranking, users, pairs.filter("liked"), count)
    return top_posts.select("user_id", "position", "post_id", "score")


def _cluster_users(
    pairs: DataFrame, num_clusters: int, steps: int, passes: int
) -> DataFrame:
    """Return each user's ``taste`` cluster and number of ``likes``.

    Post embeddings are initialised randomly, then averaged alternately by user and by post. This
    power iteration gives users with similar histories similar embeddings, which k-means clusters.
    """
    by_user = SaltedDataFrame.of(pairs, "user_id")
    by_post = SaltedDataFrame.of(pairs, "post_id")
    means = [F.avg(dim).alias(dim) for dim in EMBEDDING]
    likes = F.count_if("liked").alias("likes")
    random_signs = {
        dim: F.signum(F.xxhash64(F.lit(dim), "post_id")) for dim in EMBEDDING
    }
    users = pairs.withColumns(random_signs).groupBy("user_id").agg(*means, likes)
    for _ in range(steps - 1):
        posts = by_user.join(users).groupBy("post_id").agg(*means)
        users = by_post.join(posts).groupBy("user_id").agg(*means, likes)
    users = checkpointed(users)
    centroid = users.agg(*means).fillna(0).first()
    centred_df = users.withColumns(
        {dim: F.col(dim) - centroid[dim] for dim in EMBEDDING}
    )
    norm = F.sqrt(sum(F.col(dim) ** 2 for dim in EMBEDDING)) + 1e-9
    normalised_df = centred_df.withColumn("length", norm).withColumns(
        {dim: F.round(F.col(dim) / F.col("length"), 3) for dim in EMBEDDING}
    )
    features = [F.col(dim) for dim in EMBEDDING]
    cluster_id = fit_clusters(
        normalised_df, features, num_clusters, restarts=2, passes=passes
    )
    return normalised_df.select("user_id", "likes", cluster_id.alias("taste"))


def _score_posts(pairs: DataFrame, users: DataFrame, num_clusters: int) -> DataFrame:
    """Compute the ``score`` of every liked post for each taste cluster."""
    global_rate = pairs.agg(F.avg(F.col("liked").cast("int"))).first()[0] or 0.0
    like_rate = smoothed_rate(
        F.sum("likers"), F.sum("viewers"), global_rate, RATE_STRENGTH
    )
    posts = (
        salted_join(pairs, users, "user_id")
        .groupBy("post_id", "taste")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("liked").alias("likers"),
            F.sum("freshness").alias("attention"),
        )
        .groupBy("post_id")
        .agg(
            (F.sum("attention") / FULL_WEIGHT * like_rate).alias("appeal"),
            F.map_from_entries(F.collect_list(F.struct("taste", "viewers"))).alias(
                "by_taste"
            ),
            F.sum("viewers").alias("viewers"),
            F.sum("likers").alias("likers"),
        )
        .filter(F.col("likers") > 0)
    )
    cluster_viewers = F.coalesce(F.try_element_at("by_taste", "taste"), F.lit(0))
    affinity = smoothed_rate(
        cluster_viewers, F.col("viewers"), 1 / num_clusters, TASTE_STRENGTH
    )
    return posts.withColumn(
        "taste", F.explode(F.sequence(F.lit(0), F.lit(num_clusters - 1)))
    ).select("taste", "post_id", (F.col("appeal") * affinity).alias("score"))


def _get_top_unliked_posts(
    ranking: DataFrame, users: DataFrame, likes: DataFrame, count: int
) -> DataFrame:
    """Return each user's exact top ``count`` unliked posts without scoring every user-post pair.

    For a user with n likes, only the top n + ``count`` posts of their taste cluster are needed.
    """
    max_rank = F.col("likes") + count
    block_end = F.least(F.col("block") + (RANKS_PER_BLOCK - 1), max_rank)
    join_key = F.struct("taste", "rank").alias("place")
    candidate_ranks = (
        users.filter(F.col("likes") > 0)
        .withColumn(
            "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_BLOCK)))
        )
        .repartition("user_id", "block")
        .withColumn("rank", F.explode(F.sequence("block", block_end)))
        .select("user_id", join_key)
    )
    candidates = salted_join(
        candidate_ranks, ranking.select(join_key, "post_id", "score"), "place"
    )
    unliked_posts = candidates.join(likes, ["user_id", "post_id"], "anti")
    return get_top_n_per_group(
        unliked_posts, ["user_id"], [F.desc("score"), "post_id"], count
    )
