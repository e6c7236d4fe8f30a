"""Like models: smoothed like rates per post, and the probability that a view leads to a like."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import is_like, is_view, known, total
from pulsemill.functions.stats import log_gamma, logit, smoothed_rate
from pulsemill.models.fitting import fit_probability
from pulsemill.operators.joins import salted_join
from pulsemill.periods import Period, date_literal
from pulsemill.session import checkpointed

# The prior strength is grid-searched from 1 to MAX_STRENGTH, in steps of one percent.
MAX_STRENGTH = 1000
STRENGTH_STEP = 1.01

# Prior strength, in views, for smoothing user and post like rates towards the global rate.
RATE_STRENGTH = 15


def smoothed_post_rates(feed: DataFrame) -> DataFrame:
    """Compute each post's ratio of likers to viewers, smoothed with an empirical Bayes prior."""
    posts = checkpointed(
        feed.filter(known("user_id", "post_id") & (is_view() | is_like()))
        .groupBy("post_id", "user_id")
        .agg(F.bool_or(is_view()).alias("viewed"), F.bool_or(is_like()).alias("liked"))
        .filter("viewed")
        .groupBy("post_id")
        .agg(F.count("*").alias("viewers"), F.count_if("liked").alias("likers"))
    )
    prior_mean = (
        posts.agg(F.try_divide(F.sum("likers"), F.sum("viewers"))).first()[0] or 0.0
    )
    strength = _fit_prior_strength(posts, prior_mean) if 0 < prior_mean < 1 else 1.0
    return posts.withColumns(
        {
            "prior_mean": F.lit(prior_mean),
            "prior_strength": F.lit(strength),
            "smoothed_ctr": smoothed_rate(
                F.col("likers"), F.col("viewers"), prior_mean, strength
            ),
        }
    )


def _fit_prior_strength(posts: DataFrame, prior_mean: float) -> float:
    """Estimate the strength of the beta prior by maximum likelihood.

    The beta-binomial log likelihood splits into separate terms for likers, non-likers and total
    viewers, so three small histograms are enough to evaluate every strength on the grid.
    """
    terms = [
        F.struct(
            count.alias("n"), F.lit(share).alias("share"), F.lit(sign).alias("sign")
        )
        for count, share, sign in (
            (F.col("likers"), prior_mean, 1),
            (F.col("viewers") - F.col("likers"), 1 - prior_mean, 1),
            (F.col("viewers"), 1.0, -1),
        )
    ]
    num_steps = math.ceil(math.log(MAX_STRENGTH, STRENGTH_STEP))
    shape = F.col("strength") * F.col("share")
    term = (
        F.col("sign")
        * F.col("count")
        * (log_gamma(shape + F.col("n")) - log_gamma(shape))
    )
    return (
        posts.select(F.inline(F.array(*terms)))
        .groupBy("n", "share", "sign")
        .count()
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .withColumn("strength", F.pow(F.lit(MAX_STRENGTH), F.col("step") / num_steps))
        .groupBy("strength")
        .agg(F.sum(term).alias("likelihood"))
        .orderBy(F.desc("likelihood"), "strength")
        .first()["strength"]
    )


def like_propensity(feed: DataFrame, scoring_period: Period) -> DataFrame:
    """Return the like probability and label of user-post pairs first viewed in ``scoring_period``.

    The features are the user and post like rates as of the start of a period, defaulting to the
    global rate for unseen users and posts. The model is trained on the preceding period of equal
    length, so no rows from ``scoring_period`` or later leak into training.
    """
    train_period = Period.before(scoring_period.first, len(scoring_period))
    pairs = checkpointed(
        feed.filter(known("user_id", "post_id") & (is_view() | is_like()))
        .groupBy("user_id", "post_id")
        .agg(
            F.min(F.when(is_view(), F.to_date("time"))).alias("viewed_on"),
            F.min(F.when(is_like(), F.to_date("time"))).alias("liked_on"),
            (F.count_if(is_like() & scoring_period.covers()) > 0).alias("liked"),
        )
        .filter(
            Period.all_before(scoring_period.last + timedelta(1)).covers("viewed_on")
        )
    )
    features = [logit(F.col("user_id_rate")), logit(F.col("post_id_rate"))]
    probability = fit_probability(
        _add_like_rate_features(pairs, train_period),
        features,
        _liked_before(scoring_period.first),
    )
    return _add_like_rate_features(pairs, scoring_period).select(
        "user_id", "post_id", "liked", probability.alias("like_probability")
    )


def _liked_before(cutoff: date) -> Column:
    return known("liked_on") & (F.col("liked_on") < date_literal(cutoff))


def _add_like_rate_features(pairs: DataFrame, period: Period) -> DataFrame:
    """Return the pairs first viewed in ``period``, with user and post like rates as of its start."""
    history_df = pairs.filter(F.col("viewed_on") < date_literal(period.first))
    likes = total(_liked_before(period.first).cast("int"))
    views = F.count("*")
    global_rate = history_df.agg(smoothed_rate(likes, views, 0.5, 2)).first()[0]
    features_df = pairs.filter(period.covers("viewed_on"))
    for key in ("user_id", "post_id"):
        rate = smoothed_rate(likes, views, global_rate, RATE_STRENGTH).alias(
            f"{key}_rate"
        )
        features_df = salted_join(
            features_df, history_df.groupBy(key).agg(rate), key, "left"
        )
    return features_df.fillna(global_rate, ["user_id_rate", "post_id_rate"])
