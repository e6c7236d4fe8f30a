"""Fit MLlib models and return them as column expressions, so scoring is a plain projection."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import total
from pulsemill.functions.stats import logistic
from pulsemill.session import cached, compute_num_partitions


def _weighted_points(
    df: DataFrame, features: Sequence[Column], *extra_cols: Column
) -> DataFrame:
    """Deduplicate examples, with counts as ``weight``, to speed up a fit without changing it."""
    points = df.groupBy(
        F.array(*[f.cast("double") for f in features]).alias("point"), *extra_cols
    )
    weighted_df = points.agg(F.count("*").alias("weight"))
    return weighted_df.withColumn("features", array_to_vector(F.col("point")))


def fit_probability(
    train_df: DataFrame,
    features: Sequence[Column],
    outcome: Column,
    penalty: float = 0.001,
) -> Column:
    """Fit a logistic regression on ``features`` and return the probability of ``outcome``.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    label = outcome.cast("double").alias("label")
    with cached(_weighted_points(train_df, features, label)) as points:
        num_positives, num_rows = points.agg(
            total("weight", F.col("label") == 1), total("weight")
        ).first()
        if num_positives in (0, num_rows):
            return F.lit((num_positives + 1) / (num_rows + 2))
        model = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-5).fit(
            points
        )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return logistic(
        sum((coef * feature for coef, feature in terms), F.lit(model.intercept))
    )


def fit_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    restarts: int = 1,
    passes: int = 30,
) -> Column:
    """Fit k-means and return the nearest cluster's ID, using the best of ``restarts`` seeded runs.

    Centroids are numbered from 0 by the sum of their coordinates. ``k`` is capped at the number of
    distinct points. MLlib's initialisation depends on row order, so points are first partitioned
    and sorted by value to make the fit independent of the input layout.
    """
    partitioned_df = _weighted_points(df, features).repartition(
        compute_num_partitions(df), "point"
    )
    with cached(partitioned_df.sortWithinPartitions("point")) as points:
        k = min(k, points.count())
        if k < 2:
            return F.lit(0)
        kmeans = KMeans(
            k=k, initMode="random", maxIter=passes, tol=0.005, weightCol="weight"
        )
        models = [kmeans.setSeed(seed).fit(points) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
    point = F.array(*features)

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(F.lit(centroids), squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
