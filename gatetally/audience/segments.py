"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from gatetally.functions.numbers import total
from gatetally.functions.text import identifies_buyer
from gatetally.session import cached, run_concurrently, staged

_RFM_COLUMNS = ("recency_days", "orders", "net_spend")

# A single initialization can waste a cluster on a few outliers, so keep the best of several.
_KMEANS_INITS = (("k-means||", 1), ("random", 2), ("random", 3))

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def buyer_profiles(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's RFM metrics from purchases on or before `as_of`."""
    return (
        fact.filter(identifies_buyer() & (col("purchase_date") <= as_of))
        .groupBy("customer_email_hash")
        .agg(
            datediff(lit(as_of), F.max("purchase_date")).alias("recency_days"),
            count_distinct("transaction_id").alias("orders"),
            total("net_price").alias("net_spend"),
        )
    )


def with_segments(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each buyer a `segment` using k-means.

    Features are log-transformed and standardized so that neither outliers, such as a reseller's
    spend, nor differing units dominate the clustering. Most buyers share their profile with many
    others, so the model is fit on distinct profiles weighted by buyer count.
    """
    profiles = staged(profiles)
    log_features = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    stat_exprs = (
        struct(avg(value), zeroifnull(stddev_pop(value))) for value in log_features
    )
    stats = profiles.agg(*stat_exprs).first()
    if all(stddev <= _MIN_STDDEV for _, stddev in stats):
        return profiles.withColumn("segment", lit(0))
    scaled_features = (
        (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    )
    features = array_to_vector(array(*scaled_features))
    with cached(
        profiles.groupBy(*_RFM_COLUMNS).count().withColumn("features", features)
    ) as points:
        fit_tasks = (
            partial(_fit_kmeans, points, segments, *init) for init in _KMEANS_INITS
        )
        models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def _fit_kmeans(points: DataFrame, segments: int, start: str, seed: int) -> KMeansModel:
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, initMode=start, seed=seed, maxIter=50, tol=5e-3, solver="row"
    )
    return kmeans.setWeightCol("count").setPredictionCol("segment").fit(points)
