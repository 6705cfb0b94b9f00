"""User segmentation by k-means clustering of usage profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import sum_usd
from usage_ledger.functions.stats import spread
from usage_ledger.session import materialize

# The clustering features, each mapped to the unit it is divided by before the log transform.
_FEATURE_UNITS = {
    "calls": 1,
    "active_days": 1,
    "avg_input_tokens": 1,
    "avg_output_tokens": 1,
    "avg_cost_usd": 0.001,
}


def user_profiles(staged: DataFrame) -> DataFrame:
    """Aggregate call count, active days, and mean tokens and cost per call for each known user."""
    return (
        staged.filter(is_known("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("event_date").alias("active_days"),
            F.avg("input_tokens").alias("avg_input_tokens"),
            F.avg("output_tokens").alias("avg_output_tokens"),
            (sum_usd() / F.count("*")).alias("avg_cost_usd"),
        )
    )


def user_segments(staged: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's profile and ``segment``, assigned by k-means on standardised log features.

    The log transform keeps a few very heavy users from forming clusters of their own. Segments are
    numbered in ascending order of call volume, so segment 0 holds the lightest users.
    """
    profiles = materialize(user_profiles(staged))
    log_features = [
        F.log1p(F.greatest(F.col(name) / unit, F.lit(0.0)))
        for name, unit in _FEATURE_UNITS.items()
    ]
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(spread, log_features))
    ).first()
    if not any(stddevs):
        return profiles.withColumn("segment", F.lit(0))

    z_scores = {
        f"z_{name}": (value - mean) / stddev if stddev else F.lit(0.0)
        for name, value, mean, stddev in zip(
            _FEATURE_UNITS, log_features, means, stddevs, strict=True
        )
    }
    scaled_df = profiles.withColumns(z_scores)
    features_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(scaled_df)
    # Fitting fails unless initialisation finds at least k distinct points.
    num_clusters = scaled_df.select(*z_scores).distinct().limit(num_segments).count()
    model = KMeans(
        k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=0.01
    ).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_volume = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
