"""K-means segmentation of sellers by compliance profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tallyward.operators.reconciliation import reconcile
from tallyward.operators.relational import count_duplicates
from tallyward.scratch import materialize
from tallyward.session import run_concurrently
from tallyward.sources.ledger import Ledger

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def segment_sellers(ledger: Ledger, num_segments: int) -> DataFrame:
    """Cluster sellers by order count, discrepancy rate and uninvoiced rate, weighting the features equally."""
    sellers = materialize(
        reconcile(ledger.table("order_header", "order_id", "seller_id"), ledger)
        .groupBy("seller_id")
        .agg(
            count("*").alias("orders"),
            avg("is_discrepant").alias("discrepant_rate"),
            avg((~col("is_invoiced")).cast("int")).alias("uninvoiced_rate"),
        )
    )
    if sellers.isEmpty():
        return sellers.withColumn("segment", lit(0))
    feature_vector = _standardize_features(
        sellers, [log("orders"), col("discrepant_rate"), col("uninvoiced_rate")]
    )
    # Many small sellers have identical profiles, so cluster the distinct profiles weighted by seller count.
    profiles = materialize(
        count_duplicates(sellers.drop("seller_id"), "sellers")
    ).withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer profiles than segments.
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            solver="row",
            maxIter=50,
            weightCol="sellers",
            predictionCol="segment",
        )
        return estimator.fit(profiles)

    best_model = min(
        run_concurrently(sellers.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(sellers.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Build a vector of features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return array_to_vector(array(*scaled))
