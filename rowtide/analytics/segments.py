"""Cluster customers by order frequency and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from rowtide.analytics.sales import order_totals
from rowtide.session import materialize


def segment_customers(orders: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Assign a zero-based k-means ``segment`` to every customer with orders.

    The features are log order count and log revenue, both standardized. K-means is fitted on the
    distinct feature vectors, weighted by customer count.
    """
    customers = materialize(
        order_totals(orders.where(isnotnull("customer_id")), "customer_id")
    )
    revenue = greatest(col("revenue").cast("double"), lit(0.0))
    features = [log1p("order_count"), log1p(revenue)]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    feature_stats = customers.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        # Spark's k-means fails when all customers have identical features.
        return customers.withColumn("segment", lit(0))

    scaled_features = array(
        [
            _standardize(feature, *stats)
            for feature, stats in zip(features, feature_stats)
        ]
    )
    weighted_points = customers.groupBy(scaled_features.alias("point")).count()
    # A single outlier uses up an initialization step and leaves all other points close together.
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="count", initSteps=5, maxIter=60, tol=1e-9
    )
    model = kmeans.fit(weighted_points.withColumn("features", array_to_vector("point")))
    customer_features = customers.withColumn(
        "features", array_to_vector(scaled_features)
    )
    return (
        model.setPredictionCol("segment").transform(customer_features).drop("features")
    )


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev else lit(0.0)
