"""RFM customer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.features import SEED, feature_vector
from tillhouse.reports.customers import compute_customer_activity
from tillhouse.warehouse.star import StarSchema

_RFM_COLUMNS = ("recency_days", "order_count", "total_sales")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, order count and spend using k-means.

    The features are heavy-tailed, so they are log-transformed and standardized. Segments are
    numbered from 0 in ascending order of spend, which keeps labels comparable across runs.
    """
    customers = compute_customer_activity(StarSchema(spark, data_dir))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.select("*", feature_vector(scaled_features))
    model = KMeans(k=segments, seed=SEED, maxIter=100, tol=0.01).fit(features_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(labels, "prediction").alias("segment")
    return model.transform(features_df).select(*customers.columns, segment)
