"""Customer segmentation by recency, order count and lifetime value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderlake.functions.parsing import finite_or_null
from orderlake.scratch import checkpoint
from orderlake.session import run_concurrently

_FEATURE_SOURCE_COLUMNS = {
    "recency_z": "days_since_last_order",
    "frequency_z": "total_orders",
    "value_z": "lifetime_value_usd",
}


def cluster_customers(
    customers_df: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster customers with at least one order using k-means.

    Features are log-transformed and standardised so that outliers do not dominate the clusters.
    K-means can converge to a poor local optimum, so the best of ``num_inits`` fits is kept.
    Cluster ids are assigned by ascending lifetime value to keep their meaning stable across runs.
    """
    log_features_df = checkpoint(
        customers_df.filter(col("total_orders") > 0).select(
            "customer_id",
            *[
                log1p(greatest(finite_or_null(col(source_col)), lit(0))).alias(name)
                for name, source_col in _FEATURE_SOURCE_COLUMNS.items()
            ],
        )
    )
    if log_features_df.isEmpty():
        return log_features_df.withColumn("cluster_id", lit(0).cast("long"))

    features_df = _standardise_features(log_features_df).withColumn(
        "features", array_to_vector(array(*_FEATURE_SOURCE_COLUMNS))
    )
    models = run_concurrently(
        customers_df.sparkSession,
        lambda seed: KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(
            features_df
        ),
        range(num_inits),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_values = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_value = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__
    )
    cluster_id = array_position(lit(clusters_by_value), col("prediction")) - 1
    return best_model.transform(features_df).select(
        "customer_id", *_FEATURE_SOURCE_COLUMNS, cluster_id.alias("cluster_id")
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    def compute_stats(name: str) -> Column:
        return struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))

    feature_stats = df.agg(*map(compute_stats, _FEATURE_SOURCE_COLUMNS)).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                _FEATURE_SOURCE_COLUMNS, feature_stats
            )
        }
    )
