"""Client clustering by behaviour, to distinguish scanners and scripts from visitors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from accesslens.functions.status import is_error
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

NUM_CLUSTERS = 5
_SHARE_COLUMNS = ("error_share", "resource_share", "non_get_share")


def compute_client_features(requests: DataFrame) -> DataFrame:
    """Compute each host's request count and its error, distinct resource and non-GET ratios."""
    total_requests = F.sum("requests")
    return (
        requests.groupBy("host", "resource")
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count_if(col("method") != "GET").alias("non_gets"),
        )
        .groupBy("host")
        .agg(
            total_requests.alias("requests"),
            (F.sum("errors") / total_requests).alias("error_share"),
            (count("*") / total_requests).alias("resource_share"),
            (F.sum("non_gets") / total_requests).alias("non_get_share"),
        )
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`. Constant features become 0."""
    statistics = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in features
    ]
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, df.agg(*statistics).first())
    ]


def cluster_clients(
    requests: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each host's features and its `cluster` from k-means on the standardised features.

    Most hosts make few requests, so many have identical feature vectors. The model is fitted on
    the distinct vectors, weighted by host count.
    """
    host_features = materialize(compute_client_features(requests))
    weighted_points = materialize(
        host_features.groupBy("requests", *_SHARE_COLUMNS).agg(
            count("*").alias("hosts")
        )
    )
    if weighted_points.count() < 2:
        return host_features.withColumn("cluster", lit(0))
    features = [log("requests"), *map(col, _SHARE_COLUMNS)]
    feature_vector = array_to_vector(
        array(*_standardise_features(host_features, features))
    )
    column_params = {
        "featuresCol": "point",
        "weightCol": "hosts",
        "predictionCol": "cluster",
    }
    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, **column_params)
    model = kmeans.fit(weighted_points.withColumn("point", feature_vector))
    return model.transform(host_features.withColumn("point", feature_vector)).drop(
        "point"
    )


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients in the current logs into five groups by behaviour."""
    return cluster_clients(log_requests(spark, data_dir))
