"""Count requests for the six metrics, on both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from accesslens import metrics
from accesslens.functions.status import is_client_error, is_error, is_server_error


def _metric_keys() -> dict[str, Column]:
    """Return each metric's grouping key, which is null for requests that the metric excludes."""
    status = col("status").cast("string")
    return {
        metrics.ALL_STATUSES: status,
        metrics.CLIENT_ERRORS: when(is_client_error(), status),
        metrics.SERVER_ERRORS: when(is_server_error(), status),
        metrics.HOSTS: col("host"),
        metrics.RESOURCES: col("resource"),
        metrics.FAILING_RESOURCES: when(is_error(), col("resource")),
    }


def explode_metric_keys(
    requests: DataFrame,
    tags: Sequence[str] = metrics.ALL_METRICS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each request to one row of `keep`, `metric` and `metric_key` per matching metric."""
    keys = _metric_keys()
    return (
        requests.select(*keep, *[keys[tag].alias(tag) for tag in tags])
        .unpivot(list(keep), list(tags), "metric", "metric_key")
        .filter(col("metric_key").isNotNull())
    )


def count_metrics(
    requests: DataFrame, tags: Sequence[str] = metrics.ALL_METRICS
) -> DataFrame:
    """Compute the `total` per `metric` and `metric_key` with one scan and one shuffle.

    On a stream in update mode, each micro-batch emits the cumulative totals of the keys it updated.
    """
    return (
        explode_metric_keys(requests, tags)
        .groupBy("metric", "metric_key")
        .agg(count("*").alias("total"))
    )
