"""Batch queries for the six metrics, for logs that no monitor has processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from accesslens import metrics
from accesslens.functions.status import is_client_error, is_error, is_server_error
from accesslens.operators.charts import bar_series, pie_shares
from accesslens.operators.counting import count_metrics
from accesslens.operators.ranking import top
from accesslens.sources.requests import archived_requests, log_requests


def count_requests_by(requests: DataFrame, key: str) -> DataFrame:
    """Count requests grouped by `key`."""
    return requests.groupBy(key).agg(count("*").alias("requests"))


def count_errors_by(requests: DataFrame, key: str) -> DataFrame:
    """Count errors grouped by `key`, omitting groups with no errors."""
    return requests.filter(is_error()).groupBy(key).agg(count("*").alias("errors"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return count_requests_by(log_requests(spark, data_dir), "status")


def status_counts_4xx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client-error code."""
    return status_counts(spark, data_dir).filter(is_client_error())


def status_counts_5xx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per server-error code."""
    return status_counts(spark, data_dir).filter(is_server_error())


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status code's percentage of all, 4xx and 5xx responses."""
    return pie_shares(
        count_metrics(log_requests(spark, data_dir), metrics.STATUS_METRICS)
    )


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts as a bar chart series, ordered numerically by code."""
    return bar_series(
        count_metrics(log_requests(spark, data_dir), [metrics.ALL_STATUSES])
    )


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client."""
    return count_requests_by(log_requests(spark, data_dir), "host")


def resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per resource, regardless of method or status."""
    return count_requests_by(log_requests(spark, data_dir), "resource")


def resource_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per resource, omitting resources with no errors."""
    return count_errors_by(log_requests(spark, data_dir), "resource")


def top_hosts(spark: SparkSession, data_dir: str, k: int = metrics.TOP_K) -> DataFrame:
    """Return the top `k` clients by request count."""
    return top(host_counts(spark, data_dir), "requests", "host", k)


def top_resources(
    spark: SparkSession, data_dir: str, k: int = metrics.TOP_K
) -> DataFrame:
    """Return the top `k` resources by request count."""
    return top(resource_counts(spark, data_dir), "requests", "resource", k)


def top_error_resources(
    spark: SparkSession, data_dir: str, k: int = metrics.TOP_K
) -> DataFrame:
    """Return the top `k` resources by error count."""
    return top(resource_error_counts(spark, data_dir), "errors", "resource", k)


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six metrics over the archive, labelled by metric and without a top-k limit."""
    return count_metrics(archived_requests(spark, data_dir))
