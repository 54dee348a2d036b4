"""Error aggregations by folder and route, for failures that span many resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from accesslens.functions import urls
from accesslens.functions.numbers import count_desc_sort_key
from accesslens.functions.status import is_error
from accesslens.sources.requests import log_requests


def errors_per_folder(requests: DataFrame) -> DataFrame:
    """Count requests, errors and distinct paths under every folder, at any depth.

    Requests are pre-aggregated by path, so each path is exploded into its folders only once.
    """
    path = col("path")
    return (
        requests.groupBy(urls.path("resource").alias("path"))
        .agg(count("*").alias("requests"), count_if(is_error()).alias("errors"))
        .filter(path.contains("/"))
        .withColumn("depth", explode(sequence(lit(1), urls.path_depth(path))))
        .groupBy(urls.folder(path, col("depth")).alias("folder"), "depth")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            count("*").alias("paths"),
            count_if(col("errors") > 0).alias("failing_paths"),
        )
    )


def path_tree_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests and errors over the site's folder hierarchy to locate failing subtrees."""
    return errors_per_folder(log_requests(spark, data_dir))


def errors_per_route(requests: DataFrame) -> DataFrame:
    """Return request, error and failing resource counts and top status per failing method/route."""
    error_status = when(is_error(), col("status")).alias("error_status")
    counts = (
        requests.groupBy("method", "resource", error_status)
        .agg(count("*").alias("requests"), count_if(is_error()).alias("errors"))
        .withColumn("route", urls.route("resource"))
    )
    # Grouping sets aggregate each route by resource and by status in a single pass.
    by_resource = ["method", "route", "resource"]
    by_status = ["method", "route", "error_status"]
    breakdowns = counts.groupingSets(
        [by_resource, by_status], *by_resource, "error_status"
    ).agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    is_resource_row = col("resource").isNotNull()
    top_status = F.min(
        when(~is_resource_row, count_desc_sort_key("errors", "error_status"))
    )
    return (
        breakdowns.groupBy("method", "route")
        .agg(
            F.sum(when(is_resource_row, col("requests"))).alias("requests"),
            F.sum(when(is_resource_row, col("errors"))).alias("errors"),
            count_if(is_resource_row & (col("errors") > 0)).alias("failing_resources"),
            top_status["error_status"].alias("top_status"),
        )
        .filter(col("errors") > 0)
    )


def route_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by route, so that a bug affecting many IDs appears as a single row."""
    return errors_per_route(log_requests(spark, data_dir))
