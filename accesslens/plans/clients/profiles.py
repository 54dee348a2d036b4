"""Per-client traffic and error profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from accesslens.functions.numbers import count_desc_sort_key, to_wide_decimal
from accesslens.functions.status import is_error
from accesslens.sources.requests import log_requests


def profile_clients(requests: DataFrame) -> DataFrame:
    """Return requests, errors, distinct resources, exact bytes and top failing resource per host."""
    top_failing = F.min(
        when(col("errors") > 0, count_desc_sort_key("errors", "resource"))
    )
    return (
        requests.groupBy("host", "resource")
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            F.sum(to_wide_decimal("bytes")).alias("bytes_sent"),
        )
        .groupBy("host")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            count("*").alias("resources"),
            F.sum("bytes_sent").alias("bytes_sent"),
            top_failing["resource"].alias("worst_resource"),
            zeroifnull(top_failing["errors"]).alias("worst_errors"),
        )
    )


def client_error_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each client's traffic, errors and top failing resource."""
    return profile_clients(log_requests(spark, data_dir))
