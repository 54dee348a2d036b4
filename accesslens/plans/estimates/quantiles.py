"""Approximate quantiles from sketches. Every estimate is an observed value from its group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    unix_seconds,
)

from accesslens.functions import urls
from accesslens.functions.clock import to_utc_date
from accesslens.operators.parsing import parse_records, filter_valid_timestamps
from accesslens.sources.requests import log_requests
from accesslens.sources.tables import read_table

# Both settings limit the rank error to about 0.1% of the group size.
KLL_SIZE = 2_500
PERCENTILE_ACCURACY = 1_000


def estimate_size_quantiles(requests: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50, p95 and p99 response sizes per section and status.

    A KLL sketch preserves 64-bit sizes exactly, whereas `percentile_approx` would round them.
    """
    ranks = array(lit(0.5), lit(0.95), lit(0.99))
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("bytes", KLL_SIZE), ranks
    )
    return requests.groupBy(urls.section("resource").alias("section"), "status").agg(
        count("*").alias("requests"),
        F.min("bytes").alias("min_bytes"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p95"),
        quantiles[2].alias("p99"),
        F.max("bytes").alias("max_bytes"),
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size quantiles to detect empty or oversized responses."""
    return estimate_size_quantiles(log_requests(spark, data_dir))


def estimate_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate request-to-arrival lag quantiles in seconds per topic partition and arrival day."""
    sender_columns = ["topic", "partition_no"]
    arrival_time = unix_seconds("msg_time")
    lags = filter_valid_timestamps(parse_records(records)).select(
        *sender_columns,
        "msg_offset",
        to_utc_date(arrival_time).alias("arrival_day"),
        (arrival_time - col("second")).alias("lag"),
    )
    quantiles = percentile_approx("lag", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        lags.distinct()
        .groupBy(*sender_columns, "arrival_day")
        .agg(
            count("*").alias("records"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p99"),
            F.max("lag").alias("max_lag"),
        )
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's ingestion lag as a measure of the dashboard's data freshness."""
    return estimate_lag_quantiles(read_table(spark, data_dir, "raw_records"))
