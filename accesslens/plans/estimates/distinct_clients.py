"""Approximate distinct client counts from HyperLogLog sketches, mergeable over any time range."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    timestamp_seconds,
)

from accesslens.functions import urls
from accesslens.functions.clock import DAY, HOUR, round_down, to_utc_date
from accesslens.functions.status import is_error
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.requests import all_requests, log_requests
from accesslens.sources.tables import write_table
from accesslens.sources.workspace import output_folder

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def _host_sketch() -> Column:
    return hll_sketch_agg("host", SKETCH_BITS).alias("host_sketch")


def build_daily_summaries(requests: DataFrame) -> DataFrame:
    """Build one bounded-size row per UTC `day`, with a `requests` count and a `host_sketch`."""
    by_day = filter_valid_timestamps(requests).groupBy(
        to_utc_date(col("second")).alias("day")
    )
    return by_day.agg(count("*").alias("requests"), _host_sketch())


def estimate_clients_per_period(summaries: DataFrame) -> DataFrame:
    """Sum requests and estimate hosts by day, month and overall. Accepts multiple rows per day."""
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("host_sketch")).alias("hosts"),
        )
    )


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily summaries of the archive and logs, then estimate distinct clients from them."""
    output_dir = output_folder(spark, output, "approx_distinct_clients")
    summaries = write_table(
        build_daily_summaries(all_requests(spark, data_dir)), f"{output_dir}/summaries"
    )
    return estimate_clients_per_period(summaries)


def estimate_rolling_affected_clients(requests: DataFrame) -> DataFrame:
    """Compute rolling 24-hour errors and estimated hosts for each section and hour with errors."""
    section = urls.section("resource")
    hour = round_down("second", HOUR)
    section_window = Window.partitionBy("section").orderBy("hour")
    window_24h = section_window.rangeBetween(HOUR - DAY, Window.currentRow)
    return (
        filter_valid_timestamps(requests.filter(is_error()))
        .groupBy(section.alias("section"), hour.alias("hour"))
        .agg(count("*").alias("errors"), _host_sketch())
        .select(
            "section",
            timestamp_seconds("hour").alias("hour_start"),
            F.sum("errors").over(window_24h).alias("errors_24h"),
            hll_sketch_estimate(hll_union_agg("host_sketch").over(window_24h)).alias(
                "hosts_24h"
            ),
        )
    )


def approx_affected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct clients that received errors per section in the trailing 24 hours."""
    return estimate_rolling_affected_clients(log_requests(spark, data_dir))
