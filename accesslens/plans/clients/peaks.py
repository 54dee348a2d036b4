"""Peak request rates per client, exposing floods and scans that cumulative totals hide."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
)

from accesslens.functions.clock import HOUR, round_down
from accesslens.functions.numbers import count_desc_sort_key
from accesslens.functions.status import is_error
from accesslens.operators.joins import lookup_join
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

PEAK_WINDOW_SECONDS = 60


def find_peaks(
    requests: DataFrame, window_seconds: int = PEAK_WINDOW_SECONDS
) -> DataFrame:
    """Find the sliding window with the most requests per host, choosing the earliest on ties."""
    hits = materialize(
        filter_valid_timestamps(requests)
        .groupBy("host", "second", "resource")
        .agg(count("*").alias("hits"), count_if(is_error()).alias("errors"))
    )
    peaks = materialize(_find_peak_windows(hits, window_seconds))
    return (
        lookup_join(hits, peaks, ["host"], spread_by=["second", "resource"])
        .filter((col("second") - col("start")).between(0, window_seconds - 1))
        .groupBy("host", "requests", timestamp_seconds("start").alias("peak_start"))
        .agg(
            F.sum("hits").alias("peak_requests"),
            F.sum("errors").alias("peak_errors"),
            count_distinct("resource").alias("peak_resources"),
        )
    )


def client_peak_rates(
    spark: SparkSession, data_dir: str, window_seconds: int = PEAK_WINDOW_SECONDS
) -> DataFrame:
    """Find each client's busiest window (default 60s), with error and distinct resource counts."""
    return find_peaks(log_requests(spark, data_dir), window_seconds)


def _find_peak_windows(hits: DataFrame, window_seconds: int) -> DataFrame:
    """Return each `host` with its total `requests` and the `start` of its peak window.

    Each window partition holds one row per second for one host and hour, plus an overlap with
    the start of the next hour.
    """
    if window_seconds <= 0:
        raise ValueError(f"A span of time must be positive, not {window_seconds}.")
    request_hour = round_down("second", HOUR)
    hour_buckets = sequence(
        round_down(col("second") - window_seconds, HOUR), request_hour, lit(HOUR)
    )
    window = (
        Window.partitionBy("host", "hour")
        .orderBy("second")
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        hits.groupBy("host", "second")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("hour", explode(hour_buckets))
        .withColumn("in_span", F.sum("hits").over(window))
        .filter(col("hour") == request_hour)
        .groupBy("host")
        .agg(
            F.sum("hits").alias("requests"),
            F.min(count_desc_sort_key("in_span", "second"))["second"].alias("start"),
        )
    )
