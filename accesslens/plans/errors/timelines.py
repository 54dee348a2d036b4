"""Hourly error time series: error rates, spike detection and change point detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    zeroifnull,
)

from accesslens.functions import urls
from accesslens.functions.clock import DAY, HOUR, round_down
from accesslens.functions.numbers import to_wide_decimal
from accesslens.functions.status import error_count_aggregates, is_error
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.requests import log_requests

SPIKE_MIN_ERRORS = 3
SPIKE_FACTOR = 5
ONSET_MIN_ERRORS = 5
# Confirming a recovery requires a period with this many expected errors at the elevated rate.
RECOVERY_MIN_ERRORS = 3


def build_hourly_timeline(requests: DataFrame) -> DataFrame:
    """Return counts, error rates and cumulative errors for all 24 hours of each day with traffic.

    The window functions process one row per hour, regardless of traffic volume.
    """
    count_columns = ["requests", "errors", "errors_4xx", "errors_5xx"]
    hour = round_down("second", HOUR).alias("hour")
    day = col("day")
    all_hours = (
        filter_valid_timestamps(requests)
        .groupBy(hour)
        .agg(struct(*error_count_aggregates()).alias("counts"))
        .groupBy(round_down("hour", DAY).alias("day"))
        .agg(
            map_from_entries(collect_list(struct("hour", "counts"))).alias("busy_hours")
        )
        .withColumn("hour", explode(sequence(day, day + DAY - HOUR, lit(HOUR))))
        .withColumn("counts", try_element_at("busy_hours", "hour"))
        .select(
            "hour",
            *[zeroifnull(f"counts.{name}").alias(name) for name in count_columns],
        )
    )
    window_24h = Window.orderBy("hour").rangeBetween(HOUR - DAY, Window.currentRow)
    running_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rate_24h = try_divide(
        F.sum("errors").over(window_24h), F.sum("requests").over(window_24h)
    )
    return all_hours.select(
        timestamp_seconds("hour").alias("hour_start"),
        *count_columns,
        try_divide("errors", "requests").alias("error_rate"),
        rate_24h.alias("error_rate_24h"),
        F.sum("errors").over(running_window).alias("errors_so_far"),
    )


def error_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly timeline of traffic and errors, including hours with no requests."""
    return build_hourly_timeline(log_requests(spark, data_dir))


def find_spikes(
    requests: DataFrame, min_errors: int = SPIKE_MIN_ERRORS, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Find hours where a resource's errors reach `factor` times its prior 24-hour hourly mean."""
    baseline_window = (
        Window.partitionBy("resource").orderBy("hour").rangeBetween(-DAY, -HOUR)
    )
    errors = col("errors")
    return (
        filter_valid_timestamps(requests)
        .groupBy("resource", round_down("second", HOUR).alias("hour"))
        .agg(count_if(is_error()).alias("errors"), count("*").alias("requests"))
        .filter(errors > 0)
        .withColumn("previous_errors", zeroifnull(F.sum(errors).over(baseline_window)))
        .filter(
            (errors >= min_errors) & (24 * errors >= factor * col("previous_errors"))
        )
        .withColumn("hour_start", timestamp_seconds("hour"))
        .select("resource", "hour_start", "errors", "previous_errors", "requests")
    )


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a resource's error count far exceeded its baseline."""
    return find_spikes(log_requests(spark, data_dir))


def find_change_points(
    requests: DataFrame, min_errors: int = ONSET_MIN_ERRORS
) -> DataFrame:
    """Find the onset hour for each path with a sustained increase in error rate.

    The onset is the CUSUM change point estimate: the hour before which cumulative errors are
    furthest below what a constant rate would predict. The rate must at least double at that point.
    One error is added to the baseline, so a few error-free initial requests do not trigger an onset.

    A path is excluded as recovered if, from some later hour to its last, its rate is below twice
    the baseline and at most half the rate between the onset and that hour.
    """
    path_window = Window.partitionBy("path")
    preceding_window = path_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_counts = {}
    for name in ("requests", "errors"):
        split_counts[f"{name}_before"] = F.sum(name).over(preceding_window)
        split_counts[f"{name}_since"] = F.sum(name).over(path_window) - F.sum(
            name
        ).over(preceding_window)
    errors_since = to_wide_decimal("errors_since")
    requests_since = col("requests_since")
    cusum = (
        errors_since * col("requests_before")
        - to_wide_decimal("errors_before") * requests_since
    )
    candidate = struct(
        cusum.alias("lag"), (-col("hour")).alias("earliness"), "hour", *split_counts
    )

    baseline_errors = to_wide_decimal("onset.errors_before")
    baseline_requests = col("onset.requests_before")
    is_elevated = (
        errors_since * baseline_requests >= (baseline_errors + 1) * requests_since * 2
    )
    incident_requests = col("requests_before") - baseline_requests
    scaled_expected_errors = (col("errors_before") - baseline_errors) * requests_since
    has_rate_halved = (
        scaled_expected_errors >= RECOVERY_MIN_ERRORS * incident_requests
    ) & (2 * errors_since * incident_requests <= scaled_expected_errors)
    return (
        filter_valid_timestamps(requests)
        .groupBy(
            urls.path("resource").alias("path"),
            round_down("second", HOUR).alias("hour"),
        )
        .agg(count("*").alias("requests"), count_if(is_error()).alias("errors"))
        .withColumns(split_counts)
        .withColumn("onset", F.max(candidate).over(path_window))
        .withColumn(
            "is_mended",
            bool_or((incident_requests > 0) & has_rate_halved & ~is_elevated).over(
                path_window
            ),
        )
        .filter((col("hour") == col("onset.hour")) & ~col("is_mended"))
        .filter((col("errors_since") >= min_errors) & is_elevated)
        .select("path", timestamp_seconds("hour").alias("since"), *split_counts)
    )


def error_onsets(
    spark: SparkSession, data_dir: str, min_errors: int = ONSET_MIN_ERRORS
) -> DataFrame:
    """Report when each newly failing path started failing, for correlation with deployments."""
    return find_change_points(log_requests(spark, data_dir), min_errors)
