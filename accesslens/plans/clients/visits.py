"""Session analysis of each client's requests, ordered by timestamp and then line ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from accesslens.functions.clock import round_down
from accesslens.functions.status import is_error
from accesslens.operators.intervals import with_run_start
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.sequences import with_previous
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

# An inactivity gap longer than this ends a session.
SESSION_TIMEOUT_SECONDS = 1_800


def sessionise_requests(
    requests: DataFrame, max_gap: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Group each host's requests into sessions, with counts and the first and last request.

    A bucket of `max_gap` seconds cannot span two sessions. Requests are therefore pre-aggregated
    to one row per host and bucket before sorting, which avoids skew from high-traffic gateways.
    """
    request = struct("second", "line_id", "resource", is_error().alias("is_error"))
    buckets = (
        filter_valid_timestamps(requests)
        .groupBy("host", round_down("second", max_gap).alias("slot"))
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            F.min(request).alias("first"),
            F.max(request).alias("last"),
        )
        .withColumns({"start": col("first.second"), "end": col("last.second")})
    )
    return (
        with_run_start(buckets, ["host"], "start", "end", max_gap)
        .groupBy("host", timestamp_seconds("run_start").alias("started_at"))
        .agg(
            timestamp_seconds(F.max("end")).alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            min_by("first.resource", "start").alias("entry_resource"),
            max_by("last.resource", "end").alias("exit_resource"),
            max_by("last.is_error", "end").alias("ended_in_error"),
        )
    )


def client_sessions(
    spark: SparkSession, data_dir: str, max_gap: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Split each client's requests into sessions and show which contained or ended in an error."""
    return sessionise_requests(log_requests(spark, data_dir), max_gap)


def find_last_success_before_errors(
    requests: DataFrame, max_gap: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return each error with the host's last successful request within `max_gap` seconds, if any."""
    events = materialize(
        filter_valid_timestamps(requests).select(
            "host", "second", "line_id", "resource", "status"
        )
    )
    success = when(~is_error(), struct("second", "line_id", "resource"))
    gap_seconds = col("second") - col("success.second")
    return (
        with_previous(events, ["host"], ["second", "line_id"], success, "success")
        .filter(is_error())
        .withColumn("success", when(gap_seconds <= max_gap, col("success")))
        .select(
            "line_id",
            "host",
            "resource",
            "status",
            col("success.line_id").alias("previous_line_id"),
            col("success.resource").alias("previous_resource"),
            gap_seconds.alias("seconds_before"),
        )
    )


def requests_before_errors(
    spark: SparkSession, data_dir: str, max_gap: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Find the client's last successful request before each error, to help reproduce the error."""
    return find_last_success_before_errors(log_requests(spark, data_dir), max_gap)
