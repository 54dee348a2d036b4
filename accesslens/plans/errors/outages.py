"""Detect outages, defined as runs of consecutive server errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    timestamp_seconds,
    when,
)

from accesslens.functions.status import is_server_error
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.sequences import with_next, with_running_sum
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

MIN_FAILURES = 3


def find_outages(requests: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Find runs of consecutive server errors per resource, with their recovery times.

    All failures in a run share the same recovery request (the next one without a server error),
    which is used as the grouping key.
    """
    failed_host = when(is_server_error(), col("host")).alias("failed_host")
    events = materialize(
        filter_valid_timestamps(requests).select(
            "resource", "second", "line_id", failed_host
        )
    )
    sort_key = struct("second", "line_id")
    recovery_key = when(col("failed_host").isNull(), sort_key)
    return (
        with_next(events, ["resource"], ["second", "line_id"], recovery_key, "recovery")
        .filter(col("failed_host").isNotNull())
        .groupBy("resource", "recovery")
        .agg(
            F.min(sort_key)["line_id"].alias("first_line_id"),
            timestamp_seconds(F.min("second")).alias("started_at"),
            timestamp_seconds(F.max("second")).alias("last_failure_at"),
            count("*").alias("failures"),
            count_distinct("failed_host").alias("hosts"),
        )
        .filter(col("failures") >= min_failures)
        .withColumn("ended_at", timestamp_seconds("recovery.second"))
        .drop("recovery")
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resource's outages with their start and end times and affected host counts."""
    return find_outages(log_requests(spark, data_dir))


def count_open_outages(outages: DataFrame) -> DataFrame:
    """Count the resources that are down after each timestamp at which an outage starts or ends.

    A running sum over start and end events finds overlaps without a pairwise self-join.
    """
    changes = materialize(
        outages.unpivot([], ["started_at", "ended_at"], "change", "changed_at")
        .filter(col("changed_at").isNotNull())
        .groupBy("changed_at")
        .agg(
            count_if(col("change") == "started_at").alias("started"),
            count_if(col("change") == "ended_at").alias("ended"),
        )
    )
    net_change = col("started") - col("ended")
    return with_running_sum(changes, [], ["changed_at"], net_change, "resources_down")


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent outages over time to distinguish site-wide incidents from isolated ones."""
    return count_open_outages(outage_episodes(spark, data_dir))
