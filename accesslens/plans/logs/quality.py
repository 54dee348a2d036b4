"""Data quality reports on rejected lines, uncounted errors and logging gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from accesslens.functions import log_line
from accesslens.functions.clock import DAY, HOUR, round_down
from accesslens.functions.status import is_error
from accesslens.operators.intervals import with_run_start
from accesslens.operators.parsing import (
    parse_allowing_dash_size,
    parse_lines,
    filter_valid_timestamps,
)
from accesslens.sources.requests import log_requests
from accesslens.sources.tables import read_table
from accesslens.sources.workspace import materialize

MIN_GAP_SECONDS = 2 * HOUR
# A jump of a year or more most likely indicates a misconfigured clock.
CLOCK_JUMP_SECONDS = 365 * DAY


def count_verdicts_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines by `verdict`, which is either `valid` or the rejection reason."""
    verdict = when(col("is_valid"), "valid").otherwise(
        log_line.rejection_reason(col("line"))
    )
    share = col("lines") / F.sum("lines").over(Window.partitionBy("file_name"))
    return (
        parse_lines(lines)
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
        .select("file_name", "verdict", "lines", share.alias("share"), "first_line_id")
    )


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines the monitor rejects per log file, by reason."""
    return count_verdicts_per_file(read_table(spark, data_dir, "log_lines"))


def count_errors_without_size(lines: DataFrame) -> DataFrame:
    """Compare errors logged with size `-` against counted errors, per resource and status."""
    return (
        parse_allowing_dash_size(lines)
        .filter(is_error())
        .groupBy("resource", "status")
        .agg(
            count("bytes").alias("counted_errors"),
            count_if(col("bytes").isNull()).alias("hidden_errors"),
        )
        .filter(col("hidden_errors") > 0)
        .withColumn(
            "hidden_share",
            col("hidden_errors") / (col("hidden_errors") + col("counted_errors")),
        )
    )


def hidden_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors that the monitor does not count because the response had no body."""
    return count_errors_without_size(read_table(spark, data_dir, "log_lines"))


def find_log_gaps(
    requests: DataFrame, min_gap_seconds: int = MIN_GAP_SECONDS
) -> DataFrame:
    """Find each server's logging gaps longer than `min_gap_seconds`.

    Gaps of at least CLOCK_JUMP_SECONDS are flagged `is_clock_jump`. A gap still open at the end of
    the log has a null `silent_until`, and its `seconds` are measured to that end. No such gap fits
    within a time bucket of `min_gap_seconds`, so only each bucket's first and last times are compared.
    """
    buckets = materialize(
        filter_valid_timestamps(requests)
        .groupBy(
            log_line.server("file_name").alias("server"),
            round_down("second", min_gap_seconds),
        )
        .agg(F.min("second"), F.max("second"), count("*"))
        .toDF("server", "slot", "first", "last", "requests")
    )
    previous_end = lag("last").over(Window.partitionBy("server").orderBy("slot"))
    gap_seconds = col("first") - previous_end
    closed_gaps = buckets.select(
        "server", previous_end, "first", gap_seconds, gap_seconds >= CLOCK_JUMP_SECONDS
    )
    open_gaps = (
        buckets.withColumn("period", _main_period(buckets))
        .filter(col("last").between(col("period.first"), col("period.last")))
        .groupBy("server")
        .agg(F.max("last"), lit(None), F.max("period.last") - F.max("last"), lit(False))
    )
    return (
        closed_gaps.union(open_gaps)
        .toDF("server", "silent_from", "silent_until", "seconds", "is_clock_jump")
        .filter(col("seconds") > min_gap_seconds)
        .withColumns(
            {name: timestamp_seconds(name) for name in ("silent_from", "silent_until")}
        )
    )


def _main_period(buckets: DataFrame) -> Column:
    """Return the `first` and `last` second of the highest-traffic period without a clock jump."""
    aggregates = [
        F.sum("requests").alias("requests"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    days = buckets.groupBy(round_down("slot", DAY)).agg(*aggregates)
    periods = with_run_start(days, [], "first", "last", CLOCK_JUMP_SECONDS - 1).groupBy(
        "run_start"
    )
    return (
        periods.agg(struct(*aggregates).alias("period")).agg(F.max("period")).scalar()
    )


def log_gap_report(
    spark: SparkSession, data_dir: str, min_gap_seconds: int = MIN_GAP_SECONDS
) -> DataFrame:
    """Report logging gaps per server, since a server that is down logs no errors."""
    return find_log_gaps(log_requests(spark, data_dir), min_gap_seconds)
