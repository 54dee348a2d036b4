"""Request-level and resource-level error reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from accesslens.functions import clock, log_line
from accesslens.functions.numbers import count_desc_sort_key, to_wide_decimal
from accesslens.functions.status import (
    error_count_aggregates,
    is_client_error,
    is_error,
    is_server_error,
)
from accesslens.metrics import TOP_K
from accesslens.operators.parsing import parse_valid
from accesslens.operators.ranking import top, top_per_group
from accesslens.sources.requests import archived_requests, log_requests
from accesslens.sources.tables import read_table

MISSING_STATUSES = (404, 410)
REGRESSION_MIN_ERRORS = 3
REGRESSION_FACTOR = 2


def list_errors(requests: DataFrame) -> DataFrame:
    """Return every error with its log location. Rows with an invalid timestamp get a null time."""
    error_class = (
        when(is_client_error(), "4xx").when(is_server_error(), "5xx").otherwise("other")
    )
    return requests.filter(is_error()).select(
        "line_id",
        "file_name",
        "host",
        clock.request_time(col("time_raw")).alias("request_time"),
        "method",
        "resource",
        "status",
        error_class.alias("error_class"),
    )


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every failed request for troubleshooting."""
    return list_errors(log_requests(spark, data_dir))


def error_rates_per_resource(requests: DataFrame) -> DataFrame:
    """Compute requests, errors by class, distinct failing hosts and error rate per resource."""
    count_columns = ["requests", "errors", "errors_4xx", "errors_5xx"]
    return (
        requests.groupBy(
            "resource", when(is_error(), col("host")).alias("failing_host")
        )
        .agg(*error_count_aggregates())
        .groupBy("resource")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            count("failing_host").alias("failing_hosts"),
        )
        .withColumn("error_rate", col("errors") / col("requests"))
    )


def resource_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-resource error rates to distinguish broken resources from high-traffic ones."""
    return error_rates_per_resource(log_requests(spark, data_dir))


def summarise_top_failing_resources(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Summarise the top `k` failing resources by status: hosts, time range and first log line."""
    request_time = clock.request_time(col("time_raw"))
    per_status = (
        parse_valid(lines)
        .filter(is_error())
        .groupBy("resource", "status", "host")
        .agg(
            count("*").alias("errors"),
            F.min(request_time).alias("first_time"),
            F.max(request_time).alias("last_time"),
            F.min("line_id").alias("line_id"),
        )
        .groupBy("resource", "status")
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("hosts"),
            F.min(count_desc_sort_key("errors", "host"))["host"].alias("top_host"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min("line_id").alias("line_id"),
        )
    )
    # There are 600 possible error statuses, which bounds both this list and the broadcast below.
    statuses = collect_list(struct(*per_status.drop("resource").columns))
    per_resource = per_status.groupBy("resource").agg(
        F.sum("errors").alias("all_errors"), statuses.alias("statuses")
    )
    top_failing = top(per_resource, "all_errors", "resource", k).select(
        "resource", "place", inline("statuses")
    )
    return (
        lines.select("line_id", col("line").alias("example_line"))
        .join(broadcast(top_failing), "line_id")
        .select(
            "resource",
            "status",
            "place",
            "errors",
            "hosts",
            "top_host",
            "first_time",
            "last_time",
            "example_line",
        )
    )


def failing_resource_drilldown(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Break down the top `k` failing resources by status."""
    return summarise_top_failing_resources(read_table(spark, data_dir, "log_lines"), k)


def leading_resources(requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` resources per status, with their `share` of that status's requests."""
    counts = requests.groupBy("status", "resource").agg(count("*").alias("requests"))
    # Status codes have three digits, so at most 1,000 rows are broadcast.
    status_totals = counts.groupBy("status").agg(
        F.sum("requests").alias("all_requests")
    )
    share = col("requests") / col("all_requests")
    return (
        top_per_group(counts, ["status"], "requests", "resource", k)
        .join(broadcast(status_totals), "status")
        .select("status", "resource", "requests", "place", share.alias("share"))
    )


def top_resources_per_status(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """List the top `k` resources by request count for each status code."""
    return leading_resources(log_requests(spark, data_dir), k)


def find_regressions(
    current: DataFrame,
    baseline: DataFrame,
    min_errors: int = REGRESSION_MIN_ERRORS,
    factor: int = REGRESSION_FACTOR,
) -> DataFrame:
    """Find failing resources that are new, newly failing, or whose error rate rose by `factor`."""
    is_baseline = col("is_old")
    combined = current.select(
        "resource", "status", lit(False).alias("is_old")
    ).unionByName(baseline.select("resource", "status", lit(True).alias("is_old")))
    has_regressed = (
        to_wide_decimal("errors") * col("old_requests")
        >= to_wide_decimal("old_errors") * col("requests") * factor
    )
    regression_type = (
        when(col("old_requests") == 0, "new_resource")
        .when(col("old_errors") == 0, "newly_failing")
        .when(has_regressed, "worse")
    )
    return (
        combined.groupBy("resource")
        .agg(
            count_if(~is_baseline).alias("requests"),
            count_if(~is_baseline & is_error()).alias("errors"),
            count_if(is_baseline).alias("old_requests"),
            count_if(is_baseline & is_error()).alias("old_errors"),
        )
        .filter((col("errors") >= min_errors) & regression_type.isNotNull())
        .select(
            "resource",
            regression_type.alias("verdict"),
            "requests",
            "errors",
            "old_requests",
            "old_errors",
        )
    )


def error_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current logs with the archive to find new failures and error rate regressions."""
    return find_regressions(
        log_requests(spark, data_dir), archived_requests(spark, data_dir)
    )


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Return hits, distinct hosts and the first line ID per referrer and missing resource."""
    return (
        requests.filter(col("status").isin(*MISSING_STATUSES))
        .withColumn("referrer", log_line.referrer(col("line")))
        .filter(~col("referrer").isin("", "-"))
        .groupBy("referrer", "resource")
        .agg(
            count("*").alias("hits"),
            count_distinct("host").alias("hosts"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def broken_link_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that link to missing resources, using the referrers that some servers log."""
    return find_broken_links(log_requests(spark, data_dir))
