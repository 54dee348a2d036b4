"""Root cause analysis of server errors by request attribute and server."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from accesslens.functions import log_line, urls
from accesslens.functions.clock import to_utc_date
from accesslens.functions.numbers import to_wide_decimal
from accesslens.functions.status import is_server_error
from accesslens.operators.joins import salted_join
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

ATTRIBUTES = ("day", "method", "protocol", "section", "server")
MAX_ATTRIBUTES = 3
MIN_FAILURE_PERCENT = 1
MIN_LIFT = 2
OUTLIER_EXCESS = 3


def _sum_counts() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in ("requests", "failures")]


def _count_by(requests: DataFrame, **attributes: Column) -> DataFrame:
    """Count `requests` and `failures` per attribute combination and materialize the result."""
    counts = count("*").alias("requests"), count_if(is_server_error()).alias("failures")
    return materialize(
        requests.withColumns(attributes).groupBy(*attributes).agg(*counts)
    )


def _frequent_labels(counts: DataFrame, is_frequent: Column) -> list[Column]:
    """Return a label column per attribute: `name=value` for frequent values, otherwise null."""
    frequent_values = dict(
        counts.unpivot(["requests", "failures"], list(ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*_sum_counts())
        .filter(is_frequent)
        .groupBy("attribute")
        .agg(collect_list("value"))
        .collect()
    )
    labels = []
    for name in ATTRIBUTES:
        label = concat(lit(f"{name}="), name)
        labels.append(
            when(col(name).isin(frequent_values.get(name, [])), label).alias(name)
        )
    return labels


def _build_slice(attributes: tuple[str, ...]) -> Column:
    """Build the slice struct for these attributes. The slice name is null if any label is null."""
    name_parts = [part for name in attributes for part in (lit(" "), col(name))]
    name = concat(*name_parts[1:])
    return struct(name.alias("slice"), lit(len(attributes)).alias("attributes"))


def find_failure_slices(requests: DataFrame) -> DataFrame:
    """Find slices with at least 1% of all failures and at least twice the overall failure rate.

    A slice combines up to three attribute values and cannot have more failures than any one of
    them. Values with under 1% of all failures are therefore collapsed to null before combinations
    are counted, leaving at most 100 values per attribute.
    """
    counts = _count_by(
        filter_valid_timestamps(requests),
        day=to_utc_date(col("second")),
        method=col("method"),
        protocol=col("protocol"),
        section=urls.section("resource"),
        server=log_line.server("file_name"),
    ).withColumn("day", col("day").cast("string"))
    total_requests, total_failures = counts.agg(*_sum_counts()).first()
    is_frequent = to_wide_decimal("failures") * 100 >= max(
        1, total_failures * MIN_FAILURE_PERCENT
    )
    has_high_lift = (
        to_wide_decimal("failures") * total_requests
        >= to_wide_decimal("requests") * total_failures * MIN_LIFT
    )
    lift = try_divide(
        col("failures") / col("requests") * total_requests, lit(total_failures)
    )
    sizes = range(1, MAX_ATTRIBUTES + 1)
    slices = [
        _build_slice(names)
        for size in sizes
        for names in combinations(ATTRIBUTES, size)
    ]
    return (
        counts.groupBy(_frequent_labels(counts, is_frequent))
        .agg(*_sum_counts())
        .select(inline(array(*slices)), "requests", "failures")
        .filter(col("slice").isNotNull())
        .groupBy("slice", "attributes")
        .agg(*_sum_counts())
        .filter(is_frequent & has_high_lift)
        .withColumn("lift", lift)
    )


def error_cause_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of day, method, protocol, section and server with high failure rates."""
    return find_failure_slices(log_requests(spark, data_dir))


def compare_servers(requests: DataFrame) -> DataFrame:
    """Compare each server's failures with those expected from other servers' per-route rates.

    This distinguishes a faulty server from one that merely serves failing routes. `excess` is
    the difference in standard deviations, and `is_outlier` is true above OUTLIER_EXCESS. For
    routes served by only one server, expected failures equal observed failures.
    """
    counts = _count_by(
        requests, server=log_line.server("file_name"), route=urls.route("resource")
    )
    route_totals = (
        counts.groupBy("route")
        .agg(*_sum_counts())
        .toDF("route", "route_requests", "route_failures")
    )
    peer_failure_rate = try_divide(
        col("route_failures") - col("failures"), col("route_requests") - col("requests")
    )
    expected_per_route = coalesce(peer_failure_rate * col("requests"), "failures")
    expected = col("expected_failures")
    return (
        salted_join(counts, route_totals, ["route"], spread_by=["server"])
        .groupBy("server")
        .agg(
            *_sum_counts(),
            F.round(F.sum(expected_per_route), 6).alias("expected_failures"),
        )
        .withColumn("excess", (col("failures") - expected) / sqrt(expected + 1))
        .withColumn("is_outlier", col("excess") > OUTLIER_EXCESS)
    )


def server_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag servers with more failures than expected for their request mix."""
    return compare_servers(log_requests(spark, data_dir))
