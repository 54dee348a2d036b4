"""Parse log lines into requests. All functions support both batch and streaming DataFrames.

Each line has at most one regex match, so exploding the matches drops invalid lines and extracts
valid entries in one step. The regex runs once per line, however many fields and filters use it.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, unix_seconds, when

from accesslens.functions import clock, log_line
from accesslens.functions.planning import with_pushdown_barrier


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `is_valid` and the nine fields parsed from `line`, which are null for invalid lines."""
    entry = col("_entry")
    return (
        lines.withColumn("_entry", explode_outer(log_line.matches(col("line"))))
        .withColumn("_entry", when(log_line.size(entry).isNotNull(), entry))
        .withColumns({**log_line.fields(entry), "is_valid": entry.isNotNull()})
        .drop("_entry")
    )


def parse_valid(lines: DataFrame) -> DataFrame:
    """Keep rows whose `line` is a valid request and add the nine parsed fields."""
    entry = col("_entry")
    return (
        lines.withColumn("_entry", explode(log_line.matches(col("line"))))
        .filter(log_line.size(entry).isNotNull())
        .withColumns(log_line.fields(entry))
        .drop("_entry")
    )


def parse_allowing_dash_size(lines: DataFrame) -> DataFrame:
    """Parse like `parse_valid`, but also accept a dash as the size, setting `bytes` to null."""
    entry = col("_entry")
    matches = log_line.matches(col("line"), log_line.LENIENT_ENTRY_PATTERN)
    return (
        lines.withColumn("_entry", explode(matches))
        .filter(entry.endswith("-") | log_line.size(entry).isNotNull())
        .withColumns(log_line.fields(entry))
        .drop("_entry")
    )


def is_complete() -> Column:
    """Return whether a parsed row is marked valid and all nine fields are non-null."""
    return reduce(
        and_, [col(name).isNotNull() for name in log_line.FIELDS], col("is_valid")
    )


def with_epoch_second(requests: DataFrame) -> DataFrame:
    """Add `second`, the request time in epoch seconds, or null if it cannot be parsed."""
    epoch_second = unix_seconds(clock.request_time(col("time_raw")))
    return requests.withColumn("second", with_pushdown_barrier(epoch_second))


def filter_valid_timestamps(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid timestamp and add it as `second`."""
    return with_epoch_second(requests).filter(col("second").isNotNull())


def parse_records(records: DataFrame) -> DataFrame:
    """Keep raw stream records that contain a valid request and add the nine parsed fields."""
    return parse_valid(records.withColumn("line", col("msg_value").cast("string")))
