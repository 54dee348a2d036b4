"""Ingestion of log lines into a typed request table, and export back to plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from accesslens.functions import log_line
from accesslens.operators.joins import lookup_join
from accesslens.operators.parsing import parse_lines
from accesslens.plans.logs.numbering import compute_file_offsets
from accesslens.sources.log_files import read_numbered_log_files, write_lines
from accesslens.sources.requests import archived_requests, log_requests
from accesslens.sources.tables import read_table, table_path, write_table
from accesslens.sources.workspace import output_folder


def import_log_files(spark: SparkSession, files: str, data_dir: str) -> DataFrame:
    """Load plain-text logs into the `log_lines` table in `data_dir` and return that table."""
    lines = read_numbered_log_files(spark, files, with_ends=False)
    line_id = (col("start") + col("line_no")).alias("line_id")
    lines_with_offsets = lookup_join(
        lines, compute_file_offsets(lines), ["file_name"], spread_by=["line_no"]
    )
    log_lines = lines_with_offsets.select(line_id, "file_name", "line")
    return write_table(log_lines, table_path(data_dir, "log_lines"))


def ingest_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the `table=requests` and `table=quarantine` partitions in one pass and return both.

    Both retain the other input columns. Valid lines become typed requests; all others are
    quarantined with their raw text and rejection reason.
    """
    is_rejected = ~col("is_valid")
    line = col("line")
    routing_columns = {
        "reason": when(is_rejected, log_line.rejection_reason(line)),
        "line": when(is_rejected, line),
        "table": when(is_rejected, "quarantine").otherwise("requests"),
    }
    written = write_table(
        parse_lines(lines).withColumns(routing_columns),
        output_dir,
        partition_by="table",
    )
    requests = written.filter(col("table") == "requests").drop(*routing_columns)
    quarantine = written.filter(col("table") == "quarantine").select(
        *lines.columns, "reason"
    )
    return requests, quarantine


def parse_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the logs into request and quarantine tables and return each line's parse result."""
    output_dir = output_folder(spark, output, "parse_access_log")
    requests, rejected = ingest_lines(
        read_table(spark, data_dir, "log_lines"), output_dir
    )
    return requests.select("line_id", *log_line.FIELDS, "is_valid").unionByName(
        rejected.select("line_id", lit(False).alias("is_valid")),
        allowMissingColumns=True,
    )


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests that the monitor counts, with their positions in the logs."""
    return log_requests(spark, data_dir).drop("line")


def render_requests(requests: DataFrame) -> DataFrame:
    """Format each request as a log `line`, dropping those that would not round-trip.

    Whitespace in a field, an empty field or an out-of-range number prevents a full match against
    the log format. A line break in the timestamp would match, but would split the line when
    written to a file.
    """
    line = explode(
        log_line.matches(log_line.format_log_line(), log_line.ENTRY_PATTERN + r"\z")
    )
    is_single_line = ~col("time_raw").contains("\n") & ~col("time_raw").contains("\r")
    return requests.filter(is_single_line).withColumn("line", line)


def export_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as plain-text logs and return each exported request's line."""
    lines = render_requests(archived_requests(spark, data_dir)).select(
        "request_id", "line"
    )
    write_lines(lines, output_folder(spark, output, "export_access_log"))
    return lines
