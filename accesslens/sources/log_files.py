"""Readers and writers for plain-text log files.

A log is normally a single, optionally compressed file, named by its path relative to the input
folder. `write_log_files` partitions each log into `log=<name>.<part>` folders, because a single
file can only be written by one task. Readers reassemble these parts.

Spark skips files whose names start with `_` or `.`, so readers raise an error on such logs.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    stack,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.functions.planning import row_index_in_partition
from accesslens.operators.joins import broadcast_if_small
from accesslens.operators.sequences import with_chunk
from accesslens.session import settings
from accesslens.sources import filesystem
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.workspace import materialize

MIN_LINES_PER_PART = 10_000

_LOG_PART_PATTERN = r"(?s)(?:^|/)log=([^/]*)\.(\d+)/[^/]+\z"
# Hidden metadata and temporary files left by writers and editors. These are not completed logs.
_MARKER_FILE_PATTERN = (
    r"_SUCCESS|_temporary|_\w*metadata|\.DS_Store|\.git\w*|[^/]*\.(?:crc|swp|tmp)"
)
_HIDDEN_LOG_PATTERN = re.compile(
    rf"/(?!(?:{_MARKER_FILE_PATTERN})$)(?:\.[^/]*|_[^/=]*)$"
)
_BYTE_ORDER_MARK = "\ufeff"
# Spark's default sort-based fallback is at 128 groups per task. Small logs produce about 1,000.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read logs from a file, folder or glob into a `line` column, in no particular order."""
    _reject_hidden_logs(spark, path)
    return spark.read.option("recursiveFileLookup", True).text(path).toDF("line")


def stream_log_files(
    spark: SparkSession, path: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream logs from a folder or glob into a `line` column. Each file is read once."""
    _reject_hidden_logs(spark, path)
    reader = spark.readStream.options(
        recursiveFileLookup=True, **trigger.file_options()
    )
    return reader.text(path).toDF("line")


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's `uri` with its log's `file_name` and `version`, without reading content.

    The version is a hash of the current paths, sizes and modification times of the log's files.
    """
    _reject_hidden_logs(spark, path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = xxhash64("uri", "file_size", "file_modification_time")
    version = bit_xor(metadata_hash).over(Window.partitionBy("file_name"))
    return (
        files.select("_metadata")
        .select(col("_metadata.file_path").alias("uri"), "_metadata.*")
        .withColumns(_parse_log_uri(col("uri"), log_root(spark, path)))
        .select("uri", "file_name", version.alias("version"))
    )


def read_numbered_log_files(
    spark: SparkSession,
    path: str,
    uris: list[str] | None = None,
    with_ends: bool = True,
) -> DataFrame:
    """Read each `line` with its `file_name` and its 1-based `line_no` within the log.

    Tasks index the lines of their input splits, and each split is then offset by the number of
    preceding lines. This avoids sorting lines and lets large files be read in parallel. The scan is
    materialized because a rescan could produce different splits. If `uris` is given, only those
    files are read.

    If `with_ends` is true, the result has an `ends` attribute: a small DataFrame with the first and
    last row of each split. It provides the first and last line of each log without another scan.
    """
    _reject_hidden_logs(spark, path)
    paths = [filesystem.escape_glob(unquote(uri)) for uri in uris] if uris else path
    raw_df = spark.read.option("recursiveFileLookup", True).text(paths)
    indexed_lines = materialize(
        raw_df.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            row_index_in_partition().alias("position"),
            col("value").alias("line"),
        )
    )
    splits = _describe_splits(indexed_lines, log_root(spark, path))
    offset_columns = ["uri", "split_start", "file_name", "shift"]
    with settings(spark, _HASH_AGGREGATE_CONF):
        splits = materialize(splits if with_ends else splits.select(offset_columns))
    offsets = broadcast_if_small(splits.select(offset_columns))
    lines = indexed_lines.join(offsets, ["uri", "split_start"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )
    if with_ends:
        lines.ends = _split_boundary_lines(splits)
    return lines


def _describe_splits(indexed_lines: DataFrame, root_folder: str) -> DataFrame:
    """Return each split's log, boundary lines and offset (`shift`) from position to line number."""
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("part", "uri", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = zeroifnull(F.sum("lines").over(preceding_splits))
    return (
        indexed_lines.groupBy("uri", "split_start")
        .agg(
            count("*").alias("lines"),
            F.min("position").alias("first"),
            min_by("line", "position").alias("first_line"),
            max_by("line", "position").alias("last_line"),
            # collect_set forces ObjectHashAggregate; string aggregates alone would sort all lines.
            collect_set("split_start").alias("starts"),
        )
        .withColumns(_parse_log_uri(col("uri"), root_folder))
        .withColumn("shift", preceding_line_count + 1 - col("first"))
    )


def _split_boundary_lines(splits: DataFrame) -> DataFrame:
    """Return each split's numbered first and last lines. A single-line split yields one row."""
    first_no = col("first") + col("shift")
    last_no = when(col("lines") > 1, first_no + col("lines") - 1)
    boundaries = stack(lit(2), first_no, "first_line", last_no, "last_line").alias(
        "line_no", "line"
    )
    return splits.select("file_name", boundaries).filter(col("line_no").isNotNull())


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the `line` column to a new folder, one file per partition, preserving row order."""
    lines.withColumn("opens_file", row_index_in_partition() == 0).select(
        _encode_line()
    ).write.text(folder)


def write_log_files(lines: DataFrame, folder: str, order: str = "line_id") -> None:
    """Write one log per `file_name` to a new folder, sorted by the `order` column."""
    is_first_line = row_number().over(Window.partitionBy("log").orderBy(order)) == 1
    (
        with_chunk(lines, ["file_name"], [order], "part", MIN_LINES_PER_PART)
        .withColumn("log", concat_ws(".", "file_name", "part"))
        .withColumn("opens_file", is_first_line)
        .sortWithinPartitions("log", order)
        .select("log", _encode_line())
        .write.partitionBy("log")
        .text(folder)
    )


def _encode_line() -> Column:
    """Encode `line` so that it round-trips through a text file. Nulls become empty strings.

    Readers strip a file's leading byte order mark, so it is doubled if the first line has one.
    """
    line = coalesce("line", lit(""))
    has_bom = col("opens_file") & line.startswith(_BYTE_ORDER_MARK)
    return (
        when(has_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line).alias("text")
    )


def log_root(spark: SparkSession, path: str) -> str:
    """Return the base folder that the names of logs at `path` are relative to."""
    absolute_path = filesystem.absolute_path(spark, path)
    literal_prefix = filesystem.GLOB_CHARACTERS.split(absolute_path)[0]
    if literal_prefix == absolute_path and filesystem.is_folder(spark, path):
        return absolute_path.rstrip("/")
    return literal_prefix.rpartition("/")[0]


def _reject_hidden_logs(spark: SparkSession, path: str) -> None:
    candidates, parent_glob = filesystem.glob(spark, path), path.rstrip("/")
    while filesystem.count_matches(spark, f"{parent_glob}/*"):
        candidates += filesystem.glob(spark, f"{parent_glob}/[_.]*")
        parent_glob += "/[!_.]*"
    hidden_paths = [
        candidate for candidate in candidates if _HIDDEN_LOG_PATTERN.search(candidate)
    ]
    if hidden_paths:
        raise ValueError(
            f"Spark skips names that start with _ or a dot: {', '.join(hidden_paths)}. "
            "Rename these logs, or give a pattern that leaves them out."
        )


def _parse_log_uri(uri: Column, root_folder: str) -> dict[str, Column]:
    """Extract the log's `file_name` and the file's `part` number from a file URI."""
    root_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{root_folder.count('/')}}}/"
    rel_path = _percent_decode(regexp_replace(uri, root_pattern, ""))
    log_name = _percent_decode(regexp_extract(rel_path, _LOG_PART_PATTERN, 1))
    return {
        "file_name": when(rel_path.rlike(_LOG_PART_PATTERN), log_name).otherwise(
            rel_path
        ),
        "part": regexp_extract(rel_path, _LOG_PART_PATTERN, 2).try_cast("bigint"),
    }


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
