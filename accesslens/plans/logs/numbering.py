"""Jobs that depend on line order: line numbering and trial logs with a known error rate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from accesslens.functions import log_line
from accesslens.operators.parsing import is_complete, parse_lines
from accesslens.operators.sequences import with_chunk, with_running_sum
from accesslens.sources.log_files import write_lines
from accesslens.sources.tables import read_table
from accesslens.sources.workspace import materialize, output_folder

# A trial log has 5,000 lines, in which every tenth status 200 becomes 404.
TRIAL_LINES = 5_000
RELABEL_EVERY = 10
OLD_STATUS = 200
NEW_STATUS = 404

# For small limits, a single task merges each task's first lines. Larger limits stay distributed.
MAX_HEAD_TASKS = 2_000
SHORT_HEAD_LINES = 10_000


def compute_file_offsets(lines: DataFrame) -> DataFrame:
    """Materialize each file's `start` offset: the total lines in files whose names sort earlier."""
    line_counts = materialize(lines.groupBy("file_name").agg(count("*").alias("lines")))
    end_offsets = with_running_sum(line_counts, [], ["file_name"], col("lines"), "end")
    return materialize(
        end_offsets.select("file_name", (col("end") - col("lines")).alias("start"))
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `file_line_no` and a global `line_no`, with files ordered by name.

    Lines are partitioned into chunks of similar size, regardless of file sizes. Both numbers are
    computed within each chunk and offset by where the previous chunk ended.
    """
    chunks = with_chunk(lines, [], ["file_name", "line_id"], "chunk")
    chunk_row_no = row_number().over(
        Window.partitionBy("chunk").orderBy("file_name", "line_id")
    )
    file_row_no = row_number().over(
        Window.partitionBy("chunk", "file_name").orderBy("line_id")
    )
    previous_end = col("before")
    file_offset = when(
        previous_end["file_name"] == col("file_name"), previous_end["file_line_no"]
    )
    return (
        chunks.repartition("chunk")
        .join(_previous_chunk_ends(chunks), "chunk", "left")
        .select(
            *lines.columns,
            (zeroifnull(file_offset) + file_row_no).alias("file_line_no"),
            (zeroifnull(previous_end["line_no"]) + chunk_row_no).alias("line_no"),
        )
    )


def _previous_chunk_ends(chunks: DataFrame) -> DataFrame:
    """Return each `chunk` with the previous chunk's last file name and line numbers as `before`.

    The window functions process one row per chunk, and `with_chunk` bounds the number of chunks.
    """
    global_window = Window.orderBy("chunk")
    file_window = global_window.partitionBy("last.file_name")
    chunk_end = struct(
        "last.file_name",
        F.sum("last.count").over(file_window).alias("file_line_no"),
        F.sum("lines").over(global_window).alias("line_no"),
    )
    return (
        chunks.groupBy("chunk", "file_name")
        .count()
        .groupBy("chunk")
        .agg(
            F.sum("count").alias("lines"),
            F.max(struct("file_name", "count")).alias("last"),
        )
        .withColumn("end", chunk_end)
        .select("chunk", lag("end").over(global_window).alias("before"))
    )


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-file and global line numbers to all lines, including unreadable ones."""
    return with_line_numbers(read_table(spark, data_dir, "log_lines").drop("line"))


def first_lines(lines: DataFrame, n: int = TRIAL_LINES) -> DataFrame:
    """Return the first `n` lines ordered by file name and position, with `line_no` added.

    The cutoff is computed without reading the line text, and lets the second scan skip later files.
    """
    if n > SHORT_HEAD_LINES:
        last_file = (
            compute_file_offsets(lines)
            .filter(col("start") < n)
            .agg(F.max("file_name"))
            .first()[0]
        )
        numbered = with_line_numbers(lines.filter(col("file_name") <= lit(last_file)))
        return materialize(
            numbered.filter(col("line_no") <= n).select("line_no", *lines.columns)
        )
    sort_columns = ["file_name", "line_id"]
    position = struct(*sort_columns)
    head = (
        lines.select(sort_columns)
        .coalesce(MAX_HEAD_TASKS)
        .orderBy(sort_columns)
        .limit(n)
    )
    last_file, last_id = map(lit, head.agg(F.max(position)).first()[0] or (None, None))
    in_last_file = (col("file_name") == last_file) & (col("line_id") <= last_id)
    line_no = (
        row_number().over(Window.orderBy(sort_columns)).cast("bigint").alias("line_no")
    )
    return lines.filter((col("file_name") < last_file) | in_last_file).select(
        line_no, "*"
    )


def head_sample(spark: SparkSession, data_dir: str, n: int = TRIAL_LINES) -> DataFrame:
    """Return the first `n` raw log lines as a preview."""
    return first_lines(read_table(spark, data_dir, "log_lines"), n)


def _is_nth_match(every: int) -> Column:
    return col("is_match") & (col("match_no") % every == 0)


def build_trial_log(
    lines: DataFrame, n: int = TRIAL_LINES, every: int = RELABEL_EVERY
) -> DataFrame:
    """Return the first `n` lines, with one in `every` valid 200s set to 404 and marked `changed`."""
    is_match = col("status").eqNullSafe(OLD_STATUS)
    flagged = parse_lines(first_lines(lines, n)).withColumn("is_match", is_match)
    if n > SHORT_HEAD_LINES:
        numbered = with_running_sum(
            flagged, [], ["line_no"], is_match.cast("int"), "match_no"
        )
    else:
        running_window = Window.orderBy("line_no").rowsBetween(
            Window.unboundedPreceding, 0
        )
        numbered = flagged.withColumn(
            "match_no", count_if(is_match).over(running_window)
        )
    line = coalesce("line", lit(""))
    rewritten = when(
        col("changed"), log_line.replace_status(line, NEW_STATUS)
    ).otherwise(line)
    return numbered.withColumn("changed", _is_nth_match(every)).select(
        "line_no", "line_id", rewritten.alias("line"), "changed"
    )


def prepare_demo_log(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = TRIAL_LINES
) -> DataFrame:
    """Write a short trial log with a known error rate for testing a monitor.

    Writes one file for up to SHORT_HEAD_LINES lines, otherwise several whose names sort in line order.
    """
    trial_log = materialize(
        build_trial_log(read_table(spark, data_dir, "log_lines"), n)
    )
    partitioned = (
        trial_log.repartitionByRange("line_no")
        if n > SHORT_HEAD_LINES
        else trial_log.coalesce(1)
    )
    sorted_lines = partitioned.sortWithinPartitions("line_no")
    write_lines(sorted_lines, output_folder(spark, output, "prepare_demo_log"))
    return trial_log


def relabel_statuses(
    requests: DataFrame,
    every: int = RELABEL_EVERY,
    old: int = OLD_STATUS,
    new: int = NEW_STATUS,
) -> DataFrame:
    """Set status `new` on every n-th valid row with status `old`, ordered by `request_id`."""
    flagged = requests.withColumn("is_match", is_complete() & (col("status") == old))
    return (
        with_running_sum(
            flagged, [], ["request_id"], col("is_match").cast("int"), "match_no"
        )
        .withColumn("changed", _is_nth_match(every))
        .withColumn("status", when(col("changed"), new).otherwise(col("status")))
        .drop("is_match", "match_no")
    )


def relabel_every_nth(
    spark: SparkSession, data_dir: str, every: int = RELABEL_EVERY
) -> DataFrame:
    """Inject errors into archived requests at a known rate by changing every n-th 200 to 404."""
    relabelled = relabel_statuses(read_table(spark, data_dir, "request_archive"), every)
    return relabelled.select("request_id", "status", "bytes", "changed")
