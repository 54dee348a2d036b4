"""Reconstruction of senders' log files from the raw stream, using line numbers in message keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from accesslens.operators.sequences import with_previous, with_running_sum
from accesslens.sources.log_files import write_log_files
from accesslens.sources.tables import read_table
from accesslens.sources.topics import decode_line_no
from accesslens.sources.workspace import RollingTable, output_folder

_PARTITION_COLUMNS = ["topic", "partition_no"]
_ORDER_COLUMNS = ["msg_offset"]


def restore_lines(records: DataFrame) -> DataFrame:
    """Deduplicate records and derive `file_no`, `line_no`, `line` and the `lost_before` line count.

    A record is numbered if its key is a positive 4-byte integer. Numbered records that duplicate
    the previous record are dropped. A new file starts where the line number does not increase.
    Unnumbered records stay in the current file and fill gaps in the numbering. Only keys and
    digests are sorted; the line text is joined back at the end. The result is materialized.
    """
    table, line_no = RollingTable(), col("line_no")
    decoded_key = decode_line_no(col("msg_key"))
    keys = records.select(
        *_PARTITION_COLUMNS,
        *_ORDER_COLUMNS,
        when(
            (length("msg_key") == 4) & decoded_key.between(1, 2**31 - 1), decoded_key
        ).alias("line_no"),
        unhex(sha2("msg_value", 256)).alias("digest"),
    )
    dedup_key = struct("line_no", "digest")
    df = with_previous(
        table.store(keys.distinct()),
        _PARTITION_COLUMNS,
        _ORDER_COLUMNS,
        dedup_key,
        "previous",
    )
    is_resent = line_no.isNotNull() & dedup_key.eqNullSafe(col("previous"))
    df = table.store(df.filter(~is_resent).drop("digest", "previous"))

    is_unnumbered = line_no.isNull().cast("int")
    df = table.store(
        with_running_sum(
            df, _PARTITION_COLUMNS, _ORDER_COLUMNS, is_unnumbered, "unnumbered"
        )
    )
    numbered_position = when(line_no.isNotNull(), struct("line_no", "unnumbered"))
    df = table.store(
        with_previous(
            df, _PARTITION_COLUMNS, _ORDER_COLUMNS, numbered_position, "previous"
        )
    )

    is_new_file = line_no <= col("previous.line_no")
    unnumbered_in_gap = col("unnumbered") - zeroifnull("previous.unnumbered")
    accounted_lines = when(is_new_file, 0).otherwise(
        zeroifnull("previous.line_no") + unnumbered_in_gap
    )
    missing_count = when(
        line_no.isNotNull(), greatest(line_no - 1 - accounted_lines, lit(0))
    )
    lines = records.select(
        *_PARTITION_COLUMNS, *_ORDER_COLUMNS, "msg_value"
    ).dropDuplicates(_PARTITION_COLUMNS + _ORDER_COLUMNS)
    return table.store(
        with_running_sum(
            df,
            _PARTITION_COLUMNS,
            _ORDER_COLUMNS,
            is_new_file.cast("int"),
            "earlier_files",
        )
        .join(lines, _PARTITION_COLUMNS + _ORDER_COLUMNS)
        .select(
            *_PARTITION_COLUMNS,
            *_ORDER_COLUMNS,
            (col("earlier_files") + 1).alias("file_no"),
            "line_no",
            coalesce(col("msg_value").cast("string"), lit("")).alias("line"),
            missing_count.alias("lost_before"),
        )
    )


def restore_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write the senders' log files from the raw stream, and report missing lines.

    Each log is named `<topic>/<partition_no>/<file_no>`.
    """
    lines = restore_lines(read_table(spark, data_dir, "raw_records"))
    file_lines = lines.withColumn(
        "file_name", concat_ws("/", *_PARTITION_COLUMNS, "file_no")
    )
    write_log_files(
        file_lines,
        output_folder(spark, output, "restore_log_files"),
        order="msg_offset",
    )
    return lines
