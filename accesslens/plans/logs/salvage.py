"""Recovery of requests from slightly malformed log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_replace, when

from accesslens.functions import log_line
from accesslens.functions.planning import with_pushdown_barrier
from accesslens.operators.parsing import parse_lines, parse_valid
from accesslens.sources.tables import read_table

_THROUGH_RESOURCE = rf'{log_line.TIME_PREFIX_PATTERN} "[A-Z]+ (?!HTTP/)\S+'

# Repair rules as (name, pattern, replacement), applied in order.
REPAIRS = (
    ("tabs", r"\t", " "),
    ("leading_space", r"^ +", ""),
    ("virtual_host", r"^\S+:\d+ (?=\S+ \S+ \S+ \[)", ""),
    ("no_protocol", rf'({_THROUGH_RESOURCE})" (?=\d{{3}} )', '$1 HTTP/0.9" '),
    (
        "dash_size",
        rf"({log_line.STATUS_PREFIX_PATTERN}){log_line.DASH_SIZE_PATTERN}",
        r"$1\0",
    ),
)


def repair_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines that parse after repair, with their fields and the `repairs` applied.

    Repairs never guess values: a request without a protocol is HTTP/0.9 by definition, and a
    size of `-` means that no body was sent.
    """
    rejected = parse_lines(lines).filter(~col("is_valid")).select(lines.columns)
    for name, pattern, replacement in REPAIRS:
        repaired_line = regexp_replace("line", pattern, replacement)
        rejected = rejected.withColumn(
            "repaired", with_pushdown_barrier(repaired_line)
        ).withColumns(
            {name: when(col("repaired") != col("line"), name), "line": col("repaired")}
        )
    applied_repairs = concat_ws(" ", *[name for name, _, _ in REPAIRS])
    return parse_valid(rejected).select(
        *lines.columns, applied_repairs.alias("repairs"), *log_line.FIELDS
    )


def repaired_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover requests that the monitor rejects because of tabs, prefixes or a missing size."""
    return repair_rejected_lines(read_table(spark, data_dir, "log_lines")).drop("line")
