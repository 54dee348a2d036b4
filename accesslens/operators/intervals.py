"""Merge overlapping or nearby intervals into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add `run_start`, the start of the run that each interval belongs to.

    A run ends when the gap to the key's next interval exceeds `max_gap`. Intervals may overlap.
    A single task processes all intervals of a key, so callers should pre-aggregate to one
    interval per key and time bucket. The row count per key then depends on the time range
    rather than on traffic volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("_reached").isNull() | (
        col(start_col) - col("_reached") > max_gap
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("_reached", previous_max_end)
        .withColumn(
            "run_start", F.max(when(is_run_start, col(start_col))).over(running_window)
        )
        .drop("_reached")
    )
