"""Prepare the data for the status charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number

from accesslens import metrics
from accesslens.functions.numbers import percentage, to_wide_decimal


def pie_shares(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the three status metrics' totals, each with its percentage (`pct`) of its metric."""
    metric_window = Window.partitionBy(*within, "metric")
    return (
        totals.filter(col("metric").isin(*metrics.STATUS_METRICS))
        .withColumn("whole", F.sum(to_wide_decimal("total")).over(metric_window))
        .withColumn("pct", percentage("total", "whole"))
        .drop("whole")
    )


def bar_series(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the totals of all statuses with a zero-based `bar_no`.

    Sorting by key length first puts the string keys in numeric order.
    """
    status_window = Window.partitionBy(*within, "metric").orderBy(
        length("metric_key"), "metric_key"
    )
    return (
        totals.filter(col("metric") == metrics.ALL_STATUSES)
        .withColumn("bar_no", row_number().over(status_window) - 1)
        .drop("metric")
    )
