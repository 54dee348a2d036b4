"""End-of-day snapshots of the all-time top-k rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from accesslens import metrics
from accesslens.functions.clock import to_utc_date
from accesslens.operators.counting import explode_metric_keys
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.ranking import top_per_group
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

# Merge fan-in: each pass combines the rankings of this many day ranges into one longer range.
SPANS_PER_PASS = 8


def _daily_top_k_candidates(requests: DataFrame, k: int) -> DataFrame:
    """Return the top `k` keys active on each `day`, by running total, for each ranked metric."""
    dated_requests = filter_valid_timestamps(requests).withColumn(
        "day", to_utc_date(col("second"))
    )
    key_window = Window.partitionBy("metric", "metric_key").orderBy("day")
    running_totals = (
        explode_metric_keys(dated_requests, metrics.RANKED_METRICS, keep=["day"])
        .groupBy("metric", "metric_key", "day")
        .count()
        .withColumn("total", F.sum("count").over(key_window))
    )
    return top_per_group(running_totals, ["metric", "day"], "total", "metric_key", k)


def daily_top_k(requests: DataFrame, k: int = metrics.TOP_K) -> DataFrame:
    """Return the cumulative top `k` of each ranked metric as of every day with requests.

    Totals never decrease, so any key in a day's top k was among the top k *active* keys on its own
    last active day. Merging top-k rankings is associative, so those for the trailing 8, 64, 512 ...
    days are built iteratively, and each pass holds only a few rankings per day.
    """
    candidates = materialize(_daily_top_k_candidates(requests, k))

    # Every day with requests has exactly one top-ranked client, giving one row per day.
    top_hosts = candidates.filter(
        (col("metric") == metrics.HOSTS) & (col("place") == 1)
    )
    day_no = row_number().over(Window.partitionBy("metric").orderBy("day"))
    days = materialize(top_hosts.select("day", day_no.alias("day_no")))
    rankings = candidates.join(days, "day")
    span = 1
    day_count = days.count()
    while span < day_count:
        end_day_no = least(col("day_no") + (SPANS_PER_PASS - 1) * span, lit(day_count))
        merged = (
            rankings.withColumn(
                "day_no", explode(sequence("day_no", end_day_no, lit(span)))
            )
            .repartition("metric", "day_no")
            .groupBy("metric", "day_no", "metric_key")
            .agg(F.max("total").alias("total"))
        )
        rankings = top_per_group(merged, ["metric", "day_no"], "total", "metric_key", k)
        span *= SPANS_PER_PASS

    key_window = Window.partitionBy("metric", "metric_key").orderBy("day_no")
    was_ranked_previous_day = lag("day_no").over(key_window) == col("day_no") - 1
    previous_rank = when(was_ranked_previous_day, lag("place").over(key_window))
    return (
        rankings.withColumn("previous_place", previous_rank)
        .join(days.toDF("report_day", "day_no"), "day_no")
        .select(
            "report_day", "metric", "metric_key", "total", "place", "previous_place"
        )
    )


def top_ten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-ten rankings at the end of each day, with each key's prior-day rank."""
    return daily_top_k(log_requests(spark, data_dir))
