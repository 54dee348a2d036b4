"""Reconstruct the analyser's per-batch output from a recorded stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis

from accesslens import metrics
from accesslens.functions.clock import round_down
from accesslens.operators.counting import explode_metric_keys
from accesslens.operators.ranking import top_per_group
from accesslens.operators.sequences import with_running_sum
from accesslens.sources.requests import read_requests
from accesslens.sources.workspace import materialize


def running_totals_by_batch(
    df: DataFrame, keys: Sequence[str], batch_ms: int
) -> DataFrame:
    """Return the row count (`added`) and running `total` for each key in each `msg_time` batch."""
    batch = round_down(unix_millis("msg_time"), batch_ms).alias("batch")
    batch_counts = materialize(df.groupBy(batch, *keys).agg(count("*").alias("added")))
    return with_running_sum(
        batch_counts, keys, ["batch"], col("added"), "total"
    ).select(timestamp_millis("batch").alias("batch_start"), *keys, "added", "total")


def top_k_by_batch(
    requests: DataFrame, batch_ms: int = metrics.BATCH_MILLIS, k: int = metrics.TOP_K
) -> DataFrame:
    """Return the top `k` keys updated in each batch, by running total, for each ranked metric."""
    metric_keys = explode_metric_keys(
        requests, metrics.RANKED_METRICS, keep=["msg_time"]
    )
    totals = running_totals_by_batch(
        metric_keys, ["metric", "metric_key"], batch_ms
    ).drop("added")
    return top_per_group(totals, ["batch_start", "metric"], "total", "metric_key", k)


def replay_status_feed(
    spark: SparkSession, data_dir: str, batch_ms: int = metrics.BATCH_MILLIS
) -> DataFrame:
    """Reconstruct the running status totals for each batch."""
    return running_totals_by_batch(read_requests(spark, data_dir), ["status"], batch_ms)


def replay_top_feed(
    spark: SparkSession, data_dir: str, batch_ms: int = metrics.BATCH_MILLIS
) -> DataFrame:
    """Reconstruct each batch's top-ten messages for clients, resources and failing resources."""
    return top_k_by_batch(read_requests(spark, data_dir), batch_ms)
