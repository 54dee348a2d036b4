"""Stratified sampling of log lines by status code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    row_number,
    xxhash64,
)

from accesslens.operators.ranking import top_per_group
from accesslens.sources.requests import log_requests

SAMPLE_SIZE = 100


def sample_per_status(
    requests: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample `size` requests per status without replacement; `weight` is the inverse sampling rate.

    Each request gets a random key between 0 and 1 from a hash of its line ID and the seed. The
    highest keys are selected, so the sample does not depend on input partitioning. Keys far below
    the expected cutoff are filtered out before sorting (Meng, 2013). The safety margin keeps the
    probability of too few candidates below 1e-30.
    """
    # A status has three digits, so at most 1,000 rows are broadcast.
    status_counts = requests.groupBy("status").agg(count("*").alias("population"))
    random_key = xxhash64(lit(seed), "line_id") / 2.0**64 + 0.5
    candidates = (
        requests.select("status", "line_id", "line", random_key.alias("ticket"))
        .join(broadcast(status_counts), "status")
        .filter(col("ticket") >= 1 - (2 * size + 150) / col("population"))
    )
    return top_per_group(candidates, ["status"], "ticket", "line_id", size).select(
        "status",
        row_number()
        .over(Window.partitionBy("status").orderBy("line_id"))
        .alias("draw_no"),
        "line_id",
        "line",
        "population",
        (col("population") / least("population", lit(size))).alias("weight"),
    )


def sample_requests_per_status(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` lines per status code, so that rare failures can be inspected too."""
    return sample_per_status(log_requests(spark, data_dir), size, seed)
