"""Estimate the most frequent keys of each ranked metric with a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from accesslens.metrics import RANKED_METRICS
from accesslens.operators.counting import explode_metric_keys
from accesslens.operators.ranking import top_per_group
from accesslens.sources.batch_tables import Batch, BatchTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import run_with_restarts, start_query

# With 1,000 counters, a count is overestimated by at most 0.1% of the metric's total.
NUM_COUNTERS = 1_000
# Report keys with an estimated frequency of at least 1 in 200 requests.
REPORT_ONE_IN = 200

_SUMMARY_SCHEMA = "metric STRING, metric_key STRING, counter BIGINT, discount BIGINT"


class HeavyHitters:
    """Maintains a Misra-Gries `summary` per metric, merged per batch (Agarwal et al., 2012).

    Each batch's exact counts are added to the counters. If all counters are in use, the smallest
    retained count is subtracted from each and added to the metric's `discount`. A key's true count
    is then between `counter` and `counter + discount`, regardless of stream order.
    An extra row per metric, with a null key, holds the total request count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_counters: int = NUM_COUNTERS
    ):
        self.folder = folder
        self.summary = BatchTable(spark, f"{folder}/summary", _SUMMARY_SCHEMA)
        self._counters = num_counters

    def start(
        self, requests: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of requests."""
        return start_query(
            explode_metric_keys(requests, RANKED_METRICS),
            self._apply,
            self.folder,
            trigger,
        )

    def result(self, report_one_in: int = REPORT_ONE_IN) -> DataFrame:
        """Return keys whose `estimate` is at least `1 / report_one_in` of their metric's total."""
        is_total = col("metric_key").isNull()
        metric_total = F.max(when(is_total, col("counter"))).over(
            Window.partitionBy("metric")
        )
        return (
            self.summary.read()
            .withColumn("estimate", col("counter") + col("discount"))
            .withColumn("metric_total", metric_total)
            .filter(
                ~is_total & (col("estimate") * report_one_in >= col("metric_total"))
            )
            .select("metric", "metric_key", "estimate", "metric_total")
        )

    def _apply(self, metric_keys: DataFrame, batch: Batch) -> None:
        key_columns = ["metric", "metric_key"]
        is_total = col("metric_key").isNull()
        batch_counts = metric_keys.groupingSets(
            [key_columns, ["metric"]], *key_columns
        ).agg(count("*").alias("counter"), lit(0).alias("discount"))
        merged = (
            self.summary.read()
            .unionByName(batch_counts)
            .groupBy(key_columns)
            .agg(F.sum("counter").alias("counter"), F.max("discount").alias("discount"))
        )
        top_counters = top_per_group(
            merged, ["metric", is_total], "counter", "metric_key", self._counters
        )
        metric_window = Window.partitionBy("metric")
        is_last_counter = ~is_total & (col("place") == self._counters)
        decrement = zeroifnull(
            F.max(when(is_last_counter, col("counter"))).over(metric_window)
        )
        updated_columns = {
            "counter": col("counter") - when(is_total, 0).otherwise(decrement),
            "discount": F.max("discount").over(metric_window) + decrement,
        }
        self.summary.replace(top_counters.withColumns(updated_columns), batch)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the raw stream's most frequent clients and resources using bounded state."""
    job = HeavyHitters(spark, output_folder(spark, output, "approx_heavy_hitters"))
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
