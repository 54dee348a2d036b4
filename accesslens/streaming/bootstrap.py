"""Streaming metric totals bootstrapped from archived history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.counting import count_metrics, explode_metric_keys
from accesslens.operators.ranking import report
from accesslens.sources.batch_tables import BatchTable, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import archived_requests, stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import run_with_restarts, start_query

_KEY_COLUMNS = ["metric", "metric_key"]
_SCHEMA = "metric STRING, metric_key STRING, archived BIGINT, total BIGINT"


class BootstrappedTotals:
    """Maintains each key's running `total` and the `archived` portion of that total.

    Archive counts are written once and then read as a second streaming source. The checkpoint
    ensures they are added to the state exactly once, so later batches need no join.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._store = KeyedTable(spark, f"{folder}/totals", _SCHEMA, _KEY_COLUMNS)
        self._baseline = BatchTable(spark, f"{folder}/baseline", _SCHEMA)

    def start(
        self,
        history: DataFrame,
        requests: DataFrame,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query on `requests`, counting `history` only on the first start."""
        self._baseline.seed(count_metrics(history).withColumn("archived", col("total")))
        increments = explode_metric_keys(requests).withColumns(
            {"archived": lit(0), "total": lit(1)}
        )
        totals = (
            self._baseline.stream_seed()
            .unionByName(increments)
            .groupBy(_KEY_COLUMNS)
            .agg(F.sum("archived").alias("archived"), F.sum("total").alias("total"))
        )
        return start_query(totals, self._store.upsert, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the six all-time reports."""
        return report(self._store.current())


def stream_bootstrapped_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add raw stream counts to the archived totals and return the six all-time reports."""
    job = BootstrappedTotals(
        spark, output_folder(spark, output, "stream_bootstrapped_metrics")
    )
    run_with_restarts(
        job.start, archived_requests(spark, data_dir), stream_requests(spark, data_dir)
    )
    return job.result()
