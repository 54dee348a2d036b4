"""Track the top resources by error count for each hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.clock import HOUR, round_down
from accesslens.functions.status import is_error
from accesslens.metrics import TOP_K
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.ranking import top_per_group
from accesslens.sources.batch_tables import Batch, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

_TOP_K_SCHEMA = "hour_start TIMESTAMP, resource STRING, errors BIGINT, place INT"


class HourlyTopErrors:
    """Maintains an exact top k for each hour, regardless of how late requests arrive.

    Streaming state holds error counts per hour and resource. Counts only increase, so an hour's
    top k can be recomputed from its previous top k and the top k resources updated in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_K):
        self.folder = folder
        self._lists = KeyedTable(
            spark, f"{folder}/lists", _TOP_K_SCHEMA, ["hour_start", "place"]
        )
        self._k = k

    def start(
        self, requests: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of requests."""
        hour_start = timestamp_seconds(round_down("second", HOUR)).alias("hour_start")
        errors = filter_valid_timestamps(requests.filter(is_error()))
        counts = errors.groupBy(hour_start, "resource").agg(count("*").alias("errors"))
        return start_query(counts, self._apply, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the top k resources for every hour that has errors."""
        return self._lists.current()

    def _apply(self, updates: DataFrame, batch: Batch) -> None:
        with cached(self._leaders(updates)) as batch_top_k:
            current_top_k = self._lists.current().join(
                batch_top_k, "hour_start", "left_semi"
            )
            combined = current_top_k.unionByName(batch_top_k)
            candidates = combined.groupBy("hour_start", "resource").agg(
                F.max("errors").alias("errors")
            )
            self._lists.upsert(self._leaders(candidates), batch)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["hour_start"], "errors", "resource", self._k)


def stream_hourly_top_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten resources by error count for each hour of the raw stream."""
    job = HourlyTopErrors(
        spark, output_folder(spark, output, "stream_hourly_top_errors")
    )
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
