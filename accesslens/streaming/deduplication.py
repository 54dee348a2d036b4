"""Count requests per status, deduplicating redelivered records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens.sources.batch_tables import Batch, BatchTable, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import run_with_restarts, start_query

# A Spark bitmap holds 2**15 bit positions.
_BITMAP_BITS = 15
_BLOCK_KEY_COLUMNS = ["topic", "partition_no", "offset_block", "status"]
_TOTALS_SCHEMA = "status INT, requests BIGINT, redeliveries BIGINT"
_BLOCK_SCHEMA = f"topic STRING, partition_no INT, offset_block BIGINT, {_TOTALS_SCHEMA}"


class DeduplicatedStatusCounts:
    """Maintains counts of distinct records and redeliveries per status.

    A duplicate can arrive at any time, so every offset must stay in state. Offsets are nearly
    consecutive, so they are stored as bitmaps: one row per status and block of 32,768 offsets,
    whereas `dropDuplicates` would keep one row per record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._totals = BatchTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self._blocks = KeyedTable(
            spark, f"{folder}/blocks", _BLOCK_SCHEMA, _BLOCK_KEY_COLUMNS
        )

    def start(
        self, requests: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on requests with `topic`, `partition_no` and `msg_offset`."""
        bit_position = col("msg_offset").bitwiseAND(2**_BITMAP_BITS - 1)
        distinct_count = bitmap_count(bitmap_construct_agg(bit_position))
        blocks = (
            requests.withColumn("offset_block", shiftright("msg_offset", _BITMAP_BITS))
            .groupBy(_BLOCK_KEY_COLUMNS)
            .agg(
                distinct_count.alias("requests"),
                (count("*") - distinct_count).alias("redeliveries"),
            )
        )
        return start_query(blocks, self._apply, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the current totals per status."""
        return self._totals.read()

    def _apply(self, changed_blocks: DataFrame, batch: Batch) -> None:
        self._blocks.upsert(changed_blocks, batch)
        sums = [F.sum(name).alias(name) for name in ("requests", "redeliveries")]
        self._totals.replace(self._blocks.current().groupBy("status").agg(*sums), batch)


def stream_deduplicated_status_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct records and redeliveries per status in the raw stream."""
    folder = output_folder(spark, output, "stream_deduplicated_status_counts")
    job = DeduplicatedStatusCounts(spark, folder)
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
