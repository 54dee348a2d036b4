"""Stream-to-table and table-to-stream jobs for archiving, backfills and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from accesslens.metrics import RAW_TOPIC
from accesslens.operators.messages import pack, explode_messages
from accesslens.operators.sequences import with_row_number
from accesslens.operators.totals import deduplicate_batch_totals
from accesslens.sources.batch_tables import Batch, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.tables import read_table, table_path
from accesslens.sources.topics import FolderTopics, decode_line_no
from accesslens.sources.workspace import materialize, output_folder
from accesslens.streaming.runner import run_with_restarts, start_appending, start_query


def publish_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = RAW_TOPIC,
) -> DataFrame:
    """Backfill the raw stream from `log_lines` when the original log files are unavailable."""
    lines = read_table(spark, data_dir, "log_lines").fillna("", "line")
    raw_topics = FolderTopics(spark, output_folder(spark, output, "publish_lines"))
    numbered_lines = with_row_number(lines, ["file_name"], ["line_id"], "line_no")
    raw_topics.publish_lines(materialize(numbered_lines), topic)
    return raw_topics.published_lines()


def publish_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the change log as a result stream, from which a consumer can build a new store.

    Each topic's messages are numbered from 1, ordered by batch and then by metric.
    """
    result_topics = FolderTopics(spark, output_folder(spark, output, "publish_metrics"))
    packed_totals = pack(
        deduplicate_batch_totals(read_table(spark, data_dir, "metric_updates"))
    )
    messages = materialize(packed_totals.withColumnRenamed("seq", "batch_no"))
    result_topics.publish_messages(
        with_row_number(messages, ["topic"], ["batch_no", "metric"], "seq")
    )
    return result_topics.published_messages().drop("sent_at")


def start_line_archive(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append decoded raw records, including duplicates, to the Parquet table `folder`/lines."""
    lines = records.select(
        "topic",
        "partition_no",
        "msg_offset",
        "msg_time",
        decode_line_no(col("msg_key")).alias("line_no"),
        col("msg_value").cast("string").alias("line"),
    )
    return start_appending(lines, f"{folder}/lines", pace)


def stream_log_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = RAW_TOPIC,
) -> DataFrame:
    """Archive lines from all topics matching `pattern` beyond the stream's retention period."""
    folder = output_folder(spark, output, "stream_log_lines")
    records = FolderTopics(spark, table_path(data_dir, "raw_records")).stream_records(
        pattern
    )
    run_with_restarts(start_line_archive, records, folder)
    return spark.read.parquet(f"{folder}/lines")


class ReadingArchive:
    """Archives a result stream's full metric history; a store keeps only the latest values."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._readings = KeyedTable(
            spark,
            f"{folder}/readings",
            "topic STRING, seq BIGINT, metric STRING, sent_at TIMESTAMP, "
            "metric_key STRING, total BIGINT",
            keys=["topic", "metric", "seq", "metric_key"],
        )

    def start(
        self, messages: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a message stream."""
        return start_query(messages, self._apply, self.folder, pace)

    def result(self) -> DataFrame:
        """Return one row per archived message and metric key."""
        return self._readings.current()

    def _apply(self, messages: DataFrame, batch: Batch) -> None:
        self._readings.upsert(explode_messages(messages), batch)


def stream_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record the history of every total as messages arrive, for time series charts."""
    archive = ReadingArchive(spark, output_folder(spark, output, "stream_metrics"))
    messages = FolderTopics(
        spark, table_path(data_dir, "result_records")
    ).stream_messages()
    run_with_restarts(archive.start, messages)
    return archive.result()
