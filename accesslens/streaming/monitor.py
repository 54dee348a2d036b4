"""End-to-end monitors, run either as a three-stage pipeline or as a single query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from accesslens.metrics import (
    ALL_METRICS,
    RANKED_METRICS,
    RAW_TOPIC,
    RESULT_TOPIC,
    STATUS_METRICS,
    TOP_K,
)
from accesslens.operators.counting import count_metrics
from accesslens.operators.parsing import parse_valid
from accesslens.operators.ranking import report
from accesslens.sources.batch_tables import Batch
from accesslens.sources.log_files import stream_log_files
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.stores import metric_store
from accesslens.sources.tables import table_path
from accesslens.sources.topics import FolderTopics
from accesslens.sources.workspace import output_folder
from accesslens.streaming.analyser import start_analyser
from accesslens.streaming.consumer import Consumer
from accesslens.streaming.publisher import publish_logs
from accesslens.streaming.runner import run_with_restarts, start_query


def run_monitor(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Run logs through the raw stream, analyser, result stream and store; return the six reports.

    Each stage drains its input. Later runs on the same folder process only new lines.
    """
    raw_topics = FolderTopics(spark, f"{folder}/raw")
    publish_logs(files, raw_topics, RAW_TOPIC)
    return _analyse_and_store(raw_topics, folder, TOP_K)


def _analyse_and_store(raw_topics: FolderTopics, folder: str, k: int) -> DataFrame:
    result_topics = FolderTopics(raw_topics.spark, f"{folder}/results")
    state_folder = f"{folder}/analyser"
    consumer = Consumer(raw_topics.spark, f"{folder}/store")
    run_with_restarts(
        start_analyser,
        raw_topics,
        RAW_TOPIC,
        result_topics,
        RESULT_TOPIC,
        state_folder,
        k=k,
    )
    run_with_restarts(consumer.start, result_topics.stream_messages(RESULT_TOPIC))
    return report(consumer.store.current().drop("seq"), within=["topic"], k=k)


def running_top_k(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Maintain exact top-k rankings for any k, sending only each batch's top keys to the store."""
    raw_topics = FolderTopics(spark, table_path(data_dir, "raw_records"))
    reports = _analyse_and_store(
        raw_topics, output_folder(spark, output, "running_top_k"), k
    )
    return reports.filter(col("metric").isin(*RANKED_METRICS))


def start_totals(
    requests: DataFrame,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    topic: str = RESULT_TOPIC,
    tags: Sequence[str] = ALL_METRICS,
) -> StreamingQuery:
    """Start a query that upserts all-time totals per key into the metric store in `folder`."""
    store = metric_store(requests.sparkSession, folder)

    def upsert(updated_totals: DataFrame, batch: Batch) -> None:
        store.upsert(
            updated_totals.withColumns({"topic": lit(topic), "seq": lit(batch.id)}),
            batch,
        )

    return start_query(count_metrics(requests, tags), upsert, folder, pace)


def start_live_metrics(
    spark: SparkSession,
    files: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    topic: str = RESULT_TOPIC,
) -> StreamingQuery:
    """Update the metric store in `folder` as log files arrive, without intermediate topics."""
    return start_totals(
        parse_valid(stream_log_files(spark, files, pace)), folder, pace, topic
    )


def _run_and_read_totals(
    spark: SparkSession, data_dir: str, folder: str, tags: Sequence[str]
) -> DataFrame:
    run_with_restarts(start_totals, stream_requests(spark, data_dir), folder, tags=tags)
    return metric_store(spark, folder).current().select("metric", "metric_key", "total")


def running_status_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain only the raw stream's status totals, which keeps streaming state small."""
    folder = output_folder(spark, output, "running_status_counts")
    return _run_and_read_totals(spark, data_dir, folder, STATUS_METRICS)


def running_key_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain totals for every client and resource in the raw stream, not just the top ten."""
    folder = output_folder(spark, output, "running_key_counts")
    return _run_and_read_totals(spark, data_dir, folder, RANKED_METRICS)
