"""Readers for the valid requests in a data folder's three request tables."""

from pyspark.sql import DataFrame, SparkSession

from accesslens.metrics import RAW_TOPIC
from accesslens.operators.parsing import is_complete, parse_records, parse_valid
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.tables import read_table, table_path
from accesslens.sources.topics import FolderTopics, topic_matches


def log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests from the current logs, including `line_id`, `file_name` and `line`."""
    return parse_valid(read_table(spark, data_dir, "log_lines"))


def archived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests from the archive, including `request_id`."""
    return (
        read_table(spark, data_dir, "request_archive")
        .filter(is_complete())
        .drop("is_valid")
    )


def all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of requests from the archive and the current logs."""
    archived = archived_requests(spark, data_dir).drop("request_id")
    return archived.unionByName(log_requests(spark, data_dir).select(archived.columns))


def read_requests(
    spark: SparkSession, data_dir: str, pattern: str = RAW_TOPIC
) -> DataFrame:
    """Batch-read requests from `raw_records`, keeping the source record columns."""
    return parse_records(
        read_table(spark, data_dir, "raw_records").filter(topic_matches(pattern))
    )


def stream_requests(
    spark: SparkSession,
    data_dir: str,
    pattern: str = RAW_TOPIC,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream requests from `raw_records`, keeping the source record columns."""
    topics = FolderTopics(spark, table_path(data_dir, "raw_records"))
    return parse_records(topics.stream_records(pattern, trigger))
