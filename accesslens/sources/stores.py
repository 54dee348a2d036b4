"""Persistent metric and document stores for a monitor."""

from pyspark.sql import SparkSession

from accesslens.operators.totals import KEY_COLUMNS
from accesslens.sources.batch_tables import KeyedTable


def metric_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the totals table, with one row per topic, metric and key.

    Streaming and batch jobs may write to it, one at a time. Within a writer, the highest `seq` wins
    regardless of write order. Across writers, `seq` is not comparable, so the last write wins.
    """
    schema = "topic STRING, metric STRING, metric_key STRING, total BIGINT, seq BIGINT"
    return KeyedTable(
        spark, f"{folder}/totals", schema, KEY_COLUMNS, ("seq", "total"), shared=True
    )


def document_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the text document table, keyed by topic and metric. `rebuilt` flags recomputed rows."""
    schema = "topic STRING, metric STRING, unique_key STRING, key_val STRING, rebuilt BOOLEAN"
    return KeyedTable(spark, f"{folder}/documents", schema, ("topic", "metric"))
