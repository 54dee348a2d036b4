"""Parse and build metric messages. A `payload` holds the totals of one monitor, metric and batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, posexplode, struct, when

from accesslens.functions.totals_text import PAYLOAD_FORMAT


def _is_valid_message() -> Column:
    return col("metric").isNotNull() & PAYLOAD_FORMAT.is_well_formed(col("payload"))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection `reason`."""
    reason = (
        when(col("metric").isNull(), "no_metric")
        .when(col("payload").isNull(), "no_payload")
        .otherwise("malformed_payload")
    )
    return messages.filter(~_is_valid_message()).withColumn("reason", reason)


def filter_non_empty_messages(messages: DataFrame) -> DataFrame:
    """Keep valid messages with at least one key. An empty payload never clears existing totals."""
    return messages.filter(col("payload") != PAYLOAD_FORMAT.empty).filter(
        _is_valid_message()
    )


def _entries(messages: DataFrame) -> DataFrame:
    """Explode valid, non-empty messages into `position`, `metric_key` and `total` per entry."""
    entry = col("entry")
    entries = posexplode(PAYLOAD_FORMAT.entries(col("payload"))).alias(
        "position", "entry"
    )
    return (
        filter_non_empty_messages(messages)
        .select("*", entries)
        .withColumns(
            {
                "metric_key": PAYLOAD_FORMAT.key(entry),
                "total": PAYLOAD_FORMAT.total(entry),
            }
        )
        .drop("payload", "entry")
    )


def explode_messages(messages: DataFrame) -> DataFrame:
    """Return one row per valid message and key, deduplicating redelivered messages.

    If a key repeats within a message, its last entry is used. Only whole messages are shuffled.
    """
    # On a broker, `seq` is an offset, so metrics in different partitions may share a value.
    return (
        _entries(messages.dropDuplicates(["topic", "metric", "seq"]))
        .groupBy("topic", "seq", "metric", "sent_at", "metric_key")
        .agg(max_by("total", "position").alias("total"))
    )


def get_latest_totals(messages: DataFrame) -> DataFrame:
    """Return the latest `total` and its `seq` for each topic, metric and key."""
    return (
        _entries(messages)
        .groupBy("topic", "metric", "metric_key")
        .agg(F.max(struct("seq", "position", "total")).alias("newest"))
        .select("topic", "metric", "metric_key", "newest.total", "newest.seq")
    )


def pack(totals: DataFrame) -> DataFrame:
    """Build one message per topic, metric and `seq`. Keys must be unique within each message."""
    return totals.groupBy("topic", "metric", "seq").agg(
        count("*").alias("entries"), PAYLOAD_FORMAT.listing().alias("payload")
    )
