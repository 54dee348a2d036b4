"""Exactly-once delivery checks for the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, struct, unhex, zeroifnull

from accesslens.operators.sequences import with_previous
from accesslens.sources.tables import read_table
from accesslens.sources.workspace import materialize

_SENDER_KEY_COLUMNS = ["topic", "partition_no"]


def audit_records(records: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets, resent lines and null values per topic and partition.

    A record is `resent` if it has the same key and value as the previous record. Values are
    compared by their SHA-256 digests to avoid shuffling the full lines.
    """
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    deduplicated = materialize(
        records.groupBy(*_SENDER_KEY_COLUMNS, "msg_offset", "msg_key", digest).agg(
            count("*").alias("copies")
        )
    )
    record = struct("msg_offset", "msg_key", "digest")
    offset_gap = zeroifnull(col("msg_offset") - col("previous.msg_offset") - 1)
    is_resent = (col("msg_key") == col("previous.msg_key")) & (
        col("digest") == col("previous.digest")
    )
    return (
        with_previous(
            deduplicated, _SENDER_KEY_COLUMNS, ["msg_offset"], record, "previous"
        )
        .groupBy(_SENDER_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(offset_gap).alias("missing"),
            F.max(offset_gap).alias("longest_gap"),
            count_if(is_resent).alias("resent"),
            count_if(col("digest").isNull()).alias("null_values"),
        )
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw stream for duplicate, missing and null records per sender."""
    return audit_records(read_table(spark, data_dir, "raw_records"))
