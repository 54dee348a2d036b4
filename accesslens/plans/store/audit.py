"""Detect lost writes and counter resets in the totals that monitors publish and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when, zeroifnull

from accesslens import metrics
from accesslens.functions.status import is_client_error
from accesslens.operators.documents import extract_stored_totals
from accesslens.operators.messages import get_latest_totals, explode_messages
from accesslens.operators.sequences import with_previous
from accesslens.operators.totals import KEY_COLUMNS
from accesslens.sources.tables import read_table
from accesslens.sources.workspace import materialize


def reconcile_totals(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Compare stored totals with the latest published totals for each topic and metric.

    Replaying the stream from `replay_from` repairs every mismatched or missing key.
    """
    store_total = col("stored")
    stream_total = col("total")
    return (
        stored.select(*KEY_COLUMNS, col("total").alias("stored"))
        .join(published, list(KEY_COLUMNS), "full_outer")
        .groupBy("topic", "metric")
        .agg(
            count_if(store_total == stream_total).alias("equal_keys"),
            count_if(store_total < stream_total).alias("behind_keys"),
            count_if(store_total > stream_total).alias("ahead_keys"),
            count_if(store_total.isNull()).alias("missing_keys"),
            count_if(stream_total.isNull()).alias("store_only_keys"),
            F.min(when(~store_total.eqNullSafe(stream_total), col("seq"))).alias(
                "replay_from"
            ),
        )
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the store lags behind the result stream and where to start a replay."""
    return reconcile_totals(
        extract_stored_totals(read_table(spark, data_dir, "stored_documents")),
        get_latest_totals(read_table(spark, data_dir, "result_records")),
    )


def find_status_mismatches(totals: DataFrame) -> DataFrame:
    """Return each topic's 4xx and 5xx codes whose status-class and all-status totals differ."""
    class_metric = when(is_client_error(), metrics.CLIENT_ERRORS).otherwise(
        metrics.SERVER_ERRORS
    )
    metric, total = col("metric"), col("total")
    return (
        totals.filter(metric.isin(*metrics.STATUS_METRICS))
        .filter(col("metric_key").rlike(r"^[45]\d\d\z"))
        .withColumn("status", col("metric_key").try_cast("int"))
        .groupBy("topic", "status")
        .agg(
            F.max(when(metric == metrics.ALL_STATUSES, total)).alias("all_total"),
            F.max(when(metric == class_metric, total)).alias("class_total"),
        )
        .filter(~col("all_total").eqNullSafe(col("class_total")))
    )


def store_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost writes: every error code is stored twice, and both totals must match."""
    return find_status_mismatches(
        extract_stored_totals(read_table(spark, data_dir, "stored_documents"))
    )


def repair_counters(readings: DataFrame) -> DataFrame:
    """Count the counter resets for each key and compute its reset-adjusted total.

    A decrease in the total, in `seq` order, indicates that the monitor restarted from zero.
    """
    readings = materialize(readings.select(*KEY_COLUMNS, "seq", "total"))
    is_reset = col("total") < col("previous")
    last_total = max_by("total", "seq")
    reset_offset = zeroifnull(F.sum(when(is_reset, col("previous"))))
    return (
        with_previous(readings, KEY_COLUMNS, ["seq"], col("total"), "previous")
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("readings"),
            count_if(is_reset).alias("resets"),
            F.max(when(is_reset, col("seq"))).alias("last_reset_seq"),
            last_total.alias("last_total"),
            (last_total + reset_offset).alias("repaired_total"),
        )
    )


def counter_reset_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the all-time status totals of monitors that restarted."""
    records = read_table(spark, data_dir, "result_records")
    return repair_counters(
        explode_messages(records.filter(col("metric").isin(*metrics.STATUS_METRICS)))
    )
