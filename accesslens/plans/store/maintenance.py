"""Store maintenance jobs: upserts, compaction and rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from accesslens.metrics import RESULT_TOPIC
from accesslens.operators.counting import count_metrics
from accesslens.operators.documents import (
    select_active_documents,
    extract_stored_totals,
    to_documents,
    unique_key,
)
from accesslens.operators.totals import KEY_COLUMNS, get_current_totals, upsert_totals
from accesslens.sources.batch_tables import KeyedTable
from accesslens.sources.requests import all_requests
from accesslens.sources.stores import document_store, metric_store
from accesslens.sources.tables import read_table, write_table
from accesslens.sources.workspace import materialize, output_folder


def merge_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change log's totals into the stored totals and write the result as a new store."""
    existing = extract_stored_totals(read_table(spark, data_dir, "stored_documents"))
    updates = get_current_totals(read_table(spark, data_dir, "metric_updates"))
    merged = upsert_totals(existing, updates).select(
        *KEY_COLUMNS, "total", "old_total", "outcome"
    )
    return write_table(merged, f"{output_folder(spark, output, 'merge_latest')}/totals")


def upsert_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert the change log into a metric store and return its current rows.

    A new store is seeded from the stored documents. The upsert is idempotent.
    """
    store = metric_store(spark, output_folder(spark, output, "upsert_metrics"))
    documents = read_table(spark, data_dir, "stored_documents")
    store.seed(extract_stored_totals(documents).withColumn("seq", lit(None)))
    changes = get_current_totals(read_table(spark, data_dir, "metric_updates"))
    store.upsert(changes, store.next_batch_id())
    return store.current()


def compact_store(store: KeyedTable) -> DataFrame:
    """Compact a metric store and return its rows with the number of `versions` each replaces."""
    versions = materialize(
        get_current_totals(store.history()).select(*KEY_COLUMNS, "versions")
    )
    store.compact()
    return (
        store.current()
        .join(versions, list(KEY_COLUMNS))
        .select(*KEY_COLUMNS, "seq", "total", "versions")
    )


def compact_metric_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the change log into a metric store and compact it to one row per key."""
    store = metric_store(spark, output_folder(spark, output, "compact_metric_store"))
    store.seed(
        read_table(spark, data_dir, "metric_updates").filter(col("total").isNotNull())
    )
    return compact_store(store)


def rebuild_topic(
    store: KeyedTable, requests: DataFrame, topic: str = RESULT_TOPIC
) -> None:
    """Recompute metrics from `requests` and replace all of a topic's documents in one write."""
    totals = count_metrics(requests).withColumn("topic", lit(topic))
    rebuilt_docs = to_documents(totals).withColumn("rebuilt", lit(True))
    existing_keys = store.current(where=col("topic") == topic).select("topic", "metric")
    changes = rebuilt_docs.join(existing_keys, ["topic", "metric"], "full_outer")
    store.upsert(changes, store.next_batch_id(), removed=col("key_val").isNull())


def rebuild_metric_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = RESULT_TOPIC,
) -> DataFrame:
    """Rebuild a monitor's lost state from the archive and logs, and return the store's rows."""
    store = document_store(spark, output_folder(spark, output, "rebuild_metric_store"))
    existing = select_active_documents(read_table(spark, data_dir, "stored_documents"))
    store.seed(
        existing.withColumns({"unique_key": unique_key(), "rebuilt": lit(False)})
    )
    rebuild_topic(store, all_requests(spark, data_dir), topic)
    return store.current()
