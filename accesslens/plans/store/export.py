"""Export and audit the store maintained by a consumer or a live monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from accesslens.operators.documents import to_documents
from accesslens.operators.sequences import with_row_number
from accesslens.plans.store.audit import find_status_mismatches
from accesslens.sources.tables import table_path, write_table
from accesslens.sources.workspace import materialize, output_folder
from accesslens.streaming.consumer import store_result_stream


def export_store(totals: DataFrame, folder: str, k: int | None = None) -> DataFrame:
    """Export a store's totals to a data folder and return its documents with `topic_mismatches`.

    Two tables are written: `stored_documents`, which all store jobs read and which can seed a new
    store, and `status_mismatches`, which records lost writes. Each document is a single row, so
    pass `k` to truncate ranked metrics that have millions of keys.
    """
    documents = materialize(to_documents(totals, k))
    documents_with_id = with_row_number(
        documents, [], ["topic", "metric"], "document_id"
    )
    write_table(
        documents_with_id.select(
            "document_id", "unique_key", "topic", "metric", "key_val"
        ),
        table_path(folder, "stored_documents"),
    )
    mismatches = write_table(
        find_status_mismatches(totals), table_path(folder, "status_mismatches")
    )
    mismatch_counts = mismatches.groupBy("topic").agg(
        count("*").alias("topic_mismatches")
    )
    return documents.join(mismatch_counts, "topic", "left").fillna(
        0, "topic_mismatches"
    )


def live_store_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run the consumer, then export and audit its store."""
    totals = store_result_stream(spark, data_dir, store)
    return export_store(totals, output_folder(spark, output, "live_store_documents"))
