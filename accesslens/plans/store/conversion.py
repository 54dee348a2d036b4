"""Convert between typed totals and serialised messages and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accesslens.operators import documents, messages
from accesslens.operators.totals import get_current_totals, deduplicate_batch_totals
from accesslens.sources.tables import read_table, write_table
from accesslens.sources.workspace import output_folder


def pack_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the change log into one message per monitor, metric and batch."""
    return messages.pack(
        deduplicate_batch_totals(read_table(spark, data_dir, "metric_updates"))
    )


def unpack_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the recorded result stream into typed rows and quarantine invalid messages."""
    records = read_table(spark, data_dir, "result_records")
    folder = output_folder(spark, output, "unpack_metrics")
    write_table(
        messages.get_rejected_messages(records).distinct(), f"{folder}/quarantine"
    )
    return messages.explode_messages(records)


def nonempty_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, non-empty messages needed to replay the stream into a store."""
    return messages.filter_non_empty_messages(
        read_table(spark, data_dir, "result_records")
    ).distinct()


def metric_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the change log's current totals as one bounded document per monitor and metric."""
    totals = get_current_totals(read_table(spark, data_dir, "metric_updates"))
    folder = output_folder(spark, output, "metric_documents")
    return write_table(documents.to_documents(totals), f"{folder}/documents")


def migrate_documents(stored_docs: DataFrame, folder: str) -> DataFrame:
    """Write and return the documents' typed `totals`, sending malformed documents to `quarantine`.

    `is_live` flags rows that come from the active document for their topic and metric.
    """
    write_table(stored_docs.filter(~documents.is_well_formed()), f"{folder}/quarantine")
    active_docs = documents.select_active_documents(stored_docs).select(
        "document_id", lit(True).alias("is_live")
    )
    valid_docs = (
        stored_docs.filter(documents.is_well_formed())
        .join(active_docs, "document_id", "left")
        .fillna(False, "is_live")
        .drop("unique_key")
    )
    columns = ["document_id", "topic", "metric", "metric_key", "total", "is_live"]
    return write_table(
        documents.flatten(valid_docs).select(columns), f"{folder}/totals"
    )


def flatten_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the stored text documents to a typed table of keys and totals."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    return migrate_documents(
        stored_docs, output_folder(spark, output, "flatten_documents")
    )
