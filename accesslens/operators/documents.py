"""Stored documents, each holding the totals of one monitor and metric in a `key_val` string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, max_by, min_by, posexplode

from accesslens import metrics
from accesslens.functions.totals_text import DOCUMENT_FORMAT
from accesslens.operators.ranking import limit_ranked_metrics


def is_well_formed() -> Column:
    """Return whether a document's entire `key_val` string can be parsed."""
    return DOCUMENT_FORMAT.is_well_formed(col("key_val"))


def unique_key() -> Column:
    """Return a document's lookup key."""
    return concat_ws("_", "topic", "metric")


def select_active_documents(documents: DataFrame) -> DataFrame:
    """Return the active document per topic and metric: the first well-formed one inserted."""
    return (
        documents.filter(col("metric").isNotNull() & is_well_formed())
        .groupBy("topic", "metric")
        .agg(
            F.min("document_id").alias("document_id"),
            min_by("key_val", "document_id").alias("key_val"),
        )
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Explode `key_val` into one `metric_key` and `total` row per well-formed document and key.

    If a document has duplicate keys, the last entry is kept.
    """
    other_cols = [name for name in documents.columns if name != "key_val"]
    entries = posexplode(DOCUMENT_FORMAT.entries(col("key_val"))).alias(
        "position", "entry"
    )
    return (
        documents.select(*other_cols, entries)
        .groupBy(*other_cols, DOCUMENT_FORMAT.key(col("entry")).alias("metric_key"))
        .agg(max_by(DOCUMENT_FORMAT.total(col("entry")), "position").alias("total"))
    )


def extract_stored_totals(documents: DataFrame) -> DataFrame:
    """Extract the `total` per topic, metric and key from the active documents."""
    return flatten(select_active_documents(documents).drop("document_id"))


def to_documents(totals: DataFrame, k: int | None = metrics.TOP_K) -> DataFrame:
    """Build one document per topic and metric. Ranked metrics keep the top `k` keys (None: all)."""
    return (
        (totals if k is None else limit_ranked_metrics(totals, ["topic"], k))
        .groupBy("topic", "metric")
        .agg(count("*").alias("entries"), DOCUMENT_FORMAT.listing().alias("key_val"))
        .select(
            "topic", "metric", unique_key().alias("unique_key"), "entries", "key_val"
        )
    )
