"""Changelog operations for totals. Totals are cumulative, so updates overwrite earlier values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, when

KEY_COLUMNS = ("topic", "metric", "metric_key")


def deduplicate_batch_totals(updates: DataFrame) -> DataFrame:
    """Keep the largest non-null total per key and `seq`, as a retried batch may write several."""
    valid_updates = updates.filter(col("total").isNotNull())
    return valid_updates.groupBy(*KEY_COLUMNS, "seq").agg(F.max("total").alias("total"))


def get_current_totals(updates: DataFrame) -> DataFrame:
    """Return each key's latest `seq`, the corresponding `total` and its number of `versions`."""
    versions = deduplicate_batch_totals(updates)
    return versions.groupBy(*KEY_COLUMNS).agg(
        F.max("seq").alias("seq"),
        max_by("total", "seq").alias("total"),
        count("*").alias("versions"),
    )


def upsert_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the existing totals. Keys must be unique on each side.

    The `outcome` of a key is `inserted`, `replaced` (even by a smaller total) or `kept`.
    """
    joined = existing.select(*KEY_COLUMNS, col("total").alias("old_total")).join(
        updates.withColumnRenamed("total", "new_total"), list(KEY_COLUMNS), "full_outer"
    )
    outcome = (
        when(col("old_total").isNull(), "inserted")
        .when(col("new_total").isNull(), "kept")
        .otherwise("replaced")
    )
    merged_columns = {"total": coalesce("new_total", "old_total"), "outcome": outcome}
    return joined.withColumns(merged_columns).drop("new_total")
