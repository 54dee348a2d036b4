"""Dashboard queries over the stored documents of any number of monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from accesslens import metrics
from accesslens.functions.numbers import count_desc_sort_key
from accesslens.operators.charts import bar_series, pie_shares
from accesslens.operators.documents import extract_stored_totals
from accesslens.operators.ranking import report
from accesslens.operators.totals import get_current_totals
from accesslens.sources.tables import read_table


def select_totals(
    totals: DataFrame, metric: str | None = None, topic: str | None = None
) -> DataFrame:
    """Filter totals by metric, topic or both. The predicates are pushed down to the store scan."""
    if metric is not None:
        totals = totals.filter(col("metric") == metric)
    if topic is not None:
        totals = totals.filter(col("topic") == topic)
    return totals


def _read_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_stored_totals(read_table(spark, data_dir, "stored_documents"))


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Return the six report tables for each monitor, optionally filtered by metric or topic."""
    return report(
        select_totals(_read_stored_totals(spark, data_dir), metric, topic),
        within=["topic"],
    )


def dashboard_status_shares(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Return pie chart data per monitor: each code's percentage of all, 4xx and 5xx responses."""
    return pie_shares(
        select_totals(_read_stored_totals(spark, data_dir), topic=topic),
        within=["topic"],
    )


def dashboard_status_bars(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Return each monitor's status counts as an ordered bar chart series."""
    return bar_series(
        select_totals(_read_stored_totals(spark, data_dir), topic=topic),
        within=["topic"],
    )


def lookup_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str = metrics.FAILING_RESOURCES,
    topic: str | None = None,
) -> DataFrame:
    """Look up a metric's current totals in the change log, without a top-k limit."""
    updates = select_totals(
        read_table(spark, data_dir, "metric_updates"), metric, topic
    )
    return get_current_totals(updates).drop("versions")


def stored_top_k(
    spark: SparkSession, data_dir: str, k: int = metrics.TOP_K
) -> DataFrame:
    """Return the six report tables for each monitor in the change log, ranked at query time."""
    totals = get_current_totals(read_table(spark, data_dir, "metric_updates")).drop(
        "seq", "versions"
    )
    return report(totals, within=["topic"], k=k)


def combine_monitors(totals: DataFrame) -> DataFrame:
    """Sum all topics into the six reports, with each key's largest contributor as `top_topic`."""
    combined_totals = totals.groupBy("metric", "metric_key").agg(
        F.sum("total").alias("total"),
        count("*").alias("topics"),
        F.min(count_desc_sort_key("total", "topic"))["topic"].alias("top_topic"),
    )
    return report(combined_totals)


def fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six reports aggregated across all monitors."""
    return combine_monitors(_read_stored_totals(spark, data_dir))
