"""Top-k rankings, ordered by count descending with ties broken by key ascending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from accesslens import metrics
from accesslens.functions.numbers import count_desc_sort_key
from accesslens.session import shuffle_partitions


def with_rank(
    rows: DataFrame, group: Sequence[str | Column], count: str, key: str
) -> DataFrame:
    """Add `place`, the 1-based rank within each group. Use only when groups are small."""
    window = Window.partitionBy(*group).orderBy(desc(count), key)
    return rows.withColumn("place", row_number().over(window))


def top_per_group(
    rows: DataFrame,
    group: Sequence[str | Column],
    count: str,
    key: str,
    k: int = metrics.TOP_K,
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank as `place`.

    Groups may be of any size. For small k, Spark applies the group limit in each task before the
    shuffle. For larger k, each group is first split into shards that are limited to k rows each.
    """
    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        shard = pmod(xxhash64(key), lit(shuffle_partitions(spark)))
        rows = with_rank(rows, [*group, shard], count, key).filter(col("place") <= k)
    return with_rank(rows, group, count, key).filter(col("place") <= k)


def top(rows: DataFrame, count: str, key: str, k: int = metrics.TOP_K) -> DataFrame:
    """Return the global top `k` rows, with their rank as `place`. Each task emits at most k."""
    top_rows = rows.orderBy(desc(count), key).limit(k)
    sortable_row = struct(
        count_desc_sort_key(count, key), struct(*rows.columns).alias("row")
    )
    return (
        top_rows.agg(sort_array(collect_list(sortable_row)).alias("leaders"))
        .select(posexplode("leaders").alias("index", "leader"))
        .select("leader.row.*", (col("index") + 1).alias("place"))
    )


def limit_ranked_metrics(
    totals: DataFrame, within: Sequence[str] = (), k: int = metrics.TOP_K
) -> DataFrame:
    """Keep the top `k` totals of each ranked metric and all totals of unranked metrics.

    Each key of an unranked metric forms its own group, so a single pass handles both cases.
    """
    unranked_key = when(~col("metric").isin(*metrics.RANKED_METRICS), col("metric_key"))
    group = [*within, "metric", unranked_key]
    return top_per_group(totals, group, "total", "metric_key", k).drop("place")


def report(
    totals: DataFrame, within: Sequence[str] = (), k: int = metrics.TOP_K
) -> DataFrame:
    """Build the six reports: every status and the top `k` of each ranked metric, with `place`."""
    known_totals = totals.filter(col("metric").isin(*metrics.ALL_METRICS))
    report_totals = limit_ranked_metrics(known_totals, within, k)
    return with_rank(report_totals, [*within, "metric"], "total", "metric_key")
