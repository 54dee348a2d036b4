"""Test the library's join skew handling with automatic broadcast joins and AQE disabled."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from accesslens.operators import joins
from accesslens.operators.graphs import ShardedEdges
from accesslens.session import settings
from tests.support import rows

NUM_ROWS = 60_000


@pytest.fixture
def edges(spark):
    """Yield a skewed edge DataFrame in which half of the edges start at node 0."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, spark_conf):
        dst = col("id")
        yield spark.range(NUM_ROWS).select(
            (dst * (dst % 2)).alias("src"), dst.alias("dst")
        )


def max_partition_size(df) -> int:
    return max(
        size for _, size in rows(df.groupBy(spark_partition_id().alias("n")).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, edges, how):
    small_df = spark.range(8).select(
        (col("id") % 4).alias("src"), col("id").alias("_shard")
    )
    salted_df = joins.salted_join(edges, small_df, ["src"], how, ["dst"])
    assert rows(salted_df) == rows(edges.join(small_df, "src", how))


def test_hub_edges_are_distributed_across_partitions(spark, edges):
    nodes_df = spark.range(NUM_ROWS).toDF("node")
    assert max_partition_size(edges.join(nodes_df.toDF("src"), "src")) > NUM_ROWS / 2
    assert max_partition_size(ShardedEdges(edges).leaving(nodes_df)) < NUM_ROWS / 6


def test_lookup_join_uses_salting_when_too_large_to_broadcast(
    spark, edges, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    joined_df = joins.lookup_join(
        edges, spark.range(NUM_ROWS).toDF("src"), ["src"], spread_by=["dst"]
    )
    assert max_partition_size(joined_df) < NUM_ROWS / 6
