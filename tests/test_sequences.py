"""Test chunked running sums and lag/lead operators against native window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    lit,
    pmod,
    row_number,
    when,
    zeroifnull,
)

from accesslens.operators import sequences
from accesslens.operators.intervals import with_run_start
from accesslens.session import settings
from tests.support import make_df, rows

NUM_ROWS = 6_000
ORDER_COLUMNS = ["second", "id"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same key and second.

    Some keys and most values are null.
    """
    row_id = col("id")
    is_hot = row_id % 3 == 0
    return spark.range(-NUM_ROWS // 2, NUM_ROWS // 2).select(
        row_id,
        when(is_hot, "hot")
        .when(row_id % 5 != 0, pmod(F.hash(row_id), lit(200)).cast("string"))
        .alias("key"),
        when(is_hot, 0).otherwise(F.hash(row_id, row_id) % 50).alias("second"),
        when(F.hash(row_id, lit(1)) % 150 == 0, row_id).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("partitions", ["1", "40"])
def test_chunked_operators_match_native_window_functions(
    spark, skewed, keys, partitions
):
    window = Window.partitionBy(*keys).orderBy(ORDER_COLUMNS)
    value = col("value")
    reference_exprs = {
        sequences.with_running_sum: zeroifnull(F.sum(value).over(window)),
        sequences.with_previous: last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        sequences.with_next: first(value, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        for operator, expected in reference_exprs.items():
            assert rows(operator(skewed, keys, ORDER_COLUMNS, value, "out")) == rows(
                skewed.withColumn("out", expected)
            )


def test_hot_key_with_identical_timestamps_is_split_into_small_ordered_chunks(skewed):
    chunked_df = sequences.with_chunk(skewed, ["key"], ORDER_COLUMNS, "chunk")
    assert (
        chunked_df.groupBy("key", "chunk").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 10
    )
    hot_key_chunks = [
        chunk for _, chunk in rows(chunked_df.filter("key = 'hot'"), "id", "chunk")
    ]
    assert hot_key_chunks == sorted(hot_key_chunks)


def test_runs_merge_at_exact_gap_threshold_and_across_nested_intervals(spark):
    intervals = [("a", 0, 20), ("a", 1, 2), ("a", 25, 26), ("a", 32, 33), ("b", 27, 28)]
    runs_df = with_run_start(
        make_df(spark, intervals, "key STRING, start INT, end INT"),
        ["key"],
        "start",
        "end",
        5,
    )
    assert [run_start for *_, run_start in rows(runs_df)] == [0, 0, 0, 32, 27]


def test_keys_with_hash_collision_are_numbered_separately(spark):
    """Spark's hash functions skip nulls, so ("x", null) and (null, "x") collide."""
    row_id = col("id")
    df = spark.range(2_000).select(
        row_id,
        when(row_id % 3 == 0, "x").alias("a"),
        when(row_id % 3 != 0, "x").alias("b"),
    )
    expected_df = df.withColumn(
        "out", row_number().over(Window.partitionBy("a").orderBy("id"))
    )
    assert rows(sequences.with_row_number(df, ["a", "b"], ["id"], "out")) == rows(
        expected_df
    )
