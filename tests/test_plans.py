"""Test the query plan properties that jobs rely on to run at scale."""

import time

import pytest
from pyspark.sql.functions import col, lit

from accesslens.operators import joins, sequences
from accesslens.operators.counting import count_metrics
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.ranking import report, top_per_group
from accesslens.plans.store.dashboard import dashboard_tables, lookup_metric
from accesslens.session import settings
from accesslens.sources.requests import log_requests
from tests.support import make_df, get_physical_plan, rows


def test_lines_and_timestamps_are_parsed_once_despite_downstream_operations(
    spark, sample_dir
):
    errors_df = filter_valid_timestamps(log_requests(spark, sample_dir)).filter(
        "status >= 400 AND second > 0"
    )
    plan = get_physical_plan(errors_df.groupBy("host", "resource", "second").count())
    assert plan.count("regexp_extract_all") == plan.count("gettimestamp") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_count_metrics_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(count_metrics(log_requests(spark, sample_dir)))
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert "partial_count" in plan


def test_report_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(report(count_metrics(log_requests(spark, sample_dir))))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("lookup", [dashboard_tables, lookup_metric])
def test_lookup_predicates_are_pushed_down_to_scan(spark, sample_dir, lookup):
    plan = get_physical_plan(lookup(spark, sample_dir, "Resources", "site"))
    assert "EqualTo(metric,Resources)" in plan
    assert "EqualTo(topic,site)" in plan


def test_planning_is_fast_with_many_shuffle_partitions(spark):
    df = spark.range(10_000_000).withColumn("key", col("id") % 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        numbered_df = sequences.with_row_number(df, ["key"], ["id"], "number")
        start_time = time.monotonic()
        assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000, False)])
def test_broadcasts_only_tables_within_size_threshold(
    spark, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    names_df = make_df(spark, [(1, "x" * length)], "id BIGINT, name STRING")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(5).join(joins.broadcast_if_small(names_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert rows(joined_df, "id") == [(1,)]


def test_top_per_group_ranks_in_two_stages_for_large_limits(spark):
    df = spark.range(100_000).select(lit("g").alias("group"), "id", (col("id") % 10))
    top_df = top_per_group(
        df.toDF("group", "key", "count"), ["group"], "count", "key", 5_000
    )
    assert get_physical_plan(top_df).count(") Window\n") == 2
    assert rows(top_df, "place", "key") == [(n + 1, 10 * n + 9) for n in range(5_000)]
