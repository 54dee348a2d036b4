"""Tests that compare approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from accesslens.plans.estimates import distinct_clients, quantiles, sampling
from accesslens.sources.requests import log_requests
from accesslens.streaming.heavy_hitters import approx_heavy_hitters
from tests.support import rows, sql_rows


def assert_hosts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


def assert_is_quantile(value: int, quantile: float, sorted_values: list[int]) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, f"{value} does not occur"
    assert lower_rank <= (quantile + 0.005) * len(sorted_values)
    assert upper_rank >= (quantile - 0.005) * len(sorted_values)


def test_distinct_clients_per_period(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """
        WITH dated AS (SELECT host, request_time::DATE::VARCHAR AS d FROM {{all_requests}})
        SELECT period, count(*), count(DISTINCT host)
        FROM (SELECT host, unnest([d, d[:7], 'all']) AS period FROM dated WHERE d IS NOT NULL)
        GROUP BY period
        """,
    )
    assert_hosts_are_close(
        rows(distinct_clients.approx_distinct_clients(spark, data_dir)), exact
    )


def test_sketches_have_bounded_size_and_deduplicate_hosts_across_days(spark):
    requests = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("host"),
        expr("concat(id div 150000 + 1, '/Mar/2024:0:00:00 +0000')").alias("time_raw"),
    )
    summaries = distinct_clients.build_daily_summaries(requests)
    assert all(len(sketch) < 17_000 for (sketch,) in rows(summaries, "host_sketch"))
    daily_counts = [(f"2024-03-0{day}", 150_000, 150_000) for day in (1, 2)]
    exact = [("2024-03", 300_000, 200_000), *daily_counts, ("all", 300_000, 200_000)]
    assert_hosts_are_close(
        rows(distinct_clients.estimate_clients_per_period(summaries)), exact
    )


def test_affected_clients_in_24_hour_rolling_window(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """
        SELECT DISTINCT section, hour_start, count(*) OVER w, count(DISTINCT host) OVER w
        FROM (SELECT *, date_trunc('hour', request_time) AS hour_start FROM {{timed_log_requests}})
        WHERE status >= 400
        WINDOW w AS (PARTITION BY section ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
        """,
    )
    assert_hosts_are_close(
        rows(distinct_clients.approx_affected_clients(spark, data_dir)), exact
    )


def test_size_quantiles(spark, data_dir):
    groups = sql_rows(
        data_dir,
        "SELECT section, status, list(bytes ORDER BY bytes) FROM {{log_requests}} GROUP BY ALL",
    )
    result = rows(quantiles.approx_size_quantiles(spark, data_dir))
    for (*group_key, sizes), (*exact, p50, p95, p99, max_size) in zip(
        groups, result, strict=True
    ):
        assert [*exact, max_size] == [*group_key, len(sizes), sizes[0], sizes[-1]]
        for value, quantile in [(p50, 0.5), (p95, 0.95), (p99, 0.99)]:
            assert_is_quantile(value, quantile, sizes)


def test_size_quantiles_for_large_group_beyond_float_precision(spark):
    sizes = range(2**62 + 1, 2**62 + 1_000_001, 2)
    requests = spark.range(sizes.start, sizes.stop, sizes.step).select(
        lit("/").alias("resource"), lit(200).alias("status"), col("id").alias("bytes")
    )
    (estimates,) = rows(
        quantiles.estimate_size_quantiles(requests), "p50", "p95", "p99"
    )
    for value, quantile in zip(estimates, [0.5, 0.95, 0.99]):
        assert_is_quantile(value, quantile, sizes)


def test_lag_quantiles(spark, data_dir):
    groups = sql_rows(
        data_dir,
        """
        SELECT topic, partition_no, msg_time::DATE,
               list_sort(list(floor((epoch_us(msg_time) - epoch_us(request_time)) / 1e6)::BIGINT))
        FROM (SELECT DISTINCT * FROM {{requests_of_all_topics}} WHERE request_time IS NOT NULL)
        GROUP BY ALL
        """,
    )
    result = rows(quantiles.approx_ingest_lag(spark, data_dir))
    for (*group_key, lags), (*exact, p50, p99, max_lag) in zip(
        groups, result, strict=True
    ):
        assert [*exact, max_lag] == [*group_key, len(lags), lags[-1]]
        assert_is_quantile(p50, 0.5, lags)
        assert_is_quantile(p99, 0.99, lags)


def test_heavy_hitters(spark, data_dir):
    exact = sql_rows(
        data_dir,
        "SELECT *, sum(total) OVER (PARTITION BY metric) FROM {{running_key_counts}}",
    )
    reported = {row[:2]: row[2:] for row in rows(approx_heavy_hitters(spark, data_dir))}
    for metric, key, count, total in exact:
        if (metric, key) not in reported:
            assert count < 0.005 * total
            continue
        assert reported.pop((metric, key)) == (
            pytest.approx(count, abs=0.001 * total),
            total,
        )
        assert count >= 0.003 * total
    assert not reported


def test_stratified_samples_are_correctly_sized_unbiased_and_weighted(spark, data_dir):
    requests = sql_rows(data_dir, "SELECT status, line_id, line FROM {{log_requests}}")
    sample = rows(sampling.sample_requests_per_status(spark, data_dir))
    for status, group in groupby(requests, key=lambda row: row[0]):
        lines = {line_id: text for _, line_id, text in group}
        sampled_rows = [row[1:] for row in sample if row[0] == status]
        ids = sorted({row[1] for row in sampled_rows})
        assert len(ids) == min(100, len(lines))
        weight = len(lines) / len(ids)
        assert sampled_rows == [
            (n, line_id, lines[line_id], len(lines), weight)
            for n, line_id in enumerate(ids, 1)
        ]
        if len(lines) >= 200:
            assert 25 <= bisect_left(ids, list(lines)[len(lines) // 2]) <= 75


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    requests = log_requests(spark, sample_dir)
    sampled_ids = rows(sampling.sample_per_status(requests), "line_id")
    assert (
        rows(sampling.sample_per_status(requests.repartition(5)), "line_id")
        == sampled_ids
    )
    assert rows(sampling.sample_per_status(requests, seed=1), "line_id") != sampled_ids
