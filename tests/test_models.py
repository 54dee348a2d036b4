"""Test model accuracy on held-out data and on synthetic cases with known outcomes."""

from datetime import date, datetime
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from accesslens.functions.clock import DAY, HOUR
from accesslens.operators import joins
from accesslens.plans.logs.templates import mine_templates, rejected_line_templates
from accesslens.plans.models.client_clusters import (
    client_behaviour_clusters,
    cluster_clients,
)
from accesslens.plans.models.error_risk import ErrorRiskModel, error_risk_model
from accesslens.plans.models.forecast import forecast_week, hourly_traffic_forecast
from accesslens.plans.models.unusual import rank_anomalous_hosts, anomalous_clients
from tests.support import (
    line,
    make_lines_df,
    timestamp_at,
    make_requests_df,
    rows,
    sql_rows,
)

WEEK = 7 * DAY


def log_loss(labels: np.ndarray, probabilities: np.ndarray | float) -> float:
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


def test_risk_model_beats_base_rate_on_held_out_logs(spark, sample_dir):
    scored = rows(error_risk_model(spark, sample_dir))
    assert [row[:2] for row in scored] == sql_rows(
        sample_dir, "SELECT line_id, status >= 400 FROM {{log_requests}}"
    )
    [(base_rate,)] = sql_rows(
        sample_dir, "SELECT avg((status >= 400)::INTEGER) FROM {{archived_requests}}"
    )
    labels, risks = np.array([row[1:] for row in scored], dtype=float).T
    assert 0 < risks.min() and risks.max() < 1
    assert log_loss(labels, risks) <= 0.75 * log_loss(labels, base_rate)


def test_saved_model_scores_unseen_paths_by_type_without_label_leakage(spark, tmp_path):
    history = [line(f"/{n}.php", 404) for n in range(40)] + [
        line(f"/{n}.css") for n in range(40)
    ]
    ErrorRiskModel.train(make_requests_df(spark, history), str(tmp_path))
    unseen_lines = [
        line(path, status, "no_clock +0000", "new")
        for path in ("/x.php", "/x.css")
        for status in (200, 500)
    ]
    scored_df = ErrorRiskModel.load(spark, str(tmp_path)).score(
        make_requests_df(spark, unseen_lines)
    )
    risks = [risk for _, risk in rows(scored_df, "line_id", "risk")]
    assert risks[0] == risks[1] > 0.9
    assert risks[2] == risks[3] < 0.1


@pytest.mark.parametrize(
    "history",
    [[], [line()] * 500, [line(status=500)] * 500],
    ids=["none", "ok", "failing"],
)
def test_risk_is_strictly_between_zero_and_one(spark, tmp_path, history):
    model = ErrorRiskModel.train(make_requests_df(spark, history), str(tmp_path))
    [(risk,)] = rows(model.score(make_requests_df(spark, [line()])), "risk")
    assert 0 < risk < 1


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_risk_model_learns_rare_failing_path_in_large_training_set(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    is_rare = col("id") < 2
    training_df = spark.range(2_200_000).select(
        is_rare.cast("string").alias("host"),
        when(is_rare, "/rare").otherwise("/").alias("resource"),
        when(is_rare, 500).otherwise(200).alias("status"),
    )
    model = ErrorRiskModel.train(training_df, str(tmp_path))
    assert model.score(make_requests_df(spark, [line("/rare")])).first().risk > 0.25


def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    hosts = rows(client_behaviour_clusters(spark, sample_dir))
    assert [row[:5] for row in hosts] == sql_rows(
        sample_dir,
        """
        SELECT host, count(*) AS n, count(*) FILTER (status >= 400) / n,
               count(DISTINCT resource) / n, count(*) FILTER (method <> 'GET') / n
        FROM {{log_requests}} GROUP BY host
        """,
    )
    features = np.array([(np.log(row[1]), *row[2:5]) for row in hosts])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([row[5] for row in hosts])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.square(features - centroids[clusters]).sum()
        <= 0.5 * np.square(features).sum()
    )
    nearest = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == clusters) >= 0.98


@pytest.mark.parametrize("hosts", ["a", "abcdefg"])
def test_hosts_with_identical_features_share_one_cluster(spark, hosts):
    clustered_df = cluster_clients(
        make_requests_df(spark, [line(host=host) for host in hosts * 3])
    )
    assert rows(clustered_df, "host", "cluster") == [(host, 0) for host in hosts]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    hourly = sql_rows(
        sample_dir,
        "SELECT section, date_trunc('hour', request_time), count(*) "
        "FROM {{archived_requests}} GROUP BY ALL",
    )
    counts = {(section, hour): count for section, hour, count in hourly if hour}
    training_counts = {
        key: count
        for key, count in counts.items()
        if datetime(2024, 2, 5) <= key[1] < datetime(2024, 2, 26)
    }
    result = rows(hourly_traffic_forecast(spark, sample_dir))

    grid = [
        (section, offset)
        for section in sorted({key[0] for key in training_counts})
        for offset in range(-WEEK, 0, HOUR)
    ]
    assert [row[:3] for row in result] == [
        (s, timestamp_at(offset), counts.get((s, timestamp_at(offset)), 0))
        for s, offset in grid
    ]
    actual, forecast = np.array([row[2:] for row in result]).T
    last_week = np.array(
        [
            counts.get((section, timestamp_at(offset - WEEK)), 0)
            for section, offset in grid
        ]
    )
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(last_week - actual)
    assert forecast.sum() == pytest.approx(sum(training_counts.values()) / 3)


def test_forecast_captures_seasonality_and_ignores_held_out_week(spark):
    training_lines = [line("/a/", at=day * DAY + 9 * HOUR) for day in range(7)]
    held_out_lines = [line("/a/", at=WEEK)] * 50 + [
        line("/new/", at=WEEK),
        line("/a/", at="no_clock +0000"),
    ]
    result_df = forecast_week(
        make_requests_df(spark, training_lines + held_out_lines),
        date(2024, 3, 4),
        weeks=1,
    )
    expected = [
        ("/a/", timestamp_at(WEEK + day * DAY + 9 * HOUR), 0, pytest.approx(1))
        for day in range(7)
    ]
    nonzero_hours_df = result_df.filter("forecast > 0 OR actual > 0")
    assert rows(nonzero_hours_df) == [("/a/", timestamp_at(WEEK), 50, 0), *expected]


def generate_normal_traffic(seed: int) -> list[str]:
    rng = Random(seed)
    hosts = [f"visitor{n}" for n in range(150) for _ in range(rng.randint(1, 15))]
    hosts += ["gateway"] * 1_000
    statuses = [200] * 40 + [404] * 3 + [500, 403]
    methods = ["GET"] * 15 + ["POST"]
    return [
        line("/shop/", rng.choice(statuses), host=host, method=rng.choice(methods))
        for host in hosts
    ]


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    anomalies = [line(f"/probe{n}/", 404, host="scanner") for n in range(40)]
    anomalies += [line("/shop/", 401, host="guesser")] * 40 + [
        line("/shop/", host="flooder")
    ] * 3_000
    ranked_df = rank_anomalous_hosts(
        make_requests_df(spark, generate_normal_traffic(1) + anomalies),
        make_requests_df(spark, generate_normal_traffic(2)),
    )
    assert dict(rows(ranked_df.filter("place <= 3"), "host", "main_reason")) == {
        "scanner": "unknown_sections",
        "guesser": "denied",
        "flooder": "volume",
    }
    assert ranked_df.filter(col("host") == "gateway").first().place > 30


def test_every_current_client_has_unique_rank(spark, data_dir):
    ranked = rows(
        anomalous_clients(spark, data_dir), "place", "score", "host", "requests"
    )
    ranks, scores, hosts, request_counts = zip(*ranked)
    assert list(ranks) == list(range(1, len(ranked) + 1))
    assert list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
    assert sorted(zip(hosts, request_counts)) == sql_rows(
        data_dir, "SELECT * FROM {{host_counts}}"
    )


def test_lines_with_same_format_share_template(spark):
    # Synthetic data: lines in other log formats and malformed access log lines.
    pools = ["blue", "dark green", "red", "grey"]
    lines = [
        f"[warn] worker {n} of {pool} lost db{n}.backend.test"
        for n, pool in enumerate(pools)
    ]
    lines += [line(f"/{n}?q", 404, n, f"10.0.0.{n}", size="-") for n in range(3)]
    lines += ["one odd remark", "another", None, line()]
    templates_df = mine_templates(make_lines_df(spark, lines))
    assert rows(templates_df, "example_line_id", "lines", "template") == [
        (1, 4, "[warn] worker <n> of <text> lost <name>"),
        (5, 3, '<client> [<time> <zone>] "<method> <path> <protocol>" <n> -'),
        (8, 2, "<text>"),
        (10, 1, "<unreadable>"),
    ]


def test_template_keeps_literal_tokens_among_many_other_rejected_lines(spark):
    words = ["".join(letters) for letters in product("bcdfghjkmnpqrstvwx", repeat=3)]
    lines = ["worker lost"] * 3 + words * 4
    assert mine_templates(make_lines_df(spark, lines)).count() == len(words) + 1
    strict_templates_df = mine_templates(make_lines_df(spark, lines), min_word_lines=4)
    assert rows(strict_templates_df.filter("lines = 3"), "template") == [("<text>",)]


def test_small_template_set_covers_all_rejected_lines(spark, sample_dir):
    counts, shares = zip(
        *rows(rejected_line_templates(spark, sample_dir), "lines", "share")
    )
    [(rejected_count,)] = sql_rows(
        sample_dir, "SELECT count(*) FROM {{parse_access_log}} WHERE NOT is_valid"
    )
    assert (sum(counts), sum(shares)) == (rejected_count, pytest.approx(1))
    assert len(counts) < rejected_count / 20
