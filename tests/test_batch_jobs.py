"""Tests for batch jobs: written output, idempotency and hand-computed cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import max_by

from accesslens import schemas
from accesslens.functions.clock import DAY, HOUR
from accesslens.functions.log_line import FIELDS
from accesslens.operators.parsing import parse_valid
from accesslens.operators.ranking import report
from accesslens.plans.clients.visits import (
    find_last_success_before_errors,
    sessionise_requests,
)
from accesslens.plans.errors.causes import compare_servers
from accesslens.plans.errors.outages import find_outages
from accesslens.plans.errors.timelines import find_change_points
from accesslens.plans.logs.ingest import export_access_log
from accesslens.plans.logs.numbering import prepare_demo_log
from accesslens.plans.logs.salvage import repair_rejected_lines
from accesslens.plans.store.conversion import flatten_documents, unpack_metrics
from accesslens.plans.store.dashboard import dashboard_tables
from accesslens.plans.store.maintenance import compact_store, rebuild_metric_store
from accesslens.plans.traffic import history
from accesslens.plans.traffic.feeds import replay_top_feed
from accesslens.plans.traffic.history import daily_top_k
from accesslens.plans.traffic.rollup import DailyRollup
from accesslens.sources.log_files import read_log_files
from accesslens.sources.requests import archived_requests
from accesslens.sources.stores import metric_store
from tests.support import (
    MONDAY,
    make_df,
    line,
    make_lines_df,
    timestamp_at,
    make_requests_df,
    rows,
    sql_rows,
    write_tables,
)


def test_exported_access_log_round_trips(spark, awkward_dir, tmp_path):
    exported = export_access_log(spark, awkward_dir, f"{tmp_path}/logs")
    originals = archived_requests(spark, awkward_dir).join(exported, "request_id")
    assert rows(
        parse_valid(read_log_files(spark, f"{tmp_path}/logs")), *FIELDS
    ) == rows(originals, *FIELDS)


def test_export_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_access_log(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_demo_log_is_single_ordered_file_with_only_statuses_changed(spark, tmp_path):
    records = [(n, "log", line(f"/{n}", size="200")) for n in range(30, 0, -1)] + [
        (0, "log", None)
    ]
    prepare_demo_log(
        spark, write_tables(tmp_path, log_lines=records), f"{tmp_path}/trial", n=26
    )
    (log_file,) = (tmp_path / "trial").glob("part-*")
    expected = [
        line(f"/{n}", 404 if n in (10, 20) else 200, size="200") for n in range(1, 26)
    ]
    assert log_file.read_text().splitlines() == ["", *expected]


def test_conversions_quarantine_malformed_records(spark, tmp_path):
    # Synthetic truncated payloads.
    data_dir = write_tables(
        tmp_path,
        result_records=[(1, "t", "m", MONDAY, "[(a,1")] * 2
        + [(2, "t", None, MONDAY, "[]"), (3, "t", "m", MONDAY, "[]")],
        stored_documents=[(1, "t_m", "t", "m", "{a=1"), (2, "t_m", "t", "m", "{a=1}")],
    )
    unpack_metrics(spark, data_dir, f"{tmp_path}/messages")
    flatten_documents(spark, data_dir, f"{tmp_path}/documents")
    read = spark.read.parquet
    rejected = read(f"{tmp_path}/messages/quarantine")
    assert rows(rejected, "seq", "reason") == [
        (1, "malformed_payload"),
        (2, "no_metric"),
    ]
    assert rows(read(f"{tmp_path}/documents/quarantine"), "document_id", "key_val") == [
        (1, "{a=1")
    ]
    assert rows(read(f"{tmp_path}/documents/totals")) == [(2, "t", "m", "a", 1, True)]


def test_compaction_preserves_current_values_and_is_idempotent(spark, tmp_path):
    store = metric_store(spark, str(tmp_path))
    for batch_id, updates in enumerate([[(7, 2), (7, 3)], [(5, 9)]]):
        store.upsert(
            make_df(
                spark,
                [(seq, "t", "m", "a", total) for seq, total in updates],
                schemas.METRIC_UPDATES,
            ),
            batch_id,
        )
    expected = [("t", "m", "a", 3, 7)]
    assert rows(store.current()) == expected
    for versions in (2, 1):
        assert rows(compact_store(store), "seq", "total", "versions") == [
            (7, 3, versions)
        ]
        assert rows(store.current()) == rows(store.history()) == expected


def test_rebuild_fully_replaces_one_topic_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        log_lines=[(1, "log", line())],
        stored_documents=[
            (1, "", "mine", "Resources", "{/old=9}"),
            (2, "", "mine", "ResCodes5xx", "{500=9}"),
            (3, "", "other", "m", "{b=1, a=2}"),
        ],
    )
    for _ in range(2):
        store = rebuild_metric_store(spark, data_dir, f"{tmp_path}/store", topic="mine")
        assert rows(store, "unique_key", "key_val", "rebuilt") == [
            ("mine_IpAddress", "{h=1}", True),
            ("mine_ResCodesAll", "{200=1}", True),
            ("mine_Resources", "{/=1}", True),
            ("other_m", "{b=1, a=2}", False),
        ]


def test_incremental_load_rewrites_only_affected_days_and_is_idempotent(
    spark, tmp_path
):
    rollup = DailyRollup(spark, str(tmp_path))
    max_long = str(2**63 - 1)
    first = make_requests_df(spark, [line(at=0), line(at=DAY, size=max_long)])
    second = make_requests_df(
        spark, [line(at=DAY, size=max_long), line(at=DAY, host="other", size="2")]
    )
    for requests, load_no in [(first, 0), (second, 1), (second, 1), (first, 0)]:
        rollup.load(requests, load_no)
    daily_totals = rollup.summary().filter("section = 'all' AND status_class = 'all'")
    assert rows(daily_totals, "request_day", "requests", "hosts", "bytes_sent") == [
        (date(2024, 3, 4), 1, 1, 1),
        (date(2024, 3, 5), 3, 2, Decimal(2**64)),
    ]
    assert set(
        rows(spark.read.parquet(f"{tmp_path}/summary/batch_1_*"), "request_day")
    ) == {(date(2024, 3, 5),)}
    with pytest.raises(ValueError, match="Load 2"):
        rollup.load(first, 3)


def test_latest_top_feed_totals_match_exact_top_ten(spark, sample_dir):
    latest = replay_top_feed(spark, sample_dir).groupBy("metric", "metric_key")
    latest = latest.agg(max_by("total", "batch_start").alias("total"))
    expected = sql_rows(
        sample_dir,
        "SELECT * FROM {{analyse_raw_stream}} WHERE metric NOT LIKE 'ResCodes%'",
    )
    assert rows(report(latest)) == expected


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    lines = [
        line("/in", at=0),
        line("/a", at=1_800),
        line("/out", 404, at=1_800),
        line("/again", at=3_601),
    ]
    assert rows(sessionise_requests(make_requests_df(spark, lines))) == [
        ("h", timestamp_at(0), timestamp_at(1_800), 3, 1, "/in", "/out", True),
        (
            "h",
            timestamp_at(3_601),
            timestamp_at(3_601),
            1,
            0,
            "/again",
            "/again",
            False,
        ),
    ]


def test_last_success_skips_errors_and_respects_lookback_window(spark):
    lines = [
        line(status=404),
        line("/worked"),
        line(status=500),
        line(status=404, at=1_800),
        line(status=404, at=1_801),
    ]
    result = find_last_success_before_errors(make_requests_df(spark, lines))
    assert rows(result, "line_id", "previous_line_id", "seconds_before") == [
        (1, None, None),
        (3, 2, 0),
        (4, 2, 1_800),
        (5, None, None),
    ]


def test_outage_ends_on_non_5xx_status_but_not_on_time_gap(spark):
    statuses = [500, 500, 404, 500, 503, 599, 600, 500, 500, 500]
    lines = [
        line(status=status, at=n * DAY, host=f"h{n % 2}")
        for n, status in enumerate(statuses)
    ]
    outages = find_outages(make_requests_df(spark, lines))
    assert rows(outages, "first_line_id", "failures", "hosts", "ended_at") == [
        (4, 3, 2, timestamp_at(6 * DAY)),
        (8, 3, 2, None),
    ]


def test_daily_top_k_carries_inactive_keys_forward(spark):
    lines = [
        line(resource, at=day * DAY)
        for day, resources in [(0, "aab"), (1, "c"), (5, "bb")]
        for resource in resources
    ]
    rankings = daily_top_k(make_requests_df(spark, lines), k=1).filter(
        "metric = 'Resources'"
    )
    assert rows(rankings, "report_day", "metric_key", "total", "previous_place") == [
        (date(2024, 3, 4), "a", 2, None),
        (date(2024, 3, 5), "a", 2, 1),
        (date(2024, 3, 9), "b", 3, None),
    ]


def test_daily_top_k_candidate_count_is_bounded_over_1000_days(spark, monkeypatch):
    candidate_counts = []
    original_top_per_group = history.top_per_group

    def count_and_rank(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_top_per_group(candidates, *args)

    monkeypatch.setattr(history, "top_per_group", count_and_rank)
    lines = [line(f"/{day:03d}", at=day * DAY) for day in [*range(1_000), 700]]
    rankings = daily_top_k(make_requests_df(spark, lines), k=1).filter(
        "metric = 'Resources'"
    )
    top_keys = [key for _, key in rows(rankings, "report_day", "metric_key")]
    assert top_keys == ["/000"] * 700 + ["/700"] * 300
    assert max(candidate_counts) <= 2 * 1_000 * history.SPANS_PER_PASS


def test_change_points_flag_sustained_increases_but_not_chronic_or_resolved_errors(
    spark,
):
    hours = range(20)
    lines = [
        line("/broke", 500 if hour == 3 or hour >= 12 else 200, hour * HOUR)
        for hour in hours
    ]
    lines += [line("/mended", 500 if hour < 12 else 200, hour * HOUR) for hour in hours]
    lines += [line("/chronic", 500 if hour % 2 else 200, hour * HOUR) for hour in hours]
    change_points = find_change_points(make_requests_df(spark, lines))
    assert rows(change_points) == [("/broke", timestamp_at(12 * HOUR), 12, 8, 1, 8)]


def test_server_outlier_detection_adjusts_for_route_mix(spark):
    lines_by_file = {
        "unlucky/log": [line("/bad", 500)] * 30 + [line("/good")] * 10,
        "healthy/log": [line("/bad", 500)] + [line("/good")] * 100,
        "faulty/log": [line("/bad", 500)] + [line("/good", 500)] * 10,
    }
    records = [
        (0, file_name, text)
        for file_name, lines in lines_by_file.items()
        for text in lines
    ]
    result = compare_servers(parse_valid(make_df(spark, records, schemas.LOG_LINES)))
    assert rows(result.filter("is_outlier"), "server") == [("faulty",)]


def test_repair_lists_applied_fixes_and_skips_valid_or_unrecoverable_lines(spark):
    # Synthetic input: one valid line, then malformed ones.
    lines = [
        line(),
        line()[:40],
        " site.example:443 " + line("/a", 404, size="-"),
        line("/b").replace(" HTTP/1.1", "").replace('" ', '"\t'),
    ]
    assert rows(
        repair_rejected_lines(make_lines_df(spark, lines)),
        "line_id",
        "repairs",
        "protocol",
        "bytes",
    ) == [
        (3, "leading_space virtual_host dash_size", "HTTP/1.1", 0),
        (4, "tabs no_protocol", "HTTP/0.9", 1),
    ]
