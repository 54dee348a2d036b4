"""Tests for error and client jobs, using synthetic inputs and hand-computed results."""

from decimal import Decimal

import pytest

from accesslens import catalog
from accesslens.functions.clock import DAY, HOUR
from tests.support import line, timestamp_at, rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given log lines, with line IDs starting at 1."""

    def run_job(job_name: str, lines: list[str], **tables):
        records = [(line_id, "web/log", text) for line_id, text in enumerate(lines, 1)]
        return catalog.jobs()[job_name](
            spark, write_tables(tmp_path, log_lines=records, **tables)
        )

    return run_job


def test_errors_start_at_status_400_and_include_invalid_timestamps(run):
    lines = [line(status=status) for status in (399, 400, 499, 500, 599)]
    result = run("error_requests", [*lines, line(status=600, at="no_clock +0000")])
    assert rows(result, "line_id", "error_class", "request_time") == [
        (2, "4xx", timestamp_at(0)),
        (3, "4xx", timestamp_at(0)),
        (4, "5xx", timestamp_at(0)),
        (5, "5xx", timestamp_at(0)),
        (6, "other", None),
    ]


def test_error_rates_count_distinct_failing_hosts(run):
    lines = [
        line("/a", 404),
        line("/a", 500),
        line("/a", 600, host="H"),
        line("/a", host="x"),
    ]
    assert rows(run("resource_error_rates", [*lines, line("/a?b")])) == [
        ("/a", 4, 3, 1, 1, 2, 0.75),
        ("/a?b", 1, 0, 0, 0, 0, 0.0),
    ]


def test_drilldown_covers_top_ten_resources_and_breaks_ties_by_name(run):
    lines = [
        line("/z", 404, 9, "b"),
        line("/z", 404, 5, "a"),
        line("/z", 500, "no_clock +0000"),
    ]
    result = run(
        "failing_resource_drilldown", lines + [line(f"/{n}", 404) for n in range(10)]
    )
    assert rows(result.filter("place = 1")) == [
        ("/z", 404, 1, 2, 2, "a", timestamp_at(5), timestamp_at(9), lines[0]),
        ("/z", 500, 1, 1, 1, "h", None, None, lines[2]),
    ]
    lower_ranked = rows(result.filter("place > 1"), "place", "resource")
    assert lower_ranked == [(n + 2, f"/{n}") for n in range(9)]


def test_status_share_denominator_includes_resources_outside_top_k(run):
    lines = [line(resource) for resource in "abcdefghijkk"] + [line("a", 404)]
    assert rows(run("top_resources_per_status", lines)) == [
        *[
            (200, resource, 1, rank, 1 / 12)
            for rank, resource in enumerate("abcdefghi", 2)
        ],
        (200, "k", 2, 1, 2 / 12),
        (404, "a", 1, 1, 1.0),
    ]


def test_regression_requires_three_errors_and_twice_the_baseline_rate(run):
    baseline = {"fine": [200], "doubled": [500, 200], "nearly": [500, 500, 200]}
    archive = [
        (0, "h", "-", "-", "t", "GET", resource, "HTTP/1.1", status, 1, True)
        for resource, statuses in baseline.items()
        for status in statuses
    ]
    lines = [line(resource, 404) for resource in [*baseline, "new"]] * 3 + [
        line("rare", 404)
    ] * 2
    assert rows(run("error_regressions", lines, request_archive=archive)) == [
        ("doubled", "worse", 3, 3, 2, 1),
        ("fine", "newly_failing", 3, 3, 1, 0),
        ("new", "new_resource", 3, 3, 0, 0),
    ]


def test_broken_links_require_missing_resource_and_valid_referrer(run):
    lines = [
        line("/a", 404, tail=tail)
        for tail in (' "-"', ' ""', ' "open', '  "r"', ' "r" "x"')
    ]
    lines += [line("/a", 410, host="b", tail=' "r"'), line("/a", 403, tail=' "r"')]
    assert rows(run("broken_link_referrers", lines)) == [("r", "/a", 2, 2, 5)]


def test_path_tree_rolls_up_every_prefix_ending_in_slash(run):
    lines = [
        line("/a/b?x=/y/", 404),
        line("/a/b"),
        line("/a//"),
        line("/c"),
        line("*", 500),
    ]
    assert rows(run("path_tree_errors", lines)) == [
        ("/", 1, 4, 1, 3, 1),
        ("/a/", 2, 3, 1, 2, 1),
        ("/a//", 3, 1, 0, 1, 0),
    ]


def test_routes_normalise_only_fully_numeric_segments(run):
    lines = [
        line("/v1/17/3?x", 500),
        line("/v1/2/3", 404),
        line("/v1/2/4"),
        line("/v2/2/4"),
    ]
    assert rows(run("route_error_groups", lines)) == [
        ("GET", "/v1/{id}/{id}", 3, 2, 2, 404)
    ]


def test_timeline_fills_missing_hours_and_uses_24_hour_rolling_window(run):
    lines = [line(status=404), line(at=HOUR - 1), line(status=600, at=DAY + HOUR)]
    timeline = rows(run("error_rate_timeline", lines))
    assert len(timeline) == 48
    assert [timeline[0], *timeline[23:26]] == [
        (timestamp_at(0), 2, 1, 1, 0, 0.5, 0.5, 1),
        (timestamp_at(23 * HOUR), 0, 0, 0, 0, None, 0.5, 1),
        (timestamp_at(DAY), 0, 0, 0, 0, None, None, 1),
        (timestamp_at(DAY + HOUR), 1, 1, 0, 0, 1.0, 1.0, 2),
    ]


def test_spike_requires_three_errors_and_five_times_the_trailing_24_hour_mean(run):
    cases = {
        "at": (24, 0, 5),
        "below": (25, 0, 5),
        "old": (25, -1, 3),
        "few": (0, 0, 2),
    }
    lines = []
    for resource, (prior_errors, at, current_errors) in cases.items():
        lines += [line(resource, 500, at)] * prior_errors + [
            line(resource, 500, DAY)
        ] * current_errors
    assert [
        row for row in rows(run("error_spikes", lines)) if row[1] == timestamp_at(DAY)
    ] == [
        ("at", timestamp_at(DAY), 5, 24, 5),
        ("old", timestamp_at(DAY), 3, 0, 3),
    ]


def test_slice_requires_lift_of_two_and_one_percent_of_failures(run):
    lines = [line(status=500, method="POST")] * 197 + [
        line(status=500, method="PUT")
    ] * 2
    lines += [line(status=500, method="HEAD")] + [line()] * 200
    result = run("error_cause_slices", lines)
    assert rows(result.filter("attributes = 1")) == [
        ("method=POST", 1, 197, 197, 2.0),
        ("method=PUT", 1, 2, 2, 2.0),
    ]
    assert result.count() == 2 * (1 + 4 + 6)
    assert ("day=2024-03-04 method=PUT server=web", 3, 2, 2, 2.0) in rows(result)


def test_concurrent_outages_stay_open_until_request_succeeds(run):
    start_times = {"a": 0, "b": 10, "c": 20}
    lines = [line(resource, 500, at) for resource, at in start_times.items()] * 3
    lines += [line("a", at=20), line("b", at=30), *[line("brief", 500, 5)] * 2]
    assert rows(run("concurrent_outages", lines)) == [
        (timestamp_at(0), 1, 0, 1),
        (timestamp_at(10), 1, 0, 2),
        (timestamp_at(20), 1, 1, 2),
        (timestamp_at(30), 0, 1, 1),
    ]


def test_error_onsets_exclude_recovered_paths(run):
    healthy_hours_by_path = {
        "/recovered": 26,
        "/just_recovered": 3,
        "/too_early_to_tell": 2,
    }
    lines = [
        line(path, 500 if 40 <= hour < 46 else 200, hour * HOUR)
        for path, healthy_hours in healthy_hours_by_path.items()
        for hour in range(46 + healthy_hours)
    ]
    onsets = rows(run("error_onsets", lines))
    assert onsets == [("/too_early_to_tell", timestamp_at(40 * HOUR), 40, 8, 0, 6)]


def test_client_profiles_sum_bytes_without_int64_overflow(run):
    max_long = str(2**63 - 1)
    lines = [
        line("b", 400, size=max_long),
        line("a", 500, size=max_long),
        line("b", size="2"),
    ]
    assert rows(run("client_error_profiles", [*lines, line(status=399, host="H")])) == [
        ("H", 1, 0, 1, 1, None, 0),
        ("h", 3, 2, 2, Decimal(2**64), "a", 1),
    ]


def test_peak_rate_window_is_end_exclusive_and_can_cross_hour_boundary(run):
    lines = [
        line(at=0, host="tied"),
        line(at=60, host="tied"),
        line(at=0),
        line(at=HOUR + 59),
    ]
    lines += [line("a", 400, HOUR - 1)] * 2 + [line("b", 399, HOUR + 58)]
    assert rows(run("client_peak_rates", lines)) == [
        ("h", 5, timestamp_at(HOUR - 1), 3, 2, 2),
        ("tied", 2, timestamp_at(0), 1, 0, 1),
    ]
