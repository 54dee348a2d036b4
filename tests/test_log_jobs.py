"""Test log line and raw record jobs on synthetic data with hand-computed expected results."""

from accesslens import schemas
from accesslens.functions.clock import DAY, HOUR
from accesslens.operators.parsing import parse_valid
from accesslens.plans.logs import numbering
from accesslens.plans.logs.delivery import audit_records
from accesslens.plans.logs.numbering import relabel_every_nth, with_line_numbers
from accesslens.plans.logs.quality import (
    count_errors_without_size,
    find_log_gaps,
    count_verdicts_per_file,
)
from accesslens.plans.logs.restore import restore_log_files
from accesslens.plans.logs.salvage import repair_rejected_lines
from accesslens.session import settings
from accesslens.sources.log_files import read_numbered_log_files
from tests.support import (
    MONDAY,
    make_df,
    line,
    make_lines_df,
    timestamp_at,
    rows,
    write_tables,
)


def make_keyed_record(
    offset: int, key: int | bytes | None, text: str | None, topic: str = "t"
) -> tuple:
    key = key.to_bytes(4, signed=True) if isinstance(key, int) else key
    return offset, topic, 0, MONDAY, key, None if text is None else text.encode()


def test_lines_are_numbered_by_file_name_in_code_point_order_then_by_id(spark):
    lines = [(7, "a", None), (2, "a", "x"), (9, "B", ""), (5, "a", "x"), (1, "é", "x")]
    numbered_df = with_line_numbers(make_df(spark, lines, schemas.LOG_LINES))
    assert rows(numbered_df, "line_no", "file_line_no", "line_id") == [
        (1, 1, 9),
        (2, 1, 2),
        (3, 2, 5),
        (4, 3, 7),
        (5, 1, 1),
    ]


def test_line_numbers_are_contiguous_across_chunks_with_skewed_file_sizes(spark):
    sizes = {
        f"log{n:03d}": {0: 900, 50: 3000, 51: 700, 199: 400}.get(n, n % 9)
        for n in range(200)
    }
    positions = [(name, n) for name, size in sizes.items() for n in range(1, size + 1)]
    lines_df = make_df(
        spark,
        [(3 * n, name, None) for name, n in reversed(positions)],
        schemas.LOG_LINES,
    )
    numbered = rows(with_line_numbers(lines_df), "line_no", "file_name", "file_line_no")
    assert numbered == [
        (line_no, *position) for line_no, position in enumerate(positions, 1)
    ]


def test_large_demo_log_is_partitioned_and_matches_single_file_output(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    def write_demo_log(name: str) -> tuple[list[tuple], list[bytes]]:
        result_df = numbering.prepare_demo_log(
            spark, awkward_dir, str(tmp_path / name), n=700
        )
        return rows(result_df), [
            part.read_bytes() for part in sorted(tmp_path.glob(f"{name}/part*"))
        ]

    expected, (expected_bytes,) = write_demo_log("short")
    monkeypatch.setattr(numbering, "SHORT_HEAD_LINES", 10)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual, parts = write_demo_log("long")
    assert len(expected) == 700 and actual == expected
    assert len(parts) > 1 and b"".join(parts) == expected_bytes
    assert numbering.head_sample(spark, empty_dir).collect() == []


def test_relabel_every_nth_counts_only_complete_requests_with_status_200(
    spark, tmp_path
):
    def make_request(request_id, status=200, host="h", is_valid=True):
        return (
            request_id,
            host,
            "-",
            "-",
            "t",
            "GET",
            "/",
            "HTTP/1.1",
            status,
            200,
            is_valid,
        )

    archive = [
        make_request(1, 302),
        make_request(2, host=None),
        make_request(3, is_valid=False),
        make_request(4, None),
    ]
    archive += [make_request(request_id) for request_id in range(10, 300, 10)]
    result_df = relabel_every_nth(
        spark, write_tables(tmp_path, request_archive=archive)
    )
    assert rows(result_df.filter("changed")) == [
        (100, 404, 200, True),
        (200, 404, 200, True),
    ]
    unchanged = rows(result_df.filter("NOT changed"), "request_id", "status")
    assert unchanged == [
        (row[0], row[8]) for row in archive if row[0] not in (100, 200)
    ]


def test_each_line_gets_first_matching_verdict(spark):
    lines = [
        line(size=str(2**63 - 1)),
        None,
        " \t",
        "noise",
        line("/a b"),
        line(status=2000),
    ]
    lines += [line(size=str(2**63)), line(size="-"), line(size="-1"), line(size="")]
    verdicts_df = count_verdicts_per_file(make_lines_df(spark, lines))
    assert rows(verdicts_df, "first_line_id", "verdict", "lines", "share") == [
        (1, "valid", 1, 0.1),
        (2, "blank", 2, 0.2),
        (4, "bad_head", 1, 0.1),
        (5, "bad_request", 1, 0.1),
        (6, "bad_status", 1, 0.1),
        (7, "size_overflow", 1, 0.1),
        (8, "dash_size", 1, 0.1),
        (9, "bad_size", 2, 0.2),
    ]


def test_errors_without_size_match_only_single_dash_size(spark):
    lines = [
        line("/a", 400, size="-"),
        *[line("/a", 400)] * 3,
        line("/a", 399, size="-"),
    ]
    lines += [line("/b", 999, size="- x"), line("/c", 404), line("/d", 404, size="--")]
    assert rows(count_errors_without_size(make_lines_df(spark, lines))) == [
        ("/a", 400, 3, 1, 0.25),
        ("/b", 999, 0, 1, 1.0),
    ]


def test_finds_closed_gaps_ongoing_gaps_and_clock_jumps(spark):
    far_future = 13 * 365 * DAY
    times = {
        "steady": [*range(0, 73 * HOUR, 2 * HOUR), far_future],
        "gone": [0, 2 * HOUR],
        "paused": [68 * HOUR - 1, 70 * HOUR],
    }
    lines = [
        (0, f"{server}/log", line(at=offset))
        for server in times
        for offset in times[server]
    ]
    assert rows(
        find_log_gaps(parse_valid(make_df(spark, lines, schemas.LOG_LINES)))
    ) == [
        ("gone", timestamp_at(2 * HOUR), None, 70 * HOUR, False),
        (
            "paused",
            timestamp_at(68 * HOUR - 1),
            timestamp_at(70 * HOUR),
            2 * HOUR + 1,
            False,
        ),
        (
            "steady",
            timestamp_at(72 * HOUR),
            timestamp_at(far_future),
            far_future - 72 * HOUR,
            True,
        ),
    ]


def test_repair_skips_lines_missing_method_or_resource(spark):
    lines = [line("/a").replace("GET ", ""), line("/a").replace("/a ", "")]
    assert rows(repair_rejected_lines(make_lines_df(spark, lines))) == []


def test_audit_counts_deliveries_gaps_and_resends_per_topic_partition(spark):
    records = [
        make_keyed_record(3, 1, "a"),
        make_keyed_record(3, 1, "a"),
        make_keyed_record(4, 1, "a"),
        make_keyed_record(7, 2, "a"),
    ]
    records += [
        make_keyed_record(9, 3, None),
        make_keyed_record(10, 3, None),
        make_keyed_record(5, 1, "a", topic="T"),
    ]
    assert rows(audit_records(make_df(spark, records, schemas.RAW_RECORDS))) == [
        ("T", 0, 1, 1, 5, 5, 0, 0, 0, 0),
        ("t", 0, 6, 5, 3, 10, 3, 2, 1, 2),
    ]


def test_restores_log_files_and_counts_missing_lines(spark, tmp_path):
    messages = [
        (None, "a"),
        (4, None),
        (4, None),
        (-1, "c"),
        (-1, "c"),
        (9, "d"),
        (b"\1", "e"),
    ]
    messages += [(9, "f"), (0, "g"), (10, "h")]
    records = [
        make_keyed_record(offset, key, text)
        for offset, (key, text) in enumerate(messages)
    ]
    data_dir = write_tables(tmp_path, raw_records=records + records[:2])
    result_df = restore_log_files(spark, data_dir, f"{tmp_path}/logs")
    assert rows(result_df.drop("topic", "partition_no")) == [
        (0, 1, None, "a", None),
        (1, 1, 4, "", 2),
        (3, 1, None, "c", None),
        (4, 1, None, "c", None),
        (5, 1, 9, "d", 2),
        (6, 1, None, "e", None),
        (7, 2, 9, "f", 8),
        (8, 2, None, "g", None),
        (9, 2, 10, "h", 0),
    ]
    restored_lines = rows(read_numbered_log_files(spark, f"{tmp_path}/logs"))
    expected = [
        (f"t/0/{row.file_no}", row.line)
        for row in result_df.orderBy("msg_offset").collect()
    ]
    assert [(name, text) for name, _, text in restored_lines] == expected
