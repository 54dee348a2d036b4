"""Test parsing of log lines, timestamps and resource paths. Malformed lines are synthetic."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from accesslens import schemas
from accesslens.functions import clock, log_line, urls
from accesslens.operators.parsing import parse_lines, parse_valid
from accesslens.plans.logs.ingest import ingest_lines, render_requests
from tests.support import make_df, line, make_lines_df, rows

HEAD = "h - - [01/Jan/2024:00:00:07 +0000]"
REFERENCE_PATTERN = re.compile(
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
    re.ASCII,
)
EXPECTED_REJECTION_REASONS = {
    None: "blank",
    "": "blank",
    " \t\x0b": "blank",
    "\u00a0": "bad_head",
    f'x {HEAD} "GET /a HTTP/1.1" 200 1': "bad_head",
    'h - - [01/Jan/2024:00:00:07] "GET /a HTTP/1.1" 200 1': "bad_head",
    f'{HEAD} "GET /a" 200 1': "bad_request",
    f'{HEAD} "GET /a b HTTP/1.1" 200 1': "bad_request",
    f'{HEAD} "GET /a HTTP/1.1" 20 1': "bad_status",
    f'{HEAD} "GET /a HTTP/1.1" 2000 1': "bad_status",
    f'{HEAD} "GET /a HTTP/1.1" 200 {2**63}': "size_overflow",
    f'{HEAD} "GET /a HTTP/1.1" 404 -': "dash_size",
    f'{HEAD} "GET /a HTTP/1.1" 404 - "-" "agent"': "dash_size",
    f'{HEAD} "GET /a HTTP/1.1" 404 -5': "bad_size",
}


def evaluate(spark, column_fn, inputs) -> dict:
    df = make_df(spark, [(text,) for text in inputs], "text STRING")
    return dict(rows(df.select("text", column_fn(col("text")).alias("value"))))


def reference_parse(text: str) -> tuple:
    match = REFERENCE_PATTERN.match(text)
    if not match or int(match[9]) >= 2**63:
        return (None,) * 9
    return (*match.groups()[:7], int(match[8]), int(match[9]))


def test_parse_valid_preserves_raw_line_and_ignores_trailing_text(spark):
    time = "01/Jan/2024:00:00:07 +0000"
    cases = {
        f'{HEAD} "GET /a P" 200 10 "-" "agent/1.0"': (
            "h",
            "-",
            "-",
            time,
            "GET",
            "/a",
            "P",
            200,
            10,
        ),
        f'{HEAD} "GET /a P" 007 12abc': ("h", "-", "-", time, "GET", "/a", "P", 7, 12),
        f'{HEAD} ""B /a?x=1,(2) X"" 999 0': (
            "h",
            "-",
            "-",
            time,
            '"B',
            "/a?x=1,(2)",
            'X"',
            999,
            0,
        ),
        '::1 [i u] [junk\t-0800] "G] / P" 200 1': (
            "::1",
            "[i",
            "u]",
            "junk\t-0800",
            "G]",
            "/",
            "P",
            200,
            1,
        ),
    }
    parsed = rows(parse_valid(make_lines_df(spark, cases)), "line", *log_line.FIELDS)
    assert {row[0]: row[1:] for row in parsed} == cases


def test_ingest_quarantines_invalid_lines_with_file_text_and_reason(spark, tmp_path):
    ingest_lines(
        make_lines_df(spark, [line("/ok"), *EXPECTED_REJECTION_REASONS]),
        f"{tmp_path}/out",
    )
    requests_df = spark.read.parquet(f"{tmp_path}/out/table=requests")
    assert rows(requests_df, "resource", "status") == [("/ok", 200)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine")
    assert dict(rows(quarantine_df, "line", "reason")) == EXPECTED_REJECTION_REASONS
    assert set(rows(quarantine_df, "file_name")) == {("web/log",)}


@st.composite
def damaged_lines(draw):
    chars = list(line("/a?b", size=str(2**63 - 1)))
    for _ in range(draw(st.integers(0, 3))):
        start = draw(st.integers(0, len(chars)))
        chars[start : start + draw(st.integers(0, 1))] = draw(
            st.text(' \t\x0b"[]-+09aé\u2028𝒜', max_size=2)
        )
    return "".join(chars)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=100, max_size=100))
def test_split_based_parser_matches_reference_regex(spark, texts):
    parsed = rows(parse_lines(make_lines_df(spark, texts)), "line_id", *log_line.FIELDS)
    assert [row[1:] for row in parsed] == [reference_parse(text) for text in texts]


def test_renders_only_requests_that_round_trip(spark):
    valid_fields = ["h", "-", "-", "junk +0000", "GET", "/", "P", 7, 0]
    invalid_values = [
        (0, "a b"),
        (1, ""),
        (3, "junk"),
        (3, "junk\n+0000"),
        (5, "/a\tb"),
        (6, 'P" 200 1'),
        (7, 1000),
        (7, -1),
        (8, -1),
    ]
    requests = [valid_fields] + [
        [*valid_fields[:index], value, *valid_fields[index + 1 :]]
        for index, value in invalid_values
    ]
    requests_df = make_df(
        spark,
        [(n, *fields, True) for n, fields in enumerate(requests)],
        schemas.REQUEST_ARCHIVE,
    )
    assert rows(render_requests(requests_df), "request_id", "line") == [
        (0, 'h - - [junk +0000] "GET / P" 007 0')
    ]


def test_parses_request_timestamps(spark):
    cases = {
        "4/MAR/2024:9:05:07 -0700": datetime(2024, 3, 4, 16, 5, 7),
        "29/feb/2024:00:00:00 +0530": datetime(2024, 2, 28, 18, 30),
        "01/Jan/1900:00:00:00 +1800": datetime(1899, 12, 31, 6),
        "31/Dec/2999:23:59:59 -0000": datetime(2999, 12, 31, 23, 59, 59),
        "29/Feb/2023:00:00:00 +0000": None,
        "04/Mar/2024:24:00:00 +0000": None,
        "04/Mar/2024:00:00:00 +1801": None,
        "04/Mar/2024:00:00:00 +0060": None,
        "04/Mar/2024:00:00:00\t+0000": None,
        "04/Mar/2024:00:00:00 +0000\n": None,
        "04/Mar/3000:00:00:00 +0000": None,
    }
    assert evaluate(spark, clock.request_time, cases) == cases


def test_extracts_section_from_resource(spark):
    cases = {
        "/": "/",
        "/a": "/",
        "/a/": "/a/",
        "/a/b/c": "/a/",
        "//": "//",
        "/a?x=/b/": "/",
        "*": "/",
    }
    cases |= {"": "/", "a/b/c": "a/b/", "http://h/a": "http://", "/é/x": "/é/"}
    assert evaluate(spark, urls.section, cases) == cases


def test_normalizes_resource_to_route(spark):
    cases = {
        "/v1/17/lines/3?x=1": "/v1/{id}/lines/{id}",
        "1/2//3a/": "{id}/{id}//3a/",
        "/٣": "/٣",
    }
    assert evaluate(spark, urls.route, cases) == cases


def test_referrer_must_directly_follow_size_field(spark):
    referrer_by_suffix = {
        ' "a b" "agent"': "a b",
        ' "a\\"b"': "a\\",
        ' "unclosed': "",
        'x "a"': "",
        '  "a"': "",
        "": "",
    }
    cases = {
        line(tail=suffix): referrer for suffix, referrer in referrer_by_suffix.items()
    }
    assert evaluate(spark, log_line.referrer, cases) == cases
