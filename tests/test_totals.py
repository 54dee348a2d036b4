"""Tests for counting, ranking, upserting and serializing totals, using hand-computed cases."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from accesslens import metrics, schemas
from accesslens.operators import documents, messages
from accesslens.operators.charts import bar_series, pie_shares
from accesslens.operators.counting import count_metrics
from accesslens.operators.ranking import report
from accesslens.operators.totals import get_current_totals, upsert_totals
from tests.support import MONDAY, make_df, line, make_requests_df, rows

TOTALS_SCHEMA = "topic STRING, metric STRING, metric_key STRING, total BIGINT"


def make_totals_df(spark, **totals_by_metric):
    data = [
        ("t", metric, *entry)
        for metric, totals in totals_by_metric.items()
        for entry in totals.items()
    ]
    return make_df(spark, data, TOTALS_SCHEMA)


def make_messages_df(spark, *payloads):
    data = [(seq, "t", "m", MONDAY, payload) for seq, payload in enumerate(payloads)]
    return make_df(spark, data, schemas.RESULT_RECORDS)


def test_error_statuses_have_no_upper_bound_but_status_classes_do(spark):
    requests_df = make_requests_df(
        spark, [line(status=code) for code in (7, 399, 400, 499, 500, 599, 600)]
    )
    counts_df = count_metrics(requests_df).filter(col("metric") != metrics.ALL_STATUSES)
    assert rows(counts_df) == [
        ("IpAddress", "h", 7),
        ("ResCodes4xx", "400", 1),
        ("ResCodes4xx", "499", 1),
        ("ResCodes5xx", "500", 1),
        ("ResCodes5xx", "599", 1),
        ("Resources", "/", 7),
        ("ResourcesErrors", "/", 5),
    ]


def test_report_limits_only_ranked_metrics_and_breaks_ties_by_code_point(spark):
    totals_df = make_totals_df(
        spark,
        Resources={"𝒜": 1, "ｚ": 1, "b": 2},
        ResCodesAll={"7": 1, "200": 1, "404": 5},
        Legacy={"x": 1},
    )
    assert rows(report(totals_df, k=2), "metric", "place", "metric_key") == [
        ("ResCodesAll", 1, "404"),
        ("ResCodesAll", 2, "200"),
        ("ResCodesAll", 3, "7"),
        ("Resources", 1, "b"),
        ("Resources", 2, "ｚ"),
    ]


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([12, 1, 3], [75.0, 6.2, 18.8]),
        ([6 * 10**16 + 1, 90 * 10**16], [6.3, 93.7]),
        ([0, 0], [None, None]),
    ],
)
def test_pie_shares_round_half_to_even(spark, totals, expected):
    shares_df = pie_shares(make_totals_df(spark, ResCodesAll=dict(zip("abc", totals))))
    assert rows(shares_df, "metric_key", "pct") == list(zip("abc", expected))


def test_bars_are_in_numeric_order(spark):
    bars_df = bar_series(make_totals_df(spark, ResCodesAll={"200": 1, "7": 1, "99": 1}))
    assert rows(bars_df, "bar_no", "metric_key") == [(0, "7"), (1, "99"), (2, "200")]


def test_upsert_keeps_latest_total_not_max_or_sum(spark):
    merged_df = upsert_totals(
        make_totals_df(spark, m={"a": 3, "b": 2}),
        make_totals_df(spark, m={"b": 1, "c": 4}),
    )
    assert rows(merged_df, "metric_key", "total", "outcome") == [
        ("a", 3, "kept"),
        ("b", 1, "replaced"),
        ("c", 4, "inserted"),
    ]


def test_current_totals_skip_nulls_and_use_max_for_replayed_batch(spark):
    updates = [
        (seq, "t", "m", "a", total)
        for seq, total in [(1, 9), (2, 3), (2, 4), (2, 4), (3, None)]
    ]
    current_df = get_current_totals(make_df(spark, updates, schemas.METRIC_UPDATES))
    assert rows(current_df, "seq", "total", "versions") == [(2, 4, 2)]


def test_latest_totals_use_last_entry_per_key_and_ignore_empty_messages(spark):
    messages_df = make_messages_df(spark, "[(a,9), (b,2)]", "[(a,5), (a,1)]", "[]")
    latest_df = messages.get_latest_totals(messages_df)
    assert rows(latest_df, "metric_key", "total", "seq") == [("a", 1, 1), ("b", 2, 0)]


def test_deduplication_keeps_distinct_metrics_at_same_offset(spark):
    records = [(7, "t", metric, MONDAY, "[(a,1)]") for metric in ("m", "m", "other")]
    entries_df = messages.explode_messages(
        make_df(spark, records, schemas.RESULT_RECORDS)
    )
    assert rows(entries_df, "metric", "total") == [("m", 1), ("other", 1)]


def test_message_with_any_malformed_entry_is_rejected(spark):
    # Synthetic corrupted payloads.
    malformed_payloads = [
        None,
        "",
        "[(a,1), (b,-1)]",
        "[(a,1),(b, 1)]",
        "[(,1)]",
        "[(a,1)]\n",
        f"[(a,{10**18})]",
    ]
    messages_df = make_messages_df(spark, *malformed_payloads, "[]")
    assert rows(messages.explode_messages(messages_df)) == []
    assert rows(messages.get_rejected_messages(messages_df), "seq", "payload") == list(
        enumerate(malformed_payloads)
    )


def test_parses_message_with_many_entries(spark):
    payload = "[" + ", ".join(f"(/{n},{n})" for n in range(50_000)) + "]"
    assert (
        messages.explode_messages(
            make_messages_df(spark, payload, payload[:-1])
        ).count()
        == 50_000
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text(",=()[]{}1aé𝒜", min_size=1), st.integers(0, 10**18 - 1), min_size=40
    )
)
def test_keys_round_trip_through_messages_and_documents(spark, entries):
    totals_df = make_totals_df(spark, m=entries)
    messages_df = messages.pack(totals_df.withColumn("seq", lit(0)))
    assert (
        dict(rows(messages.get_latest_totals(messages_df), "metric_key", "total"))
        == entries
    )
    documents_df = documents.to_documents(totals_df).withColumn("document_id", lit(0))
    assert (
        dict(rows(documents.extract_stored_totals(documents_df), "metric_key", "total"))
        == entries
    )


def test_first_well_formed_document_is_used_even_if_empty(spark):
    raw_documents = [
        ("a", "{x=1"),
        ("a", "{x=2, x=1}"),
        ("a", "{y=3}"),
        ("b", "{}"),
        ("b", "{z=4}"),
        (None, "{n=5}"),
    ]
    data = [
        (document_id, "key", "t", metric, text)
        for document_id, (metric, text) in enumerate(raw_documents)
    ]
    assert rows(
        documents.extract_stored_totals(make_df(spark, data, schemas.STORED_DOCUMENTS))
    ) == [("t", "a", "x", 1)]
