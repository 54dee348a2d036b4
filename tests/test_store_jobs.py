"""Test store and feed jobs on synthetic data with hand-computed expected results."""

from accesslens import schemas
from accesslens.operators.documents import extract_stored_totals
from accesslens.plans.store import audit
from accesslens.plans.store.dashboard import fleet_metrics
from accesslens.plans.store.export import live_store_documents
from accesslens.plans.store.maintenance import upsert_metrics
from accesslens.plans.traffic.feeds import replay_status_feed
from accesslens.sources.tables import read_table
from accesslens.sources.topics import FolderTopics
from accesslens.streaming.consumer import Consumer
from accesslens.streaming.relay import publish_metrics
from tests.support import (
    line,
    timestamp_at,
    make_raw_record,
    rows,
    write_parquet,
    write_tables,
)


def documents(*entries: tuple[str, str, str]) -> list[tuple]:
    """Build document rows from (topic, metric, text) tuples, numbered in insertion order."""
    return [(index, "", *document) for index, document in enumerate(entries)]


def message(seq: int, payload: str, metric: str = "m") -> tuple:
    return seq, "t", metric, timestamp_at(-seq), payload


def test_reconciliation_replays_from_oldest_mismatched_total(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_documents=documents(
            ("t", "m", "{same=1, low=1, high=9, only=1}"), ("t", "m", "{}")
        ),
        result_records=[
            message(1, "[(same,1), (low,1)]"),
            message(2, "[(high,2)]"),
            message(3, "[(low,2), (new,1)]"),
        ],
    )
    assert rows(audit.store_reconciliation(spark, data_dir)) == [
        ("t", "m", 1, 1, 1, 1, 1, 2)
    ]


def test_consistency_check_compares_only_4xx_and_5xx_codes_with_their_class(
    spark, tmp_path
):
    stored = documents(
        ("t", "ResCodesAll", "{399=1, 400=1, 404=2, 500=3, 600=1, 0404=1}"),
        ("t", "ResCodes4xx", "{400=9, 400=1, 404=1, 500=3}"),
        ("t", "ResCodes5xx", "{599=4}"),
    )
    data_dir = write_tables(tmp_path, stored_documents=stored)
    assert rows(audit.store_consistency_check(spark, data_dir)) == [
        ("t", 404, 2, 1),
        ("t", 500, 3, None),
        ("t", 599, None, 4),
    ]


def test_counter_reset_requires_strictly_lower_total(spark, tmp_path):
    totals = enumerate([5, 5, 2, 7, 6])
    records = [message(seq, f"[(200,{total})]", "ResCodesAll") for seq, total in totals]
    data_dir = write_tables(tmp_path, result_records=records + records[2:3])
    repaired = rows(audit.counter_reset_repair(spark, data_dir))
    assert repaired == [("t", "ResCodesAll", "200", 5, 2, 4, 6, 5 + 7 + 6)]


def test_fleet_metrics_aggregates_full_documents_before_top_n_limit(spark, tmp_path):
    def make_document_text(topic: str) -> str:
        return "{" + "".join(f"{topic}{n}=3, " for n in range(10)) + "shared=2}"

    stored = documents(
        *((topic, "Resources", make_document_text(topic)) for topic in "ba")
    )
    assert rows(
        fleet_metrics(spark, write_tables(tmp_path, stored_documents=stored))
    ) == [
        *[("Resources", f"a{n}", 3, 1, "a", n + 2) for n in range(9)],
        ("Resources", "shared", 4, 2, "a", 1),
    ]


def test_upsert_updates_inserts_and_preserves_rows_idempotently(spark, tmp_path):
    changes = [(2, "a", 1), (1, "a", 7), (3, "a", None), (1, "c", 2), (1, "c", 3)]
    data_dir = write_tables(
        tmp_path,
        stored_documents=documents(("t", "m", "{a=9, b=5}")),
        metric_updates=[(seq, "t", "m", key, total) for seq, key, total in changes],
    )
    for _ in range(2):
        store_df = upsert_metrics(spark, data_dir, f"{tmp_path}/store").drop(
            "topic", "metric"
        )
        assert rows(store_df) == [("a", 1, 2), ("b", 5, None), ("c", 3, 1)]


def test_consumer_and_batch_job_can_alternate_writes_to_same_store(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    data_dir = write_tables(
        tmp_path, metric_updates=[(900, "t", "m", key, 5) for key in "ac"]
    )

    def consume(name: str, *messages: tuple) -> dict:
        write_parquet(tmp_path / "topics" / name, messages, schemas.RESULT_RECORDS)
        consumer = Consumer(spark, store_dir)
        consumer.start(topics.stream_messages()).awaitTermination()
        before_compaction = rows(consumer.store.current(), "metric_key", "total")
        consumer.store.compact()
        assert (
            rows(consumer.store.current(), "metric_key", "total") == before_compaction
        )
        return dict(before_compaction)

    assert consume("first", message(0, "[(a,1), (c,1)]")) == {"a": 1, "c": 1}
    upsert_metrics(spark, data_dir, store_dir)
    final_totals = consume(
        "second", message(0, "[(a,1), (c,1)]"), message(1, "[(a,2), (b,9)]")
    )
    assert final_totals == {"a": 2, "b": 9, "c": 5}
    assert not (tmp_path / "store" / "quarantine").exists()


def test_published_messages_have_per_topic_sequence_numbers(spark, tmp_path):
    updates = [(7, "t", "n", "a", 1), (7, "t", "m", "a", 1), (7, "t", "m", "b", 2)]
    updates += [(9, "t", "m", "a", 3), (7, "u", "m", "a", 4)]
    assert rows(
        publish_metrics(spark, write_tables(tmp_path, metric_updates=updates))
    ) == [
        (1, "t", "m", "[(b,2), (a,1)]"),
        (1, "u", "m", "[(a,4)]"),
        (2, "t", "n", "[(a,1)]"),
        (3, "t", "m", "[(a,3)]"),
    ]


def test_feed_batch_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    arrivals = [(200, 0), (200, 0.299999), (404, 0.3), (200, 1)]
    records = [
        make_raw_record(0, line(status=status), arrival_time)
        for status, arrival_time in arrivals
    ]
    records.append(make_raw_record(1, line(), topic="rawLogsStaging"))
    assert rows(
        replay_status_feed(spark, write_tables(tmp_path, raw_records=records))
    ) == [
        (timestamp_at(0), 200, 2, 2),
        (timestamp_at(0.3), 404, 1, 1),
        (timestamp_at(0.9), 200, 1, 3),
    ]


def test_export_audits_store_and_round_trips_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_documents=documents(("t", "ResCodes4xx", "{404=1}")),
        result_records=[message(1, "[(404,2), (200,7)]", "ResCodesAll")],
    )
    export_dir = f"{tmp_path}/export"
    store_dir = f"{tmp_path}/store"
    assert rows(live_store_documents(spark, data_dir, export_dir, store_dir)) == [
        ("t", "ResCodes4xx", "t_ResCodes4xx", 1, "{404=1}", 1),
        ("t", "ResCodesAll", "t_ResCodesAll", 2, "{200=7, 404=2}", 1),
    ]
    assert rows(spark.read.parquet(f"{export_dir}/status_mismatches.parquet")) == [
        ("t", 404, 2, 1)
    ]
    exported_df = extract_stored_totals(
        read_table(spark, export_dir, "stored_documents")
    )
    assert rows(exported_df) == rows(
        Consumer(spark, store_dir).store.current().drop("seq")
    )
