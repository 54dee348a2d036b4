"""Tests of streaming job output after each micro-batch, using hand-computed cases."""

import time
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from accesslens import schemas
from accesslens.operators import joins
from accesslens.operators.parsing import parse_records
from accesslens.sources.batch_tables import SEED_BATCH, KeyedTable
from accesslens.sources.pace import TriggerConfig
from accesslens.sources.stores import metric_store
from accesslens.sources.topics import FolderTopics
from accesslens.streaming import retries, runner
from accesslens.streaming.alerts import ErrorAlerts
from accesslens.streaming.analyser import start_analyser
from accesslens.streaming.consumer import Consumer, store_result_stream
from accesslens.streaming.first_seen import FirstSeenErrors
from accesslens.streaming.hourly_top import HourlyTopErrors
from accesslens.streaming.idle_timeout import CountsWithTimeout
from accesslens.streaming.monitor import run_monitor, start_live_metrics
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    crash_once_after_batch,
    line,
    timestamp_at,
    make_raw_record,
    make_requests_df,
    rows,
    sql_rows,
    write_parquet,
)


class RawTopicProducer:
    """Test producer that writes to a raw log topic one batch at a time."""

    def __init__(self, spark, folder: Path):
        self.topics = FolderTopics(spark, str(folder))
        self._offsets = count()

    def send(self, *log_lines: str, at: float = 0):
        """Publish the log lines and return the topic's stream of parsed requests."""
        records = [make_raw_record(next(self._offsets), text, at) for text in log_lines]
        write_parquet(
            Path(self.topics.path, f"{records[0][0]}.parquet"),
            records,
            schemas.RAW_RECORDS,
        )
        return parse_records(self.topics.stream_records("rawLogs"))


@pytest.fixture
def feed(spark, tmp_path):
    return RawTopicProducer(spark, tmp_path / "feed")


def write_edge_case_log(folder: Path, file_index: int) -> None:
    """Write one of three log files that together contain the edge-case lines."""
    log_lines = [
        text or ""
        for _, _, text in awkward_data.tables(seed=1)["log_lines"][file_index::3]
    ]
    folder.mkdir(exist_ok=True)
    (folder / f"{file_index}.log").write_text(
        "\n".join(["", *log_lines]), encoding="utf-8"
    )


def test_messages_contain_top_k_of_keys_updated_in_batch(spark, feed, tmp_path):
    result_topics = FolderTopics(spark, f"{tmp_path}/results")
    for log_lines in (
        map(line, "aaabbc"),
        map(line, "cd"),
        ["not a request"],
        map(line, "acccd"),
    ):
        feed.send(*log_lines)
        start_analyser(
            feed.topics, "RAW.*", result_topics, "out", str(tmp_path), k=2
        ).awaitTermination()
    messages_df = result_topics.published_messages()
    resource_messages = rows(
        messages_df.filter("metric = 'Resources'"), "seq", "payload"
    )
    assert [payload for _, payload in resource_messages] == [
        "[(a,3), (b,2)]",
        "[(c,2), (d,1)]",
        "[(c,5), (a,4)]",
    ]
    assert rows(messages_df.groupBy("topic", "metric").count()) == [
        ("out", "IpAddress", 3),
        ("out", "ResCodesAll", 3),
        ("out", "Resources", 3),
    ]


def test_late_requests_merge_split_and_retract_alerts(spark, feed, tmp_path):
    job = ErrorAlerts(spark, str(tmp_path))

    def run_batch(*log_lines):
        job.start(feed.send(*log_lines)).awaitTermination()
        return rows(job.result(), "started_at", "ended_at")

    first_window = (timestamp_at(0), timestamp_at(300))
    third_window = (timestamp_at(600), timestamp_at(900))
    assert run_batch(*[line(status=500, at=0), line(status=500, at=899)] * 3) == [
        first_window,
        third_window,
    ]
    assert run_batch(*[line(status=500, at=300)] * 3, *[line(at=300)] * 12) == [
        (timestamp_at(0), timestamp_at(900))
    ]
    assert run_batch(line(at=599), *[line(at=600)] * 13) == [first_window]

    existing_paths = set((tmp_path / "alerts").iterdir())
    assert (
        run_batch(line("/other/"), *[line(status=500, at=9_000)] * 3)[0] == first_window
    )
    (new_path,) = set((tmp_path / "alerts").iterdir()) - existing_paths
    rewritten_df = spark.read.parquet(str(new_path)).selectExpr(
        "timestamp_seconds(start) AS start"
    )
    assert rows(rewritten_df) == [(timestamp_at(9_000),)]


def test_late_errors_can_move_resource_into_hourly_top_k(spark, feed, tmp_path):
    job = HourlyTopErrors(spark, str(tmp_path), k=1)
    job.start(
        feed.send(*[line(resource, 404) for resource in "aaabb"])
    ).awaitTermination()
    assert rows(job.result()) == [(timestamp_at(0), "a", 3, 1)]
    late_lines = [line("b", 404), line("b", 404), line("c", 404, at=3_600)]
    job.start(feed.send(*late_lines)).awaitTermination()
    assert rows(job.result()) == [
        (timestamp_at(0), "b", 4, 1),
        (timestamp_at(3_600), "c", 1, 1),
    ]


def test_late_event_merges_closed_sessions(spark, feed, tmp_path):
    job = CountsWithTimeout(spark, str(tmp_path))

    def run_batch(at):
        job.start(feed.send(line(), at=at)).awaitTermination()
        return rows(
            job.result().filter("metric = 'IpAddress'"), "first_at", "total", "finished"
        )

    assert run_batch(0) == [(timestamp_at(0), 1, False)]
    assert run_batch(600) == [(timestamp_at(0), 1, True), (timestamp_at(600), 1, False)]
    assert len(run_batch(900.000001)) == 3
    assert run_batch(300) == [
        (timestamp_at(0), 3, True),
        (timestamp_at(900.000001), 1, False),
    ]


@pytest.mark.parametrize("beyond_limits", [False, True])
def test_recovery_uses_earliest_retry_regardless_of_arrival_order(
    spark, feed, tmp_path, monkeypatch, beyond_limits
):
    if beyond_limits:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    job = retries.RetryRecovery(spark, str(tmp_path))

    def run_batch(*log_lines):
        job.start(feed.send(*log_lines)).awaitTermination()
        return rows(job.result(), "recovered_at")

    non_retry_lines = [
        line(at=3_500),
        line(at=3_801),
        line(at=3_501, method="POST"),
        line(status=404, at=3_501),
    ]
    assert run_batch(line(status=503, at=3_500), *non_retry_lines) == [(None,)]
    assert run_batch(line(at=3_800)) == [(timestamp_at(3_800),)]
    assert run_batch(line(at=3_501)) == [(timestamp_at(3_501),)]

    existing_paths = set((tmp_path / "outcomes").iterdir())
    clock_skew_lines = [line(at=hour * 3_600) for hour in range(2, 1_200)]
    run_batch(
        line("/other", at=3_501), line(at=3_501), line(at=3_502), *clock_skew_lines
    )
    assert set((tmp_path / "outcomes").iterdir()) == existing_paths


def test_notice_is_written_in_batch_where_error_is_first_seen(spark, feed, tmp_path):
    job = FirstSeenErrors(spark, str(tmp_path))
    history_df = make_requests_df(spark, [line("/known", 404)])
    job.start(
        history_df, feed.send(line("/known?x", 404), line("/new", 404), at=9)
    ).awaitTermination()
    job.start(
        history_df, feed.send(line("/known", 500), line("/new", 404), at=5)
    ).awaitTermination()
    notices = rows(job.notices.read(), "batch_id", "path", "status")
    assert notices == [(0, "/new", 404), (1, "/known", 500)]
    assert ("/new", 404, 2, timestamp_at(5), "h") in rows(job.result())


def test_staged_monitor_matches_reference_sql_across_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    folder = f"{tmp_path}/monitor"
    write_edge_case_log(log_dir, 0)
    run_monitor(spark, str(log_dir), folder)
    write_edge_case_log(log_dir, 1)
    crash_once_after_batch(monkeypatch, 1)
    monkeypatch.setattr(runner, "RESTART_PAUSES", ())
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_monitor(spark, str(log_dir), folder)
    write_edge_case_log(log_dir, 2)
    expected = sql_rows(
        awkward_dir, "WITH totals AS {{log_metrics}} SELECT * FROM {{report}}"
    )
    assert rows(run_monitor(spark, str(log_dir), folder)) == expected


def test_failed_write_is_retried_automatically(spark, awkward_dir, monkeypatch):
    original_upsert = KeyedTable.upsert
    pending_errors = [OSError("made-up storage fault")]

    def fail_once(table, changes, batch):
        if batch != SEED_BATCH and pending_errors:
            raise pending_errors.pop()
        original_upsert(table, changes, batch)

    monkeypatch.setattr(KeyedTable, "upsert", fail_once)
    assert_matches_sql(
        store_result_stream(spark, awkward_dir), awkward_dir, "store_result_stream"
    )
    assert not pending_errors


def test_live_metrics_match_reference_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    folder = f"{tmp_path}/store"
    for file_index in range(3):
        write_edge_case_log(log_dir, file_index)
    crash_once_after_batch(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_live_metrics(
            spark, str(log_dir), folder, TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    start_live_metrics(spark, str(log_dir), folder).awaitTermination()
    assert_matches_sql(
        metric_store(spark, folder).current().drop("seq"), awkward_dir, "log_metrics"
    )


def test_live_metrics_with_trigger_interval_run_until_stopped(spark, tmp_path):
    log_dir = tmp_path / "logs"
    folder = f"{tmp_path}/store"
    log_dir.mkdir()
    query = start_live_metrics(
        spark, str(log_dir), folder, TriggerConfig(interval_ms=100)
    )
    try:
        (tmp_path / "arriving.log").write_text(line())
        (tmp_path / "arriving.log").rename(log_dir / "arrived.log")
        deadline = time.monotonic() + 60
        while (
            metric_store(spark, folder).last_batch_id() is None
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    totals_df = metric_store(spark, folder).current()
    assert rows(totals_df, "metric_key", "total") == [("/", 1), ("200", 1), ("h", 1)]


def test_store_totals_are_correct_after_analyser_state_loss(spark, feed, tmp_path):
    result_topics = FolderTopics(spark, f"{tmp_path}/out")
    consumer = Consumer(spark, f"{tmp_path}/store")
    for state_name, request_count in (("lost", 1), ("lost", 1), ("fresh", 3)):
        feed.send(*[line()] * request_count)
        folder = f"{tmp_path}/{state_name}"
        runner.run_with_restarts(
            start_analyser, feed.topics, "rawLogs", result_topics, "out", folder
        )
    runner.run_with_restarts(consumer.start, result_topics.stream_messages())
    assert set(rows(consumer.store.current(), "total")) == {(5,)}
    assert len(set(rows(result_topics.published_messages(), "seq"))) == 3 * 3


def test_progress_resets_restart_count_and_stalled_job_fails(
    feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "RESTART_PAUSES", (0,))
    for _ in range(4):
        feed.send(line())
    attempted_batch_ids = []
    trigger = TriggerConfig(files_per_batch=1)

    def inject_failures(batch_df, batch):
        attempted_batch_ids.append(batch.id)
        if attempted_batch_ids.count(batch.id) == 1 or batch.id == 3:
            raise OSError("made-up storage fault")

    stream_df = feed.topics.stream_records("rawLogs", trigger)
    with pytest.raises(StreamingQueryException, match="made-up"):
        runner.run_with_restarts(
            runner.start_query, stream_df, inject_failures, f"{tmp_path}/job", trigger
        )
    assert attempted_batch_ids == [0, 0, 1, 1, 2, 2, 3, 3]
