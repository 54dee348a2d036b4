"""Tests for sink idempotency and recovery from interrupted writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from accesslens.sources import batch_tables
from accesslens.sources.batch_tables import Batch, BatchTable, KeyedTable
from tests.support import make_df, rows, write_parquet

SCHEMA = "name STRING, total BIGINT"


@pytest.fixture
def totals(spark):
    return lambda **values: make_df(spark, values.items(), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])


def failing(df):
    return df.withColumn("total", raise_error("disk full").cast("bigint"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.current().dtypes == [("name", "string"), ("total", "bigint")]
    assert rows(table.current()) == []


def test_replayed_batch_is_written_once(spark, tmp_path, totals):
    for _ in range(2):
        sink = BatchTable(spark, f"{tmp_path}/odd [name] {{1}}*", SCHEMA)
        sink.append(totals(a=1), 0)
    assert rows(sink.read()) == [("a", 1)]


def test_writer_with_lost_checkpoint_is_rejected(table, totals):
    table.upsert(totals(a=1), 5)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        table.upsert(totals(a=2), 0)


def test_upsert_inserts_updates_retains_and_deletes_rows(table, totals):
    table.upsert(totals(kept=3, lowered=2, cleared=1, gone=1), 0)
    table.upsert(
        totals(lowered=1, cleared=None, gone=0, new=4), 1, removed=col("name") == "gone"
    )
    assert dict(rows(table.current())) == {
        "kept": 3,
        "lowered": 1,
        "cleared": None,
        "new": 4,
    }


def test_precedence_columns_override_write_order(spark, tmp_path, totals):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], precedence=["total"])
    table.upsert(totals(a=5, b=None), 0)
    table.upsert(totals(a=4, b=0), 1)
    assert dict(rows(table.current())) == {"a": 5, "b": 0}


def test_seed_is_noop_on_existing_table(table, totals):
    table.seed(totals(a=1))
    table.upsert(totals(a=2), 0)
    table.compact()
    table.seed(totals(a=1, b=1))
    assert rows(table.current()) == [("a", 2)]


def test_uncommitted_writes_are_ignored_and_can_be_retried(table, tmp_path, totals):
    table.upsert(totals(a=1, b=1), 0)
    write_parquet(tmp_path / "batch_1_crashed" / "part.parquet", [("a", 9)], SCHEMA)
    write_parquet(tmp_path / "snapshot_0_crashed" / "part.parquet", [("a", 9)], SCHEMA)
    assert dict(rows(table.current())) == {"a": 1, "b": 1}
    table.upsert(totals(a=2), 1)
    assert dict(rows(table.current())) == {"a": 2, "b": 1}


def test_failed_compaction_leaves_table_unchanged(table, totals, monkeypatch):
    table.upsert(totals(a=1, b=1), 0)
    table.upsert(totals(a=2), 1)
    read_parts = BatchTable.read_parts
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(
            BatchTable,
            "read_parts",
            lambda self, parts: failing(read_parts(self, parts)),
        )
        table.compact()
    assert dict(rows(table.current())) == {"a": 2, "b": 1}
    table.compact()
    assert rows(table.history()) == [("a", 2), ("b", 1)]


def test_compaction_bounds_directory_count_and_keeps_other_writers_files(
    spark, table, tmp_path, totals
):
    table.upsert(totals(old=1), 0)
    writer = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=3)
    for batch_id in range(1, 8):
        writer.upsert(totals(a=batch_id), batch_id)
    assert dict(rows(table.current())) == {"old": 1, "a": 7}
    prefixes = sorted(path.name.rpartition("_")[0] for path in tmp_path.iterdir())
    assert prefixes == [
        "batch_0",
        "batch_5",
        "batch_6",
        "batch_7",
        "snapshot_4",
        "snapshot_6",
    ]


def test_small_upsert_does_not_trigger_compaction_of_large_table(
    spark, tmp_path, totals
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    table.seed(totals(**{f"key{number}": number for number in range(100)}))
    table.upsert(totals(key1=5), 0)
    assert not list(tmp_path.glob("snapshot_*"))


def test_batch_from_another_writer_is_applied_or_rejected_but_never_skipped(
    spark, tmp_path, totals
):
    shared_table = BatchTable(spark, str(tmp_path), SCHEMA, shared=True)
    for writer_id in ("one", "two", "one"):
        shared_table.append(totals(**{writer_id: 1}), Batch(0, writer_id))
    assert rows(shared_table.read()) == [("one", 1), ("two", 1)]
    with pytest.raises(ValueError, match="another writer"):
        BatchTable(spark, str(tmp_path), SCHEMA).append(totals(a=1), Batch(0, "three"))


def test_extend_merges_batch_directories_and_skips_empty_batches(
    spark, tmp_path, totals, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    sink = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(13):
        for _ in range(2):
            sink.extend(totals(a=batch_id), 2 * batch_id)
        sink.extend(totals(), 2 * batch_id + 1)
    assert rows(sink.read()) == [("a", batch_id) for batch_id in range(13)]
    assert [part.span for part in sink.live_parts()] == [9, 3, 1]
    assert len(list(tmp_path.iterdir())) == 3 + 3
