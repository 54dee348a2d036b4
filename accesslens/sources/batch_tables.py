"""Idempotent Parquet sinks for jobs that write numbered batches and may retry the last one.

Every write goes to a new folder, whose name encodes its commit position, writer and batch ID.
A `batch` folder appends rows, a `merged` folder supersedes a range of earlier folders, and a
`snapshot` supersedes all of them. A folder is committed once Spark writes its `_SUCCESS` marker.
As a result, readers never see partial writes, failed writes are safe to retry, and nothing is
renamed or overwritten. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from accesslens.operators.joins import broadcast_if_small
from accesslens.sources import filesystem

SEED_BATCH = -1
MAX_LIVE_FOLDERS = 500
FOLDERS_PER_MERGE = 16

_FOLDER_NAME = re.compile(
    r"(batch|snapshot|merged(\d+))_(-?\d+)_\w+(?:\.([\w-]+)\.(-?\d+))?"
)


class Batch(NamedTuple):
    """A write identifier. Each stream has its own IDs; an ID with no writer is a batch job's."""

    id: int
    writer: str = "job"


class Part(NamedTuple):
    """A committed folder covering the `span` writes that end at `position`."""

    position: int
    span: float
    name: str
    batch: Batch

    @classmethod
    def parse(cls, name: str) -> "Part":
        """Parse a folder name into a `Part`."""
        kind, span, position, writer, batch_id = _FOLDER_NAME.fullmatch(name).groups()
        batch = Batch(int(batch_id), writer) if writer else Batch(int(position))
        return cls(
            int(position),
            math.inf if kind == "snapshot" else int(span or 1),
            name,
            batch,
        )


class BatchTable:
    """A table that commits each batch exactly once, regardless of retries.

    Writes are deduplicated by writer and batch ID. A `shared` table accepts multiple writers, one
    at a time; otherwise a second writer is rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, shared: bool = False
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._shared = shared
        self._own_folders: dict[str, filesystem.ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_parts(self.live_parts())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a recent batch."""
        return self.read_parts(
            [part for part in self._parts(batch_id) if part.span == 1]
        )

    def live_parts(self) -> list[Part]:
        """Return the parts that have not been superseded, oldest first."""
        return _live_parts(self._parts())

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """Read the given parts into a single DataFrame."""
        paths = [self._pattern(part.name) for part in parts]
        if not paths:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(1).select(nulls).filter(lit(False))
        return self.spark.read.schema(self._schema).parquet(*paths)

    def last_batch_id(self, writer: str | None = None) -> int | None:
        """Return the latest commit position, optionally for one `writer`, or None if none exists."""
        positions = [
            part.position
            for part in self._parts()
            if writer in (None, part.batch.writer)
        ]
        return max(positions, default=None)

    def seed(self, rows: DataFrame) -> None:
        """Seed a new table with initial rows. No-op if the table already has a commit."""
        if self.last_batch_id() is None:
            self.append(rows, SEED_BATCH)

    def stream_seed(self) -> DataFrame:
        """Return the seed rows as a stream, which a checkpointed query reads exactly once."""
        (seed,) = self._parts(SEED_BATCH)
        return self.spark.readStream.schema(self._schema).parquet(
            self._pattern(seed.name)
        )

    def append(
        self, rows: DataFrame, batch: Batch | int, stamp: str | None = None
    ) -> None:
        """Append a batch, storing its commit position in the `stamp` column if given."""
        self._write_once(rows, _as_batch(batch), 1, stamp)

    def extend(self, rows: DataFrame, batch: Batch | int) -> None:
        """Append a batch from an unbounded stream. Cache `rows` first, as it is evaluated twice.

        Empty batches are skipped, and consecutive folders of similar span are merged. After n
        batches, O(log n) folders remain and each row has been rewritten O(log n) times.
        """
        if rows.isEmpty():
            return
        self.append(rows, batch)
        while len(parts := self.live_parts()[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE:
            if parts[0].span > parts[-1].span:
                break
            self._supersede(
                self.read_parts(parts),
                parts[-1].batch,
                sum(part.span for part in parts),
            )

    def replace(self, rows: DataFrame, batch: Batch | int) -> None:
        """Replace the table contents with `rows`, which may be derived from the table itself."""
        self._supersede(rows, _as_batch(batch), math.inf)

    def obsolete_folders(self) -> list[str]:
        """Return the names of superseded folders, for a retention job to delete."""
        parts = self._parts()
        return [part.name for part in sorted(set(parts) - set(_live_parts(parts)))]

    def _supersede(self, rows: DataFrame, batch: Batch, span: float) -> None:
        """Write a superseding part and delete this instance's previously obsolete folders.

        Deletion of newly superseded folders is deferred so that in-flight reads can finish.
        """
        obsolete = self.obsolete_folders()
        self._write_once(rows, batch, span)
        for name in self._own_folders.keys() & obsolete:
            self._own_folders.pop(name).remove()

    def _write_once(
        self, rows: DataFrame, batch: Batch, span: float, stamp: str | None = None
    ) -> None:
        parts = self._parts()
        self._check_writer(parts, batch)
        if any(part.batch == batch and part.span >= span for part in parts):
            # Streaming state is only committed when the batch is evaluated, even on a replay.
            rows.write.format("noop").mode("append").save()
            return
        position = (
            parts[-1].position + (parts[-1].batch != batch) if parts else batch.id
        )
        kind = {1: "batch", math.inf: "snapshot"}.get(span, f"merged{span}")
        folder = filesystem.ManagedFolder(
            self.spark, self.path, f"{kind}_{position}", f".{batch.writer}.{batch.id}"
        )
        df = rows.withColumn(stamp, lit(position)) if stamp else rows
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        df_writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        df_writer.parquet(folder.path)
        self._own_folders[folder.name] = folder

    def _check_writer(self, parts: list[Part], batch: Batch) -> None:
        for committed in (part.batch for part in parts if part.position != SEED_BATCH):
            is_same_writer = committed.writer == batch.writer
            if (is_same_writer and committed.id > batch.id) or not (
                is_same_writer or self._shared
            ):
                raise ValueError(
                    f"{self.path} already holds batch {committed.id} of {committed.writer}, so batch "
                    f"{batch.id} comes from another writer or from a job that lost its checkpoint."
                )

    def _pattern(self, below: str) -> str:
        return f"{filesystem.escape_glob(self.path)}/{below}"

    def _parts(self, position: int | str = "*") -> list[Part]:
        pattern = self._pattern(f"{{batch,merged*,snapshot}}_{position}_*/_SUCCESS")
        return sorted(
            Part.parse(m.split("/")[-2]) for m in filesystem.glob(self.spark, pattern)
        )


def _as_batch(batch: Batch | int) -> Batch:
    return batch if isinstance(batch, Batch) else Batch(batch)


def _live_parts(parts: list[Part]) -> list[Part]:
    live = []
    for part in reversed(parts):
        if not live or part.position <= live[-1].position - live[-1].span:
            live.append(part)
    return live[::-1]


class KeyedTable:
    """A merge-on-read table with one current row per key, backed by a change log.

    Upserts write only the changed rows, and readers deduplicate by key. The latest batch wins,
    unless `precedence` lists ordering columns to compare first (nulls rank lowest). Precedence
    applies within a writer; across writers, the most recently written top-ranked row wins.
    Without `precedence`, keys must be unique within a batch. The log is compacted every
    `compact_after` folders, provided enough rows have changed to justify the rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 24,
        shared: bool = False,
    ):
        metadata_schema = "batch_id BIGINT, writer STRING, removed BOOLEAN"
        self._log = BatchTable(spark, path, f"{schema}, {metadata_schema}", shared)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._compact_after = compact_after

    def last_batch_id(self, writer: str | None = None) -> int | None:
        """Return the latest commit position, optionally for one `writer`, or None if none exists."""
        return self._log.last_batch_id(writer)

    def next_batch_id(self) -> int:
        """Return the next batch ID, for jobs that do not assign their own."""
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def seed(self, rows: DataFrame) -> None:
        """Seed a new table with initial rows. No-op if the table already has a commit."""
        if self.last_batch_id() is None:
            self.upsert(rows, SEED_BATCH)

    def upsert(
        self, rows: DataFrame, batch: Batch | int, removed: Column | None = None
    ) -> None:
        """Upsert rows by key. Rows where `removed` is true are written as tombstones."""
        metadata_columns = {
            "writer": lit(_as_batch(batch).writer),
            "removed": lit(False) if removed is None else removed,
        }
        self._log.append(rows.withColumns(metadata_columns), batch, stamp="batch_id")
        if self._is_worth_compacting():
            self.compact()

    def current(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to keys matching `among`.

        `among` contains some or all of the key columns. Like `where`, it is applied during the
        scan, before deduplication. If `where` matches any version of a row, it must therefore
        match all later versions.
        """
        parts = self._log.live_parts()
        changes = self._log.read_parts(parts)
        if where is not None:
            changes = changes.filter(where)
        if among is not None and parts:
            changes = changes.join(
                broadcast_if_small(among), among.columns, "left_semi"
            )
        has_one_writer = (
            len({part.batch.writer for part in parts}) == 1 and parts[0].span == 1
        )
        if self._precedence or len(parts) > 1:
            changes = self._contenders(changes)
        if self._precedence and not has_one_writer:
            changes = self._latest(changes)
        return changes.filter(~col("removed")).select(self._columns)

    def history(self) -> DataFrame:
        """Return all row versions not yet dropped by compaction, excluding tombstones."""
        return self._log.read().filter(~col("removed")).select(self._columns)

    def compact(self) -> None:
        """Rewrite the change log, dropping versions that can never become current again.

        Readers see consistent results throughout, even if compaction is interrupted.
        """
        if parts := self._log.live_parts():
            candidates = self._contenders(self._log.read_parts(parts))
            compacted_df = (
                candidates if self._precedence else candidates.filter(~col("removed"))
            )
            self._log.replace(compacted_df, parts[-1].batch)

    def _is_worth_compacting(self) -> bool:
        parts = self._log.live_parts()
        if len(parts) % self._compact_after:
            return False
        base = self._log.read_parts(parts[:1])
        changes = self._log.read_parts(parts[1:])
        return len(parts) >= MAX_LIVE_FOLDERS or 4 * changes.count() >= base.count()

    def _contenders(self, changes: DataFrame) -> DataFrame:
        """Deduplicate by key, or by key and writer when `precedence` is set.

        Precedence ties favor tombstones, then the earliest batch.
        """
        if not self._precedence:
            return self._latest(changes)
        group_keys = [*self._keys, "writer"]
        values = struct(
            *(name for name in changes.columns if name not in group_keys)
        ).alias("values")
        sort_key = struct(*self._precedence, "removed", -col("batch_id"), values)
        deduplicated_df = changes.groupBy(group_keys).agg(
            F.max(sort_key).alias("winner")
        )
        return deduplicated_df.select(*group_keys, "winner.values.*")

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self._keys]
        latest_values = [max_by(name, "batch_id").alias(name) for name in value_columns]
        return changes.groupBy(self._keys).agg(*latest_values)
