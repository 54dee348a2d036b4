"""Per-log progress tracking for incremental publishing to a folder topic.

Logs are identified by folder and content rather than by name. A file matches a tracked log if it
has the same first line and has the last published line at the same line number. This survives
renaming, copy-truncate rotation and compression. Each tracked log matches at most one file, so
identical lines in logs from different servers are not treated as duplicates.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    dense_rank,
    desc,
    explode,
    lit,
    max_by,
    rank,
    regexp_replace,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.functions import log_line
from accesslens.operators.joins import lookup_join
from accesslens.sources import filesystem
from accesslens.sources.batch_tables import Batch, KeyedTable
from accesslens.sources.workspace import materialize

_MANIFEST_SCHEMA = (
    "log_id STRING, topic STRING, folder STRING, file_name STRING, version BIGINT, "
    "first_hash BIGINT, lines BIGINT, last_line STRING"
)
# Wildcard `first_hash` for a single-line log, whose line may still be partially written.
_ANY_FIRST_LINE = 0


class PublishAttempt(NamedTuple):
    """An attempt's `number` and the numbers of earlier `unfinished` attempts on the same logs."""

    number: int
    unfinished: list[int]


class PublishManifest:
    """A manifest, stored in `folder`, of the logs under `root` that were published to `topic`.

    `boundary_lines` is any subset of a run's `lines` that includes each log's first and last line.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str, root: str):
        self._spark = spark
        self._topic = topic
        self._root = root
        self._attempts = f"{folder}/attempts"
        self._logs = KeyedTable(
            spark, f"{folder}/logs", _MANIFEST_SCHEMA, ["log_id"], shared=True
        )
        self._writer = hashlib.sha256(f"{topic}\n{root}".encode()).hexdigest()[:16]

    def is_empty(self) -> bool:
        """Return True if no run has been committed yet."""
        return self._logs.last_batch_id() is None

    def changed(self, files: DataFrame) -> DataFrame:
        """Return the files whose `version` has not been published."""
        return files.join(self._known(), "version", "left_anti")

    def progress(
        self, lines: DataFrame, boundary_lines: DataFrame, files: DataFrame | None
    ) -> DataFrame:
        """Return `log_id`, `lines` and `last_line` for each `file_name` matching a tracked log.

        Tracked logs that appear unchanged in `files` are excluded from matching.
        """
        tracked_logs = self._known()
        if self.is_empty():
            return tracked_logs.select("file_name", "log_id", "lines", "last_line")
        if files is not None:
            tracked_logs = tracked_logs.join(files, "version", "left_anti")
        first_hashes = array(xxhash64("line"), lit(_ANY_FIRST_LINE))
        fingerprints = boundary_lines.filter(col("line_no") == 1).select(
            "file_name", self._folder(), explode(first_hashes).alias("first_hash")
        )
        candidates = materialize(
            fingerprints.join(
                tracked_logs.withColumnRenamed("file_name", "old_name"),
                ["folder", "first_hash"],
            )
        ).withColumn("line_no", col("lines"))
        resume_lines = lookup_join(lines, candidates, ["file_name", "line_no"])
        return _match_files_to_logs(
            materialize(resume_lines.filter(col("line").startswith(col("last_line"))))
        )

    @contextmanager
    def attempt(
        self, boundary_lines: DataFrame, progress: DataFrame, files: DataFrame | None
    ) -> Iterator[PublishAttempt]:
        """Mark an attempt as started, and commit its logs to the manifest if the block succeeds."""
        markers = filesystem.glob(
            self._spark, f"{filesystem.escape_glob(self._attempts)}/*"
        )
        started_attempts = [marker.rpartition("/")[2].split("_") for marker in markers]
        position = self._logs.next_batch_id()
        last_commit = self._logs.last_batch_id(self._writer)
        attempt_no = position + len(started_attempts)
        unfinished = [
            int(marker_no)
            for writer, marker_no, marker_position, _ in started_attempts
            if writer == self._writer
            and (last_commit is None or int(marker_position) > last_commit)
        ]
        marker_prefix = f"{self._writer}_{attempt_no}_{position}"
        marker = filesystem.ManagedFolder(self._spark, self._attempts, marker_prefix)
        filesystem.make_folder(self._spark, marker.path)
        yield PublishAttempt(attempt_no, unfinished)
        entries = self._entries(boundary_lines, progress, files, attempt_no)
        self._logs.upsert(entries, Batch(position, self._writer))
        marker.remove()

    def _entries(
        self,
        boundary_lines: DataFrame,
        progress: DataFrame,
        files: DataFrame | None,
        attempt_no: int,
    ) -> DataFrame:
        first_hash = F.max(when(col("line_no") == 1, xxhash64("line")))
        logs = boundary_lines.groupBy("file_name").agg(
            when(F.max("line_no") > 1, first_hash)
            .otherwise(_ANY_FIRST_LINE)
            .alias("first_hash"),
            F.max("line_no").alias("lines"),
            max_by("line", "line_no").alias("last_line"),
        )
        if files is None:
            logs = logs.withColumn("version", lit(None))
        else:
            logs = logs.join(
                files.select("file_name", "version").distinct(), "file_name", "left"
            )
        return logs.join(
            progress.select("file_name", "log_id"), "file_name", "left"
        ).withColumns(
            {
                "log_id": coalesce(
                    "log_id", concat(lit(f"{attempt_no}:"), "file_name")
                ),
                "topic": lit(self._topic),
                "folder": self._folder(),
            }
        )

    def _known(self) -> DataFrame:
        return self._logs.current(where=col("topic") == self._topic)

    def _folder(self) -> Column:
        path = concat(lit(f"{self._root}/"), "file_name")
        return regexp_replace(path, r"[^/]*\z", "").alias("folder")


def filter_unpublished_lines(lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the lines after each log's last published line.

    A partially written last line is republished once it has grown, unless the partial line already
    parsed as a valid request. Either way, the request is counted once.
    """
    was_counted = size(log_line.matches(col("last_line"))) > 0
    has_grown = (col("line_no") == col("lines")) & (col("line") != col("last_line"))
    return (
        lookup_join(lines, progress, ["file_name"], "left", ["line_no"])
        .filter((col("line_no") > zeroifnull("lines")) | (has_grown & ~was_counted))
        .select(lines.columns)
    )


def _match_files_to_logs(candidates: DataFrame) -> DataFrame:
    """Match files to logs one-to-one, falling back to the next best log if the best is taken."""
    matched = materialize(_select_best_matches(candidates))
    unmatched = candidates.join(matched, "file_name", "left_anti").join(
        matched, "log_id", "left_anti"
    )
    return (
        matched
        if unmatched.isEmpty()
        else matched.union(_match_files_to_logs(materialize(unmatched)))
    )


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Select each file's longest matching log, pairing tied files and logs by rank."""
    content_keys = ["folder", "lines", "first_hash", "last_line"]
    file_window = Window.partitionBy("file_name")
    content_window = Window.partitionBy(content_keys)
    file_rank = dense_rank().over(
        content_window.orderBy(desc("kept_name"), "file_name")
    )
    log_rank = dense_rank().over(content_window.orderBy("log_id"))
    return (
        candidates.withColumn(
            "choice", rank().over(file_window.orderBy(*map(desc, content_keys)))
        )
        .filter(col("choice") == 1)
        .withColumn(
            "kept_name", bool_or(col("file_name") == col("old_name")).over(file_window)
        )
        .withColumn("is_pair", file_rank == log_rank)
        .filter("is_pair")
        .select("file_name", "log_id", "lines", "last_line")
    )
