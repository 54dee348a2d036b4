"""Helpers for starting streaming queries and restarting them on failure."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from accesslens.session import settings
from accesslens.sources.batch_tables import Batch
from accesslens.sources.pace import TriggerConfig

BatchHandler = Callable[[DataFrame, Batch], None]

# Backoff in seconds before each restart of a job that keeps failing without making progress.
RESTART_PAUSES = (1, 10)

# All-time totals outgrow the heap, so use the RocksDB state store unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)
_query_start_lock = threading.Lock()


def start_query(
    stream: DataFrame, handle: BatchHandler, folder: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start an update-mode query that calls `handle` per micro-batch, checkpointing in `folder`.

    If `handle` raises, the query fails and the batch is replayed on the next start. Each batch's
    writer ID is the query ID, which is stable for the lifetime of the checkpoint.
    """
    spark = stream.sparkSession

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        handle(
            rows,
            Batch(
                batch_id, spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            ),
        )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_folder(folder))
        .trigger(**pace.trigger())
    )
    # A query copies the session configuration at startup.
    with _query_start_lock:
        state_config = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        with settings(spark, state_config):
            return writer.start()


def checkpoint_folder(folder: str) -> str:
    """Return the checkpoint location for the job in `folder`."""
    return f"{folder}/checkpoint"


def start_appending(
    stream: DataFrame, table: str, pace: TriggerConfig
) -> StreamingQuery:
    """Append each stream row exactly once to a Parquet table, checkpointing in its directory."""
    writer = stream.writeStream.format("parquet").trigger(**pace.trigger())
    return writer.start(table, checkpointLocation=f"{table}/_checkpoint")


def run_with_restarts(start: Callable[..., StreamingQuery], *args, **kwargs) -> None:
    """Start a job with the given arguments and block until it drains its input or is stopped.

    A failed job restarts from its checkpoint, so its last batch is replayed, never skipped. The
    error is re-raised once retries are exhausted. A completed batch resets the retry budget.
    """
    retry_delays = list(RESTART_PAUSES)
    while True:
        query = start(*args, **kwargs)
        try:
            return await_termination(query)
        except StreamingQueryException as error:
            # Spark reports progress only after a batch is committed, or when none is left to run.
            if query.lastProgress is not None:
                retry_delays = list(RESTART_PAUSES)
            if not retry_delays:
                raise
            _log.warning("Restarting in %s s after: %s", retry_delays[0], error)
            time.sleep(retry_delays.pop(0))


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        while not query.awaitTermination(timeout=1):
            pass
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
