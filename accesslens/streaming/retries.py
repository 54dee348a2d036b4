"""Track whether each server error was followed by a successful retry from the same client."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.clock import HOUR, round_down
from accesslens.functions.status import is_error, is_server_error
from accesslens.operators.joins import broadcast_if_small, is_broadcastable
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.batch_tables import Batch, BatchTable, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

RETRY_SECONDS = 300

_CALL_KEY_COLUMNS = ["host", "method", "resource"]
_RECORD_KEY_COLUMNS = ["topic", "partition_no", "msg_offset"]
_ATTEMPT_SCHEMA = (
    "host STRING, method STRING, resource STRING, second BIGINT, hour BIGINT, "
    "failure STRUCT<topic: STRING, partition_no: INT, msg_offset: BIGINT>"
)
_OUTCOME_SCHEMA = (
    "topic STRING, partition_no INT, msg_offset BIGINT, host STRING, resource STRING, "
    "failed_at TIMESTAMP, recovered_at TIMESTAMP"
)


def with_recovery(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Add `recovery`: the `second` of the call's first success 1 to 300 seconds later, if any.

    `recovery.is_new` is true if all successes in that second are new. The window runs over
    distinct seconds per call key and `hour`, so partitions stay small even for hot keys. A success
    early in an hour is also replicated to the previous hour's partition.
    """
    second = col("second")
    partition_hours = sequence(
        round_down(second - RETRY_SECONDS, HOUR), "hour", lit(HOUR)
    )
    failure_events = failures.select(
        *_CALL_KEY_COLUMNS, "second", "hour", lit(None).alias("success")
    )
    success_events = successes.withColumns(
        {"hour": explode(partition_hours), "success": struct("second", "is_new")}
    )
    descending_window = Window.partitionBy(*_CALL_KEY_COLUMNS, "hour").orderBy(
        second.desc()
    )
    lookahead_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    recoveries = (
        failure_events.union(success_events.select(failure_events.columns))
        .distinct()
        .withColumn("recovery", F.min("success").over(lookahead_window))
        .filter(
            col("success").isNull() & (col("recovery.second") - second <= RETRY_SECONDS)
        )
        .select(*_CALL_KEY_COLUMNS, "second", "recovery")
    )
    return failures.join(recoveries, [*_CALL_KEY_COLUMNS, "second"], "left")


def _prefilter_successes(successes: DataFrame, failures: DataFrame) -> DataFrame:
    """Drop calls that never failed to reduce the shuffle, if the failed keys can be broadcast."""
    call_hash = xxhash64(*_CALL_KEY_COLUMNS)
    failed_call_hashes = failures.select(call_hash.alias("failing_call"))
    if not is_broadcastable(failed_call_hashes):
        return successes
    return successes.join(
        broadcast(failed_call_hashes), call_hash == col("failing_call"), "left_semi"
    )


def _call_bucket_key(second: Column) -> Column:
    return xxhash64(*_CALL_KEY_COLUMNS, round_down(second, RETRY_SECONDS))


class RetryRecovery:
    """Maintains a table with one outcome per failed record, including its recovery time if any.

    A failure and its recovery can arrive in either order and arbitrarily far apart. A
    stream-stream join would have to keep every request in state and would match every retry to
    every failure, so attempts are stored in a table instead. Each batch reads only attempts with
    matching call keys within minutes of its own, and upserts only the outcomes that changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, _RECORD_KEY_COLUMNS
        )
        self._attempts = BatchTable(spark, f"{folder}/attempts", _ATTEMPT_SCHEMA)

    def start(
        self, requests: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a request stream that includes the record key columns."""
        attempts = filter_valid_timestamps(
            requests.filter(is_server_error() | ~is_error())
        ).select(
            *_CALL_KEY_COLUMNS,
            "second",
            round_down("second", HOUR).alias("hour"),
            when(is_server_error(), struct(*_RECORD_KEY_COLUMNS)).alias("failure"),
        )
        return start_query(attempts, self._apply, self.folder, trigger_config)

    def result(self) -> DataFrame:
        """Return the outcome of every failure so far; recent failures may still recover."""
        return self._outcomes.current()

    def _apply(self, attempts: DataFrame, batch: Batch) -> None:
        with cached(attempts):
            stored_attempts = self._stored_near(attempts).withColumn(
                "is_new", lit(False)
            )
            # Write outcomes first: once the attempts are stored, they no longer count as new.
            self._update_outcomes(
                stored_attempts.union(attempts.withColumn("is_new", lit(True))), batch
            )
            self._attempts.extend(attempts, batch)

    def _update_outcomes(self, attempts: DataFrame, batch: Batch) -> None:
        has_failed = col("failure").isNotNull()
        with cached(attempts.filter(has_failed)) as failures:
            changed_outcomes = (
                with_recovery(
                    failures,
                    _prefilter_successes(attempts.filter(~has_failed), failures),
                )
                .filter(col("is_new") | col("recovery.is_new"))
                .select(
                    "failure.*",
                    "host",
                    "resource",
                    timestamp_seconds("second").alias("failed_at"),
                    timestamp_seconds("recovery.second").alias("recovered_at"),
                )
            )
            with cached(changed_outcomes.distinct()) as outcomes:
                if outcomes.count():
                    self._outcomes.upsert(outcomes, batch)

    def _stored_near(self, attempts: DataFrame) -> DataFrame:
        """Return stored attempts for these calls in the same or adjacent RETRY_SECONDS buckets."""
        stored_attempts = self._attempts.read()
        if self._attempts.last_batch_id() is None:
            return stored_attempts
        shifted_seconds = array(
            *(col("second") + offset * RETRY_SECONDS for offset in (-1, 0, 1))
        )
        exploded_attempts = attempts.withColumn("near", explode(shifted_seconds))
        # The time range bounds this list's size, and a literal filter lets the scan skip other hours.
        hours = exploded_attempts.agg(collect_set(round_down("near", HOUR))).first()[0]
        bucket_keys = exploded_attempts.select(
            _call_bucket_key(col("near")).alias("slot")
        ).distinct()
        return stored_attempts.filter(col("hour").isin(hours)).join(
            broadcast_if_small(bucket_keys),
            _call_bucket_key(col("second")) == col("slot"),
            "left_semi",
        )


def stream_retry_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether a retry succeeded within five minutes of each raw stream server error."""
    job = RetryRecovery(spark, output_folder(spark, output, "stream_retry_recovery"))
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
