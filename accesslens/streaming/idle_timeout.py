"""Running counts that reset once a key exceeds an idle timeout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens import metrics
from accesslens.functions.clock import MICROS_PER_SECOND, round_down
from accesslens.operators.counting import explode_metric_keys
from accesslens.operators.intervals import with_run_start
from accesslens.sources.batch_tables import Batch, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

IDLE_SECONDS = 300
_METRIC_TAGS = (metrics.ALL_STATUSES, *metrics.RANKED_METRICS)
_KEY_COLUMNS = ["metric", "metric_key"]
# Timestamps are stored as microseconds so that Parquet predicate pushdown can skip old files.
_SESSION_SCHEMA = (
    "metric STRING, metric_key STRING, first_us BIGINT, last_us BIGINT, total BIGINT"
)


class CountsWithTimeout:
    """Maintains a table of sessions: each key's events, split at idle gaps in `msg_time`.

    No streaming state is held between batches. Each batch reads only the sessions for its own keys
    that lie within the timeout of its time range. For in-order data these are the open sessions,
    so idle keys add no cost. Late data can also extend or merge closed sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, idle_seconds: int = IDLE_SECONDS
    ):
        self.folder = folder
        self._idle = idle_seconds * MICROS_PER_SECOND
        self._stretches = KeyedTable(
            spark, f"{folder}/stretches", _SESSION_SCHEMA, [*_KEY_COLUMNS, "first_us"]
        )

    def start(
        self, requests: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a request stream with a `msg_time` column."""
        events = explode_metric_keys(
            requests.withColumn("at_us", unix_micros("msg_time")),
            _METRIC_TAGS,
            ["at_us"],
        )
        return start_query(events, self._apply, self.folder, trigger_config)

    def result(self) -> DataFrame:
        """Return all sessions, with a `finished` flag as of the stream's latest record."""
        latest_us = self._stretches.history().agg(F.max("last_us")).scalar()
        return self._stretches.current().select(
            *_KEY_COLUMNS,
            timestamp_micros("first_us").alias("first_at"),
            timestamp_micros("last_us").alias("last_at"),
            "total",
            (latest_us - col("last_us") > self._idle).alias("finished"),
        )

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        # Pre-aggregate into timeout-sized buckets: a key's events in one bucket share a session.
        buckets = events.groupBy(
            *_KEY_COLUMNS, round_down("at_us", self._idle).alias("slot")
        ).agg(
            F.min("at_us").alias("first_us"),
            F.max("at_us").alias("last_us"),
            count("*").alias("total"),
        )
        with cached(buckets.drop("slot")) as partial_sessions:
            earliest_us, latest_us = partial_sessions.agg(
                F.min("first_us"), F.max("last_us")
            ).first()
            if earliest_us is None:
                return
            within_lower_bound = col("last_us") >= earliest_us - self._idle
            within_upper_bound = col("first_us") <= latest_us + self._idle
            stored_sessions = self._stretches.current(
                within_lower_bound & within_upper_bound,
                among=partial_sessions.select(_KEY_COLUMNS),
            )
            changes = self._merge(stored_sessions, partial_sessions)
            self._stretches.upsert(changes, batch, removed=col("is_swallowed"))

    def _merge(
        self, stored_sessions: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return new or updated sessions, plus superseded stored sessions flagged for deletion."""
        existing_df = stored_sessions.withColumn("is_new", lit(False))
        new_df = partial_sessions.withColumn("is_new", lit(True))
        session_window = Window.partitionBy(*_KEY_COLUMNS, "run_start")
        merged_columns = {
            "last_us": F.max("last_us").over(session_window),
            "total": F.sum("total").over(session_window),
            "has_changed": bool_or("is_new").over(session_window),
            "is_first": row_number().over(session_window.orderBy("first_us")) == 1,
            "is_swallowed": ~col("is_new") & (col("first_us") > col("run_start")),
        }
        return (
            with_run_start(
                existing_df.unionByName(new_df),
                _KEY_COLUMNS,
                "first_us",
                "last_us",
                self._idle,
            )
            .withColumns(merged_columns)
            .filter("has_changed AND (is_first OR is_swallowed)")
        )


def stream_counts_with_timeout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw stream events per key with a 300-second idle timeout and return all sessions."""
    job = CountsWithTimeout(
        spark, output_folder(spark, output, "stream_counts_with_timeout")
    )
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result().drop("finished")
