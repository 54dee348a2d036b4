"""Raise one alert per server error incident in each site section."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import urls
from accesslens.functions.clock import round_down
from accesslens.functions.status import is_server_error
from accesslens.operators.intervals import with_run_start
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.batch_tables import Batch, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

# A window triggers an alert if it meets both the failure count and failure rate thresholds.
WINDOW_SECONDS = 300
MIN_FAILURES = 3
MIN_FAILURE_PERCENT = 20

_WINDOW_SCHEMA = "section STRING, start BIGINT, requests BIGINT, failures BIGINT"
_ALERT_SCHEMA = f"{_WINDOW_SCHEMA}, end BIGINT"
_KEY_COLUMNS = ["section", "start"]


def merge_adjacent_windows(windows: DataFrame) -> DataFrame:
    """Merge each section's adjacent windows that meet the failure thresholds into one alert."""
    failing_windows = (
        windows.filter(col("failures") >= MIN_FAILURES)
        .filter(100 * col("failures") >= MIN_FAILURE_PERCENT * col("requests"))
        .withColumn("end", col("start") + WINDOW_SECONDS)
    )
    return (
        with_run_start(failing_windows, ["section"], "start", "end", max_gap=0)
        .groupBy("section", col("run_start").alias("start"))
        .agg(
            F.max("end").alias("end"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
        )
    )


class ErrorAlerts:
    """Maintains a table of alerts, which late requests may extend, merge, split or retract.

    Streaming state holds counts per section and window. Only the few windows that reach
    `MIN_FAILURES` are written. Failure counts never decrease, so a written window is upserted on
    every change. Each batch recomputes only the alerts containing or adjacent to a changed window.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, _KEY_COLUMNS
        )
        self._suspects = KeyedTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, _KEY_COLUMNS
        )

    def start(
        self, requests: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of requests."""
        window_start = round_down("second", WINDOW_SECONDS).alias("start")
        candidate_windows = (
            filter_valid_timestamps(requests)
            .groupBy(urls.section("resource").alias("section"), window_start)
            .agg(
                count("*").alias("requests"),
                count_if(is_server_error()).alias("failures"),
            )
            .filter(col("failures") >= MIN_FAILURES)
        )
        return start_query(candidate_windows, self._apply, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.current().select(
            "section",
            timestamp_seconds("start").alias("started_at"),
            timestamp_seconds("end").alias("ended_at"),
            "requests",
            "failures",
        )

    def _apply(self, updates: DataFrame, batch: Batch) -> None:
        with cached(updates):
            if not updates.count():
                return
            self._suspects.upsert(updates, batch)
            section_alerts = self._alerts.current(among=updates.select("section"))
            matched = _explode_alert_windows(section_alerts, margin=1).join(
                updates, _KEY_COLUMNS, "left_semi"
            )
            with cached(matched.select("alert.*").distinct()) as old_alerts:
                affected_keys = (
                    _explode_alert_windows(old_alerts)
                    .select(_KEY_COLUMNS)
                    .union(updates.select(_KEY_COLUMNS))
                )
                new_alerts = merge_adjacent_windows(
                    self._suspects.current(among=affected_keys)
                )
                alert_changes = new_alerts.join(
                    old_alerts.select(_KEY_COLUMNS), _KEY_COLUMNS, "full_outer"
                )
                self._alerts.upsert(alert_changes, batch, removed=col("end").isNull())


def _explode_alert_windows(alerts: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each alert into one row per window, plus `margin` windows on either side."""
    first_start = col("start") - margin * WINDOW_SECONDS
    last_start = col("end") + (margin - 1) * WINDOW_SECONDS
    starts = explode(sequence(first_start, last_start, lit(WINDOW_SECONDS)))
    return alerts.select(
        "section", starts.alias("start"), struct(*_KEY_COLUMNS, "end").alias("alert")
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise one alert per incident in the raw stream and return the final alerts."""
    job = ErrorAlerts(spark, output_folder(spark, output, "stream_error_alerts"))
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
