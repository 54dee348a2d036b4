"""Streaming error rates over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import clock
from accesslens.functions.status import is_error, is_server_error
from accesslens.operators.parsing import with_epoch_second
from accesslens.sources.batch_tables import Batch, BatchTable, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

WINDOW_DURATION = "10 minutes"
SLIDE_DURATION = "5 minutes"
MAX_CLOCK_SKEW = clock.HOUR

_COUNT_COLUMNS = ["requests", "errors", "errors_5xx"]
_WINDOW_SCHEMA = (
    "window_start TIMESTAMP, requests BIGINT, errors BIGINT, errors_5xx BIGINT"
)
_RECORD_COLUMNS = ["topic", "partition_no", "msg_offset", "msg_time", "line"]
_QUARANTINE_SCHEMA = (
    "topic STRING, partition_no INT, msg_offset BIGINT, msg_time TIMESTAMP, line STRING, "
    "reason STRING"
)


class WindowedErrorRates:
    """Maintains per-window counts and a quarantine table of rejected requests (`set_aside`).

    A request is quarantined if its event time is unparseable or more than an hour from its arrival
    time. Unlike a watermark, this rule does not depend on processing order. Each batch adds its
    counts to the affected windows, and the window table grows by one row per slide interval.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._windows = KeyedTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, ["window_start"]
        )
        self._set_aside = BatchTable(spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the quarantined records with their log line and rejection `reason`."""
        return self._set_aside.read()

    def start(
        self, requests: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of requests with `msg_time`."""
        delay_micros = unix_micros("msg_time") - col("second") * clock.MICROS_PER_SECOND
        max_skew_micros = MAX_CLOCK_SKEW * clock.MICROS_PER_SECOND
        reason = (
            when(delay_micros.isNull(), "unreadable_time")
            .when(delay_micros > max_skew_micros, "too_late")
            .when(delay_micros < -max_skew_micros, "dated_ahead")
        )
        rejected = when(
            reason.isNotNull(), struct(*_RECORD_COLUMNS, reason.alias("reason"))
        )
        classified = with_epoch_second(requests).select(
            "second", "status", rejected.alias("rejected")
        )
        return start_query(classified, self._apply, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the counts and error rate of every non-empty window, including open windows."""
        return self._windows.current().withColumn(
            "error_rate", col("errors") / col("requests")
        )

    def _apply(self, classified: DataFrame, batch: Batch) -> None:
        is_valid = col("rejected").isNull()
        with cached(classified), cached(
            _count_windows(classified.filter(is_valid))
        ) as deltas:
            self._set_aside.extend(
                classified.filter(~is_valid).select("rejected.*"), batch
            )
            if deltas.count():
                combined = self._windows.current(
                    among=deltas.select("window_start")
                ).unionByName(deltas)
                sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
                self._windows.upsert(combined.groupBy("window_start").agg(*sums), batch)


def _count_windows(requests: DataFrame) -> DataFrame:
    counts = F.count("*"), count_if(is_error()), count_if(is_server_error())
    return (
        requests.groupBy(
            window(timestamp_seconds("second"), WINDOW_DURATION, SLIDE_DURATION)
        )
        .agg(*(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)))
        .select(col("window.start").alias("window_start"), *_COUNT_COLUMNS)
    )


def stream_windowed_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the raw stream's error rate over ten-minute windows sliding every five minutes."""
    job = WindowedErrorRates(
        spark, output_folder(spark, output, "stream_windowed_error_rates")
    )
    run_with_restarts(job.start, stream_requests(spark, data_dir))
    return job.result()
