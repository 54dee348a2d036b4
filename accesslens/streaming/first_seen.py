"""Detect previously unseen errors, keyed by path and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import urls
from accesslens.functions.status import is_error
from accesslens.sources.batch_tables import Batch, BatchTable, KeyedTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.requests import archived_requests, stream_requests
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query

_ERROR_KEY_COLUMNS = ["path", "status"]
_ERROR_KEY_SCHEMA = "path STRING, status INT"
_ERROR_STATS_SCHEMA = (
    f"{_ERROR_KEY_SCHEMA}, occurrences BIGINT, first_seen TIMESTAMP, first_host STRING"
)
_NOTICE_SCHEMA = (
    f"{_ERROR_KEY_SCHEMA}, first_seen TIMESTAMP, first_host STRING, batch_id BIGINT"
)


def _select_errors(requests: DataFrame) -> DataFrame:
    return requests.filter(is_error()).withColumn("path", urls.path("resource"))


class FirstSeenErrors:
    """Counts each new error key and writes it to `notices` in the batch where it first appears.

    Known keys are loaded into streaming state once, with the first batch. The state also tracks
    whether a key appeared in an earlier batch, so no batch needs a table lookup.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._kinds = KeyedTable(
            spark, f"{folder}/kinds", _ERROR_STATS_SCHEMA, _ERROR_KEY_COLUMNS
        )
        self.notices = BatchTable(spark, f"{folder}/notices", _NOTICE_SCHEMA)
        self._known = BatchTable(spark, f"{folder}/known", _ERROR_KEY_SCHEMA)

    def start(
        self,
        history: DataFrame,
        requests: DataFrame,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query on requests with `msg_time`, ignoring errors in `history`."""
        self._known.seed(_select_errors(history).select(_ERROR_KEY_COLUMNS).distinct())
        known_keys = self._known.stream_seed().withColumn("is_known", lit(True))
        errors = _select_errors(requests).select(
            *_ERROR_KEY_COLUMNS, "msg_time", "host"
        )
        first_occurrence = F.min(struct("msg_time", "host"))
        error_stats = (
            errors.unionByName(known_keys, allowMissingColumns=True)
            .withColumn("batch_time", current_timestamp())
            .groupBy(_ERROR_KEY_COLUMNS)
            .agg(
                count("*").alias("occurrences"),
                first_occurrence["msg_time"].alias("first_seen"),
                first_occurrence["host"].alias("first_host"),
                bool_or("is_known").alias("is_known"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_first_batch"),
            )
            .filter(col("is_known").isNull())
        )
        return start_query(error_stats, self._apply, self.folder, trigger)

    def result(self) -> DataFrame:
        """Return the new error keys seen so far, with their occurrence counts."""
        return self._kinds.current()

    def _apply(self, updates: DataFrame, batch: Batch) -> None:
        with cached(updates):
            if updates.count():
                new_errors = updates.filter("is_first_batch").withColumn(
                    "batch_id", lit(batch.id)
                )
                self.notices.extend(new_errors, batch)
                self._kinds.upsert(updates, batch)


def stream_first_seen_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report and return the error keys that appear in the raw stream but not in the archive."""
    job = FirstSeenErrors(
        spark, output_folder(spark, output, "stream_first_seen_errors")
    )
    run_with_restarts(
        job.start, archived_requests(spark, data_dir), stream_requests(spark, data_dir)
    )
    return job.result()
