"""Incremental daily traffic rollup by section and status class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct

from accesslens.functions import urls
from accesslens.functions.clock import to_utc_date
from accesslens.functions.numbers import to_wide_decimal
from accesslens.functions.status import status_class
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.batch_tables import BatchTable, KeyedTable
from accesslens.sources.requests import archived_requests, log_requests
from accesslens.sources.workspace import output_folder

SUBTOTAL_LABEL = "all"
_DIMENSION_COLUMNS = ["request_day", "section", "status_class"]
_DIMENSION_SCHEMA = "request_day DATE, section STRING, status_class STRING"


class DailyRollup:
    """A daily summary table and the per-client aggregates used to refresh it.

    Distinct client counts are not additive across loads, so each load stores one row per client
    and combination of dimensions. Old logs never need to be reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._clients = BatchTable(
            spark,
            f"{folder}/clients",
            f"{_DIMENSION_SCHEMA}, host STRING, requests BIGINT, bytes_sent DECIMAL(38,0)",
        )
        self._summary = KeyedTable(
            spark,
            f"{folder}/summary",
            f"{_DIMENSION_SCHEMA}, requests BIGINT, hosts BIGINT, bytes_sent DECIMAL(38,0)",
            keys=_DIMENSION_COLUMNS,
        )

    def load(self, requests: DataFrame, batch_id: int) -> None:
        """Load a batch of requests and recompute the summary for the affected days only.

        Batch IDs are consecutive, starting at 0. Loads are idempotent: retrying a completed load
        is a no-op, and retrying an interrupted load completes it.
        """
        expected_id = self._summary.next_batch_id()
        if batch_id < expected_id:
            return
        if batch_id > expected_id:
            raise ValueError(
                f"Load {expected_id} must be completed before load {batch_id}."
            )

        dimensions = [
            to_utc_date(col("second")),
            urls.section("resource"),
            status_class(),
        ]
        client_totals = (
            filter_valid_timestamps(requests)
            .withColumns(dict(zip(_DIMENSION_COLUMNS, dimensions)))
            .groupBy(*_DIMENSION_COLUMNS, "host")
            .agg(
                count("*").alias("requests"),
                F.sum(to_wide_decimal("bytes")).alias("bytes_sent"),
            )
        )
        self._clients.append(client_totals, batch_id)
        affected_df = self._clients.read()
        if batch_id > 0:
            # Distinct days are few enough to collect, and a literal filter is pushed down to the scan.
            days = (
                self._clients.read_batch(batch_id)
                .agg(collect_set("request_day"))
                .first()[0]
            )
            affected_df = affected_df.filter(col("request_day").isin(days))
        self._summary.upsert(_with_subtotals(affected_df), batch_id)

    def summary(self) -> DataFrame:
        """Return the summary table. Rolled-up dimensions have the value `all`."""
        return self._summary.current()


def _with_subtotals(client_totals: DataFrame) -> DataFrame:
    """Aggregate over four grouping sets. Sums are pre-aggregated; distinct hosts cannot be."""
    levels = [
        _DIMENSION_COLUMNS,
        ["request_day", "section"],
        ["request_day", "status_class"],
        ["request_day"],
    ]
    sums = [F.sum(name).alias(name) for name in ("requests", "bytes_sent")]
    traffic = (
        client_totals.groupBy(_DIMENSION_COLUMNS)
        .agg(*sums)
        .groupingSets(levels, *_DIMENSION_COLUMNS)
        .agg(*sums)
    )
    hosts = client_totals.groupingSets(levels, *_DIMENSION_COLUMNS).agg(
        count_distinct("host").alias("hosts")
    )
    return traffic.fillna(SUBTOTAL_LABEL).join(
        hosts.fillna(SUBTOTAL_LABEL), _DIMENSION_COLUMNS
    )


def daily_traffic_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily summary from the archive, then merge the current logs into it."""
    rollup = DailyRollup(spark, output_folder(spark, output, "daily_traffic_rollup"))
    rollup.load(archived_requests(spark, data_dir), 0)
    rollup.load(log_requests(spark, data_dir), 1)
    return rollup.summary()
