"""Predict the probability that a request fails from historical requests.

Path risk uses hierarchical smoothing: a path's error rate is shrunk towards the rate of its section
and file type, which is shrunk towards the file type rate, and that towards the global rate.
Frequent paths rely mostly on their own rate, while unseen paths fall back to the parent level. A
per-client log-odds offset then adjusts for the client's observed errors relative to those expected
from its paths. Training consists of three aggregation passes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.functions import urls
from accesslens.functions.status import is_error
from accesslens.operators.joins import HotKeys, is_broadcastable
from accesslens.sources.requests import archived_requests, log_requests
from accesslens.sources.tables import write_table
from accesslens.sources.workspace import output_folder

# Weight of the parent level's rate, as a pseudo-count of requests.
PRIOR_REQUESTS = 5.0
# Pseudo-count added to a client's errors and successes to keep low-volume clients' offsets small.
HOST_PRIOR_REQUESTS = 5.0
MIN_RISK = 1e-6


def _hierarchy_hashes() -> dict[str, Column]:
    """Return a hash key for each level of the resource hierarchy, from coarsest to finest."""
    path = urls.path("resource")
    filename = substring_index(path, "/", -1)
    file_type = when(
        filename.contains("."), substring_index(filename, ".", -1)
    ).otherwise("")
    return {
        "file_type": xxhash64(file_type),
        "kind": xxhash64(urls.section("resource"), file_type),
        "path": xxhash64(path),
    }


def _clamp_risk(risk: Column) -> Column:
    return greatest(least(risk, lit(1 - MIN_RISK)), lit(MIN_RISK))


def _look_up(
    scored: DataFrame, requests: DataFrame, key: Column, lookup: DataFrame
) -> DataFrame:
    """Left join `lookup` on `key`, using a broadcast if it fits or splitting hot keys otherwise."""
    keyed = scored.withColumn("value", key)
    if is_broadcastable(lookup):
        return keyed.join(broadcast(lookup), "value", "left")
    hot_keys = HotKeys(requests.select(key.alias("value")), ["value"])
    return hot_keys.join(keyed, lookup, "left", spread_by=["host", "resource"])


def _with_path_risk(
    requests: DataFrame, base_rate: float, rates: DataFrame
) -> DataFrame:
    scored = requests.withColumn("path_risk", lit(base_rate))
    smoothed_rate = (col("seen_errors") + PRIOR_REQUESTS * col("path_risk")) / (
        col("seen_requests") + PRIOR_REQUESTS
    )
    for level, key in _hierarchy_hashes().items():
        level_counts = rates.filter(col("level") == level).drop("level")
        scored = _look_up(scored, requests, key, level_counts).select(
            *requests.columns, coalesce(smoothed_rate, "path_risk").alias("path_risk")
        )
    return scored.withColumn("path_risk", _clamp_risk(col("path_risk")))


@dataclass(frozen=True)
class ErrorRiskModel:
    """A trained model, stored in one folder as three tables covering all observed values."""

    base_rate: float
    rates: DataFrame
    host_shifts: DataFrame

    @classmethod
    def train(cls, requests: DataFrame, folder: str) -> "ErrorRiskModel":
        """Train the model on `requests` and save it to a new folder."""
        counts = [
            count("*").alias("seen_requests"),
            count_if(is_error()).alias("seen_errors"),
        ]
        request_count, error_count = write_table(
            requests.agg(*counts), f"{folder}/totals"
        ).first()

        levels = _hierarchy_hashes()
        unpivoted = requests.withColumns(levels).unpivot(
            "status", list(levels), "level", "value"
        )
        rates = write_table(
            unpivoted.groupBy("level", "value").agg(*counts), f"{folder}/rates"
        )

        offset = _smoothed_log_odds(count_if(is_error())) - _smoothed_log_odds(
            F.sum("path_risk")
        )
        base_rate = _base_rate(request_count, error_count)
        host_shifts = (
            _with_path_risk(requests, base_rate, rates)
            .groupBy(xxhash64("host").alias("host_hash"))
            .agg(offset.alias("shift"))
        )
        return cls(base_rate, rates, write_table(host_shifts, f"{folder}/host_shifts"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ErrorRiskModel":
        """Load a model saved by `train`."""
        totals, rates, host_shifts = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("totals", "rates", "host_shifts")
        )
        return cls(_base_rate(*totals.first()), rates, host_shifts)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add a `risk` column, strictly between 0 and 1, using only `host` and `resource`."""
        path_risk = col("path_risk")
        log_odds = log(path_risk / (1 - path_risk)) + zeroifnull("shift")
        scored = _with_path_risk(requests, self.base_rate, self.rates)
        host_shifts = self.host_shifts.withColumnRenamed("host_hash", "value")
        return _look_up(scored, requests, xxhash64("host"), host_shifts).select(
            *requests.columns, _clamp_risk(1 / (1 + exp(-log_odds))).alias("risk")
        )


def _smoothed_log_odds(errors: Column) -> Column:
    """Return the log-odds of an error within a group, with additive smoothing."""
    return log(
        (errors + HOST_PRIOR_REQUESTS) / (count("*") - errors + HOST_PRIOR_REQUESTS)
    )


def _base_rate(request_count: int, error_count: int) -> float:
    return (error_count + 1) / (request_count + 2)


def error_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the archive and score the current logs to surface unexpected (low-risk) errors."""
    folder = output_folder(spark, output, "error_risk_model")
    model = ErrorRiskModel.train(archived_requests(spark, data_dir), folder)
    scored = model.score(log_requests(spark, data_dir))
    return scored.select("line_id", is_error().alias("is_error"), "risk")
