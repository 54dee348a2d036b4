"""Analyse the transition graph built from each client's consecutive requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from accesslens.functions import urls
from accesslens.functions.status import is_error, is_server_error
from accesslens.operators.graphs import connected_components, compute_pagerank
from accesslens.operators.joins import salted_join
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.operators.sequences import with_previous
from accesslens.plans.clients.visits import SESSION_TIMEOUT_SECONDS
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

# Maximum gap between two failures from the same client for them to be considered related.
RELATED_FAILURE_GAP_SECONDS = 60


def _steps(requests: DataFrame) -> DataFrame:
    path = urls.path("resource").alias("path")
    return materialize(
        filter_valid_timestamps(requests).select(
            "host", "second", "line_id", path, "status"
        )
    )


def _build_transitions(events: DataFrame, max_gap: int) -> DataFrame:
    """Return a (`src`, `dst`) edge each time a host changes path within `max_gap` seconds."""
    event = struct("second", "path")
    return (
        with_previous(events, ["host"], ["second", "line_id"], event, "previous")
        .filter(col("second") - col("previous.second") <= max_gap)
        .select(col("previous.path").alias("src"), col("path").alias("dst"))
        .filter(col("src") != col("dst"))
    )


def score_path_importance(requests: DataFrame) -> DataFrame:
    """Compute each path's `importance` (PageRank) and `harm` (PageRank times error rate)."""
    events = _steps(requests)
    paths = materialize(
        events.groupBy(col("path").alias("node")).agg(
            count("*").alias("requests"), count_if(is_error()).alias("errors")
        )
    )
    edges = materialize(
        _build_transitions(events, SESSION_TIMEOUT_SECONDS)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return paths.join(compute_pagerank(paths.select("node"), edges), "node").select(
        col("node").alias("path"),
        "requests",
        "errors",
        col("share").alias("importance"),
        (col("share") * col("errors") / col("requests")).alias("harm"),
    )


def failing_path_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritise fixes by weighting each path's error rate by its centrality."""
    return score_path_importance(log_requests(spark, data_dir))


def cluster_failures(
    requests: DataFrame, max_gap: int = RELATED_FAILURE_GAP_SECONDS
) -> DataFrame:
    """Cluster paths linked, directly or transitively, by a client's consecutive server errors."""
    events = _steps(requests.filter(is_server_error()))
    components = connected_components(_build_transitions(events, max_gap)).toDF(
        "path", "component"
    )
    paths = materialize(
        events.groupBy("path")
        .agg(count("*").alias("failures"))
        .join(components, "path", "left")
        .withColumn("component", coalesce("component", "path"))
    )
    clusters = paths.groupBy("component").agg(
        F.min("path").alias("cluster"),
        count("*").alias("cluster_paths"),
        F.sum("failures").alias("cluster_failures"),
    )
    return salted_join(paths, clusters, ["component"], spread_by=["path"]).drop(
        "component"
    )


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paths that fail together, which may indicate a fault in a shared backend."""
    return cluster_failures(log_requests(spark, data_dir))
