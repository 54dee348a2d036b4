"""Rank clients by anomaly score against a historical baseline.

Each request feature, such as being denied, has a baseline rate and a between-client dispersion
estimated from historical clients (a beta-binomial model). A client's score for a feature is the
log-likelihood ratio of its own rate against the baseline, if its rate is higher. A single request
cannot score highly, nor can a large volume at a rate that is common among clients. Volume is
anomalous only when it exceeds both the typical client's and the client's own history, so a known
gateway does not top the ranking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from accesslens.functions import urls
from accesslens.functions.status import is_client_error, is_error, is_server_error
from accesslens.operators.joins import lookup_join
from accesslens.operators.sequences import with_row_number
from accesslens.sources.requests import archived_requests, log_requests
from accesslens.sources.workspace import materialize

DENIED_STATUSES = (401, 403)
FEATURES = ("client_errors", "denied", "server_errors", "non_gets", "unknown_sections")

_MIN_DISPERSION = 0.01
_MIN_VOLUME_DEVIATION = 1.0


def _count_features(requests: DataFrame, known_sections: DataFrame) -> DataFrame:
    """Count requests, errors and occurrences of each feature per host."""
    counts = {
        "requests": F.count("*"),
        "errors": count_if(is_error()),
        "client_errors": count_if(is_client_error()),
        "denied": count_if(col("status").isin(*DENIED_STATUSES)),
        "server_errors": count_if(is_server_error()),
        "non_gets": count_if(col("method") != "GET"),
    }
    unknown = when(col("has_worked").isNull(), col("requests")).otherwise(0)
    host_section_counts = materialize(
        requests.groupBy("host", urls.section("resource").alias("section")).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
    )
    return (
        lookup_join(host_section_counts, known_sections, ["section"], "left", ["host"])
        .groupBy("host")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.sum(unknown).alias("unknown_sections"),
        )
    )


def _feature_baseline(feature: str) -> Column:
    """Estimate a feature's baseline rate and dispersion across hosts (method of moments)."""
    rate = col(feature) / col("requests")
    mean = (zeroifnull(F.sum(rate)) + 0.5) / (F.count("*") + 1)
    sampling_var = avg(1 / col("requests"))
    dispersion = try_divide(
        var_pop(rate) / (mean * (1 - mean)) - sampling_var, 1 - sampling_var
    )
    return struct(mean, least(greatest(dispersion, lit(_MIN_DISPERSION)), lit(1.0)))


def _feature_anomaly_score(feature: str, baseline: float, dispersion: float) -> Column:
    rate = col(feature) / col("requests")
    present_term = rate * log(rate / baseline)
    absent_term = zeroifnull((1 - rate) * log((1 - rate) / (1 - baseline)))
    effective_samples = col("requests") / (1 + (col("requests") - 1) * dispersion)
    return when(
        rate > baseline, effective_samples * (present_term + absent_term)
    ).otherwise(0.0)


def _compute_anomaly_scores(
    hosts: DataFrame, historical_hosts: DataFrame
) -> dict[str, Column]:
    """Fit the baselines and return anomaly score expressions for each feature and for volume."""
    log_volume = log("requests")
    baselines = historical_hosts.agg(
        zeroifnull(avg(log_volume)).alias("typical_volume"),
        greatest(stddev_pop(log_volume), lit(_MIN_VOLUME_DEVIATION)).alias(
            "volume_deviation"
        ),
        *[_feature_baseline(feature).alias(feature) for feature in FEATURES],
    ).first()
    # Normalise volume within each period, since the periods differ in length and traffic.
    relative_volume = log_volume - lit(hosts.agg(avg(log_volume)).first()[0])
    host_baseline = greatest(log("past_requests") - baselines.typical_volume, lit(0.0))
    volume_score = (
        greatest(relative_volume - host_baseline, lit(0.0)) / baselines.volume_deviation
    )
    return {
        feature: _feature_anomaly_score(feature, *baselines[feature])
        for feature in FEATURES
    } | {"volume": volume_score}


def rank_anomalous_hosts(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return each current host's anomaly `score`, descending rank (`place`) and `main_reason`."""
    known_sections = (
        history.filter(~is_error())
        .select(urls.section("resource").alias("section"))
        .distinct()
    )
    known_sections = materialize(known_sections.withColumn("has_worked", lit(True)))
    historical_hosts = materialize(_count_features(history, known_sections))
    hosts = materialize(_count_features(current, known_sections))

    anomaly_scores = _compute_anomaly_scores(hosts, historical_hosts)
    max_score = greatest(
        *[
            struct(score.alias("surprise"), lit(name).alias("name"))
            for name, score in anomaly_scores.items()
        ]
    )
    historical_volumes = historical_hosts.select(
        "host", col("requests").alias("past_requests")
    )
    scored = materialize(
        hosts.join(historical_volumes, "host", "left").select(
            "host",
            F.round(sum(anomaly_scores.values()), 6).alias("score"),
            when(max_score["surprise"] > 0, max_score["name"])
            .otherwise("none")
            .alias("main_reason"),
            "requests",
            "errors",
            *FEATURES,
            zeroifnull("past_requests").alias("past_requests"),
        )
    )
    with_sort_key = scored.withColumn("descending", -col("score"))
    ranked = with_row_number(with_sort_key, [], ["descending", "host"], "place")
    return ranked.select("place", *scored.columns)


def anomalous_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients in the current logs by anomaly score, using the archive as the baseline."""
    return rank_anomalous_hosts(
        log_requests(spark, data_dir), archived_requests(spark, data_dir)
    )
