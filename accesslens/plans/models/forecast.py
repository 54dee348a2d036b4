"""Forecast hourly traffic per section as a baseline for detecting drops and spikes.

The forecast multiplies a section's weekly volume by its day-of-week and hour-of-day shares. Shares
for low-traffic sections are shrunk towards the site-wide shares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
    zeroifnull,
)

from accesslens.functions import urls
from accesslens.functions.clock import DAY, HOUR
from accesslens.operators.parsing import filter_valid_timestamps
from accesslens.sources.requests import archived_requests
from accesslens.sources.workspace import materialize

TRAINING_START = "2024-02-05"
TRAINING_WEEKS = 3
# Weight of the site-wide shares, as a pseudo-count of section requests.
SITE_PRIOR_WEIGHT = 10_000
# When computing shares, cap hourly counts at this multiple of the section mean so that a one-off
# spike is not learned as weekly seasonality.
SPIKE_FACTOR = 4

_HOURS_PER_WEEK = 7 * 24
# Maps each cycle to (hours per phase, number of phases).
_SEASONAL_CYCLES = {"by_weekday": (24, 7), "by_hour": (1, 24)}


def _phase(cycle: str) -> Column:
    hours_per_phase, n_phases = _SEASONAL_CYCLES[cycle]
    return (floor(F.col("hour_no") / hours_per_phase) % n_phases).cast("int")


def _build_seasonal_profiles(training: DataFrame, weeks: int) -> DataFrame:
    """Compute each section's mean `weekly` volume and capped counts, in total and per phase."""
    hourly_mean = F.sum("requests").over(Window.partitionBy("section")) / (
        weeks * _HOURS_PER_WEEK
    )
    cycle_aggs = []
    for cycle, (_, n_phases) in _SEASONAL_CYCLES.items():
        phase_cols = [
            when(_phase(cycle) == phase, F.col("usual")) for phase in range(n_phases)
        ]
        cycle_aggs.append(
            array([zeroifnull(F.sum(col)) for col in phase_cols]).alias(cycle)
        )
    return (
        training.withColumn(
            "usual", least("requests", ceil(SPIKE_FACTOR * hourly_mean))
        )
        .groupBy("section")
        .agg(
            (F.sum("requests") / weeks).alias("weekly"),
            F.sum("usual").alias("usual"),
            *cycle_aggs,
        )
    )


def _smoothed_share(profiles: DataFrame, cycle: str) -> Column:
    """Return a section's traffic share for the phase of `hour_no`, shrunk towards the site's."""
    _, n_phases = _SEASONAL_CYCLES[cycle]
    site_shares = array(
        [F.sum(F.col(cycle)[phase]) / F.sum("usual") for phase in range(n_phases)]
    )
    prior_count = SITE_PRIOR_WEIGHT * profiles.agg(site_shares).scalar()[_phase(cycle)]
    return (F.col(cycle)[_phase(cycle)] + prior_count) / (
        F.col("usual") + SITE_PRIOR_WEIGHT
    )


def forecast_week(
    requests: DataFrame, start: date, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Train on `weeks` weeks from `start` and return the next week's `forecast` and `actual`."""
    start_epoch = (start - date(1970, 1, 1)).days * DAY
    test_start = weeks * _HOURS_PER_WEEK
    test_end = (weeks + 1) * _HOURS_PER_WEEK - 1
    hour_no = F.col("hour_no")
    hourly = materialize(
        filter_valid_timestamps(requests)
        .withColumn("hour_no", floor((F.col("second") - start_epoch) / HOUR))
        .filter(hour_no.between(0, test_end))
        .groupBy(urls.section("resource").alias("section"), "hour_no")
        .agg(count("*").alias("requests"))
    )
    profiles = materialize(
        _build_seasonal_profiles(hourly.filter(hour_no < test_start), weeks)
    )
    forecast = (
        F.col("weekly")
        * _smoothed_share(profiles, "by_weekday")
        * _smoothed_share(profiles, "by_hour")
    )
    return (
        profiles.withColumn(
            "hour_no", explode(sequence(lit(test_start), lit(test_end)))
        )
        .select("section", "hour_no", forecast.alias("forecast"))
        .join(hourly.filter(hour_no >= test_start), ["section", "hour_no"], "left")
        .select(
            "section",
            timestamp_seconds(hour_no.cast("bigint") * HOUR + start_epoch).alias(
                "hour_start"
            ),
            zeroifnull("requests").alias("actual"),
            "forecast",
        )
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = TRAINING_START,
    weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Train on archived hourly traffic (three weeks by default) and backtest on the next week."""
    return forecast_week(
        archived_requests(spark, data_dir), date.fromisoformat(start), weeks
    )
