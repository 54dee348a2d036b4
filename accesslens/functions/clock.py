"""Request timestamp parsing and UTC date arithmetic.

Hours and days are computed from epoch seconds, so results are independent of the session
time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    try_to_timestamp,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Matches log timestamps such as 4/Mar/2024:9:05:07 -0700, for the years 1900 to 2999.
_TIME_PATTERN = r"^\d\d?/[A-Za-z]{3}/(?:19|2\d)\d\d:\d\d?:\d\d:\d\d [+-]\d{4}\z"
_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"


def request_time(time_raw: Column) -> Column:
    """Parse a log timestamp, returning null if it is malformed or not a valid date and time."""
    return when(
        time_raw.rlike(_TIME_PATTERN), try_to_timestamp(time_raw, lit(_TIME_FORMAT))
    )


def round_down(value: Column | str, step: int) -> Column:
    """Round an integer down (towards negative infinity) to a multiple of `step`."""
    if step <= 0:
        raise ValueError(f"A span of time must be positive, not {step}.")
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(step))


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))
