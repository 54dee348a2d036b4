"""Expressions that classify HTTP responses by the `status` column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, count, count_if, floor, lit


def is_error() -> Column:
    """Check for status 400 or above, including codes of 600+ that are neither 4xx nor 5xx."""
    return col("status") >= 400


def is_client_error() -> Column:
    """Check for status 400 to 499."""
    return col("status").between(400, 499)


def is_server_error() -> Column:
    """Check for status 500 to 599, also called a *failure*."""
    return col("status").between(500, 599)


def status_class() -> Column:
    """Return the status code class, such as `4xx`."""
    return concat(floor(col("status") / 100).cast("string"), lit("xx"))


def error_count_aggregates() -> list[Column]:
    """Return the aggregate expressions `requests`, `errors`, `errors_4xx` and `errors_5xx`."""
    return [
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        count_if(is_client_error()).alias("errors_4xx"),
        count_if(is_server_error()).alias("errors_5xx"),
    ]
