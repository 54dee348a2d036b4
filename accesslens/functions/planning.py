"""Helpers for Spark query planning and execution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, monotonically_increasing_id


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a new column's expression so that downstream filters and joins cannot inline it.

    Predicate pushdown copies a column's expression into every pushed filter. Spark does not do
    this for the output of `explode`, and exploding a one-element array leaves the rows unchanged.
    """
    return explode(array(expr))


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, in processing order."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
