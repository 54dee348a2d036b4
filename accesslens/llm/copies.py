"""Replicate each row according to a count column, numbering the copies from 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence, sqrt, when

from accesslens.functions.planning import unique_column_name
from accesslens.session import shuffle_partitions


def replicate_rows_locally(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row within its partition. Suitable for small counts."""
    return df.withColumn(index_col, _explode_sequence(count_col, lit(1)))


def replicate_rows_distributed(
    df: DataFrame, count_col: str, index_col: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the same rows as `replicate_rows_locally`, spreading each row's copies across tasks.

    The n copies are split into about sqrt(n) index ranges, which are shuffled and then exploded.
    """
    start_col = unique_column_name("first", df)
    range_size = ceil(sqrt(count_col))
    return (
        df.withColumn(start_col, _explode_sequence(count_col, range_size))
        .repartition(shuffle_partitions(df.sparkSession), *partition_cols, start_col)
        .withColumn(
            index_col,
            explode(
                sequence(start_col, least(col(start_col) + range_size - 1, count_col))
            ),
        )
        .drop(start_col)
    )


def _explode_sequence(stop_col: str, step: Column) -> Column:
    return explode(when(col(stop_col) > 0, sequence(lit(1), stop_col, step)))
