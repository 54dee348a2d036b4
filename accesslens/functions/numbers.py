"""Exact, overflow-safe arithmetic and sort keys for counts."""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, call_function, col, lit, nullif, struct


def to_wide_decimal(col_name: str) -> Column:
    """Cast a 64-bit integer column to decimal(38,0) so that sums and products stay exact."""
    return col(col_name).cast("decimal(38,0)")


def count_desc_sort_key(count_col: str, key_col: str) -> Column:
    """Build a struct that sorts by `count_col` descending, then by `key_col` ascending.

    Taking its minimum selects a group's highest count with deterministic tie-breaking.
    """
    return struct(bitwise_not(count_col).alias("descending"), key_col, count_col)


def percentage(part_col: str, total_col: str) -> Column:
    """Return 100 * part / total rounded half to even to one decimal, or null if the total is 0.

    Uses integer division because floats cannot distinguish exact ties from nearby values.
    """
    scaled = to_wide_decimal(part_col) * 1000
    divisor = nullif(to_wide_decimal(total_col), lit(0))
    tenths = call_function("div", scaled, divisor)
    twice_remainder = (scaled % divisor) * 2
    rounds_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (tenths % 2 == 1)
    )
    return (tenths + rounds_up.cast("int")) / 10
