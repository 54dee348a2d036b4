"""Salted joins for skewed keys and size-checked broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from accesslens.functions.planning import unique_column_name
from accesslens.session import shuffle_partitions
from accesslens.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MIN_ROWS_PER_SHARD = 500
_BYTES_PER_ROW = 64


class HotKeys:
    """Detects keys with more rows than an average shuffle partition and salts them in joins.

    There are fewer hot keys than partitions and only their hashes are stored, so they are safe
    to broadcast. The input is scanned twice and should be materialized. If it is pre-aggregated,
    pass the name of its count column as `weight`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: str | None = None):
        self._keys = list(keys)
        self._shards = None
        row_count = F.sum(weight) if weight else count("*")
        total_rows = rows.agg(row_count).first()[0] or 0
        rows_per_shard = max(
            MIN_ROWS_PER_SHARD, total_rows // shuffle_partitions(rows.sparkSession)
        )
        if total_rows > rows_per_shard:
            num_shards = ceil(row_count / rows_per_shard).cast("int").alias("shards")
            shard_counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).agg(
                num_shards
            )
            hot_keys = materialize(shard_counts.filter(col("shards") > 1))
            self._shards = None if hot_keys.isEmpty() else hot_keys

    def join(
        self,
        skewed_df: DataFrame,
        few: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys in `skewed_df`.

        A hot key's rows in `few` are replicated to each of its shards. The salt is derived from
        the partition ID and the `spread_by` columns, which are stable across task retries.
        """
        if self._shards is None:
            return skewed_df.join(few, self._keys, how)
        salt_col = unique_column_name("shard", skewed_df, few)
        hash_col, count_col = (
            unique_column_name(name, skewed_df, few) for name in ("key_hash", "shards")
        )
        hot_keys = broadcast(self._shards.toDF(hash_col, count_col))
        num_shards = coalesce(count_col, lit(1))

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            joined = rows.join(hot_keys, xxhash64(*self._keys) == col(hash_col), "left")
            return joined.withColumn(salt_col, salt).drop(hash_col, count_col)

        row_salt = pmod(xxhash64(spark_partition_id(), *spread_by), num_shards).cast(
            "int"
        )
        all_salts = explode(sequence(lit(0), num_shards - 1))
        return (
            add_salt(skewed_df, row_salt)
            .join(add_salt(few, all_salts), [*self._keys, salt_col], how)
            .drop(salt_col)
        )


def salted_join(
    skewed_df: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join the materialized `skewed_df` to `few`, salting the hot keys in `skewed_df`."""
    return HotKeys(skewed_df, keys).join(skewed_df, few, how, spread_by)


def lookup_join(
    skewed_df: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if the materialized `few` is small enough, otherwise `salted_join`."""
    if is_broadcastable(few):
        return skewed_df.join(broadcast(few), list(keys), how)
    return salted_join(skewed_df, few, keys, how, spread_by)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough.

    Intended for joins against the full log, where Spark's default 10 MB threshold is too
    conservative. Larger tables are returned unchanged and fall back to a shuffle join.
    """
    return broadcast(table) if is_broadcastable(table) else table


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is at most MAX_BROADCAST_BYTES."""
    row_bytes = sum(
        map(_estimate_variable_bytes, table.schema), lit(_BYTES_PER_ROW).cast("long")
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return lit(0)
    # Scale by 4: a nested number takes eight bytes in a row and at least two characters as JSON.
    return 4 * zeroifnull(octet_length(to_json(field.name)))
