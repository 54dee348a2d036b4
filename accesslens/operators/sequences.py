"""Skew-resistant running sums and previous/next value lookups over ordered rows.

A window partitioned by key sends all of a key's rows to one task, and a single gateway or
unrotated file may account for a third of a table. To avoid this skew, uniformly sampled rows act
as *boundaries* that split each key's rows into consecutive *chunks*. A key gets boundaries in
proportion to its row count, regardless of how its rows cluster, and most keys get none. The
window runs within each chunk, and a small carry table supplies the aggregate of earlier chunks.
Results do not depend on which boundaries are sampled.

These functions scan their input several times, so it should be materialized. Rows within a key
must be uniquely identified by the `order` columns plus any `ties`, which are tiebreaker columns
too wide to include in a boundary.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    last,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.functions.planning import with_pushdown_barrier
from accesslens.session import shuffle_partitions

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 2**17
MIN_ROWS_PER_BOUNDARY = 50


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of `value` within each key, including the current row."""
    chunks = _assign_chunks(rows, keys, order)
    window = _chunk_window(keys, [*order, *ties]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    windowed = _repartition_by_chunk(chunks, keys).withColumn(
        "_within", F.sum(value).over(window)
    )
    return (
        _with_carry(windowed, chunks, keys, F.sum, value)
        .withColumn(name, zeroifnull("_within") + zeroifnull("_carry"))
        .select(*rows.columns, name)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a 64-bit row number within each key, or across the whole table if `keys` is empty."""
    return with_running_sum(rows, keys, order, lit(1), name, ties)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of the same key."""
    chunks = _assign_chunks(rows, keys, order)
    window = _chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    previous_value = last(value, ignorenulls=True).over(window)
    windowed = _repartition_by_chunk(chunks, keys).withColumn("_within", previous_value)
    sortable_value = when(value.isNotNull(), struct(*order, value.alias("_value")))
    return (
        _with_carry(windowed, chunks, keys, F.max, sortable_value)
        .withColumn(name, coalesce("_within", "_carry._value"))
        .select(*rows.columns, name)
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the next non-null `value` within each key. The `order` columns must be integers."""
    reverse_order = {f"_back_{column}": bitwise_not(column) for column in order}
    reversed_rows = rows.withColumns(reverse_order)
    return with_previous(reversed_rows, keys, list(reverse_order), value, name).drop(
        *reverse_order
    )


def with_chunk(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    min_rows_per_boundary: int = MIN_ROWS_PER_BOUNDARY,
) -> DataFrame:
    """Add a non-decreasing chunk index that splits each key's ordered rows into small ranges."""
    chunks = _assign_chunks(rows, keys, order, min_rows_per_boundary)
    return chunks.select(*rows.columns, col("_chunk").alias(name))


def _assign_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_rows_per_boundary: int = MIN_ROWS_PER_BOUNDARY,
) -> DataFrame:
    """Add `_is_split` and `_chunk`, the number of the key's boundaries at or before the row."""
    total_rows = rows.count()
    partitions = shuffle_partitions(rows.sparkSession)
    sample_size = min(
        BOUNDARIES_PER_PARTITION * partitions,
        total_rows // min_rows_per_boundary + 1,
        MAX_BOUNDARIES,
    )
    sort_key = struct(*order)

    # Hash-based sampling keeps boundaries deterministic when recomputed, e.g. after executor loss.
    row_hash = xxhash64(*keys, *order)
    stride = max(1, total_rows // (2 * sample_size))
    sample = (
        rows.filter(pmod(row_hash, lit(stride)) == 0)
        .orderBy(row_hash, *keys, *order)
        .limit(sample_size)
    )
    sorted_boundaries = sort_array(collect_list(sort_key)).alias("_cuts")
    if keys:
        key_hash = xxhash64(*keys).alias("_key_hash")
        # Safe to broadcast: at most MAX_BOUNDARIES boundaries, with each key replaced by its hash.
        boundaries = sample.groupBy(key_hash).agg(sorted_boundaries)
        rows = rows.select("*", key_hash).join(
            broadcast(boundaries), "_key_hash", "left"
        )
    else:
        rows = rows.withColumn("_cuts", sample.agg(sorted_boundaries).scalar())

    # Unroll the binary search so it compiles into the scan stage. The barrier stops Spark from
    # inlining the steps into a later join key, which makes planning exponential in the step count.
    rows = rows.withColumns({"_is_split": col("_cuts").isNotNull(), "_chunk": lit(0)})
    for bit in reversed(range(sample_size.bit_length())):
        candidate = col("_chunk") + 2**bit
        should_advance = get("_cuts", candidate - 1) <= sort_key
        rows = rows.withColumn(
            "_chunk", when(should_advance, candidate).otherwise(col("_chunk"))
        )
    return rows.withColumn("_chunk", with_pushdown_barrier(col("_chunk"))).drop(
        "_cuts", "_key_hash"
    )


def _repartition_by_chunk(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a `_hash` of key and chunk, which is cheap to sort by and never null."""
    chunk_hash = xxhash64(*keys, "_chunk")
    return chunks.repartition(chunk_hash).withColumn("_hash", chunk_hash)


def _chunk_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_hash", *keys, "_chunk").orderBy(*order)


def _with_carry(
    rows: DataFrame,
    chunks: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add `_carry`, the aggregate of `value` over the preceding chunks of the same key.

    Only split keys have a carry. `rows` is already partitioned and sorted by `_hash`, so the join
    shuffles only the carry table. A map keyed by key and chunk resolves hash collisions.
    """
    chunk_key = struct(*keys, "_chunk")
    window = Window.partitionBy(*keys, "_is_split").orderBy("_chunk")
    carry = agg_func(col("_own")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        chunks.filter("_is_split")
        .groupBy(*keys, "_is_split", "_chunk")
        .agg(agg_func(value).alias("_own"))
        .withColumn("_carry", carry)
        .groupBy(xxhash64(*keys, "_chunk").alias("_hash"))
        .agg(
            map_from_entries(collect_list(struct(chunk_key, "_carry"))).alias(
                "_carries"
            )
        )
    )
    joined = rows.join(carries, "_hash", "left")
    return joined.withColumn("_carry", try_element_at("_carries", chunk_key))
