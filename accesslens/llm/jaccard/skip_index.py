"""Generate candidate pairs from an inverted prefix index with positional skipping.

If the first shingle that two sets share is at position i of set r, their overlap is at most
|r| - i. This bounds the size of any set that matches r. The bound is called the position's *reach*
and decreases as the position increases. Each posting list is split into blocks of similarly sized
sets, and each block is sorted by descending reach. A probe skips a block if its header shows that
the sets are too large, and otherwise stops at the first entry with a reach below the probe's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from accesslens.operators.joins import HotKeys
from accesslens.sources.workspace import materialize

BLOCK_ENTRIES = 1024
# Set sizes within a block differ by less than this factor.
SIZE_STEP = 1.05


def find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return unit pairs (`left` <= `right`) that may contain a link, excluding core self-pairs."""
    entries = materialize(_entries(members, percent))
    hot_keys = HotKeys(entries, ["shingle"])
    probes = entries.select(
        "shingle", col("unit").alias("probe"), "size", "largest_partner"
    )
    candidate_units = F.slice("units", 1, _count_at_least(col("reaches"), col("size")))
    return (
        hot_keys.join(probes, _blocks(entries, hot_keys), spread_by=["probe"])
        .filter(col("smallest") <= col("largest_partner"))
        .filter(col("reaches")[0] >= col("size"))
        .select("probe", explode(candidate_units).alias("unit"))
        .filter((col("probe") != col("unit")) | (col("unit.part") >= 0))
        .select(
            least("probe", "unit").alias("left"),
            greatest("probe", "unit").alias("right"),
        )
        .distinct()
    )


def _entries(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per unit and prefix shingle, with the loosest bounds across the unit's sets.

    The larger set of a pair is the probe, so only positions with reach >= set size are indexed.
    """
    size, reach = col("size"), col("reach")
    suffix_length = size - col("prefix_start") - col("index")
    return (
        members.select(
            "unit",
            "size",
            "prefix_start",
            posexplode("prefix").alias("index", "shingle"),
        )
        .withColumn("reach", floor(suffix_length * (100 + percent) / percent) - size)
        .groupBy("shingle", "unit")
        .agg(
            F.min(size).alias("size"),
            F.max(least(size, reach)).alias("largest_partner"),
            F.max(when(reach >= size, reach)).alias("reach"),
        )
    )


def _blocks(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build the index: one row per block with `shingle`, `smallest` size, `units` and `reaches`."""
    postings = entries.filter(col("reach").isNotNull())
    split_counts = (
        postings.groupBy("shingle")
        .agg(ceil(F.count("*") / BLOCK_ENTRIES).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    sorted_entries = sort_array(collect_list(struct("reach", "unit")), asc=False)
    return (
        hot_keys.join(postings, split_counts, "left", ["unit"])
        .groupBy(
            "shingle",
            floor(log(SIZE_STEP, "size")).alias("size_class"),
            pmod(xxhash64("unit"), "pieces").alias("piece"),
        )
        .agg(F.min("size").alias("smallest"), sorted_entries.alias("entries"))
        .select(
            "shingle",
            "smallest",
            col("entries.unit").alias("units"),
            col("entries.reach").alias("reaches"),
        )
    )


def _count_at_least(values: Column, threshold: Column) -> Column:
    """Count the values >= `threshold` by binary search. `values` must be sorted descending."""

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(values, next_count - 1) >= threshold, next_count).otherwise(
            count
        )

    bits = sequence(ceil(log2(F.size(values))).cast("int"), lit(0))
    return aggregate(bits, lit(0), search_step)
