"""Group similar sets into families and delta-encode each set against its family's pivot.

The grouping affects only performance, never which links are found.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from accesslens.functions.planning import with_pushdown_barrier
from accesslens.llm.columns import let
from accesslens.operators.joins import HotKeys, salted_join
from accesslens.operators.sequences import with_running_sum
from accesslens.sources.workspace import materialize

# Per-cluster limits on the number of sets and of differences (excluding those of the first set).
CLUSTER_SETS = 512
MAX_CLUSTER_DIFFERENCES = 2**17


def build_families(
    linkable_sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the family members, and the `pivot` of each `family`.

    The pivot contains the shingles found in a majority of members. Each member stores its `added`
    and `removed` shingles, and its shared `prefix`, which starts at offset `prefix_start` of the
    full set. The prefixes of two linked sets always share a shingle.

    Members a and b with pivot p overlap by at least |a & p| + |b & p| - |p|. A member `is_core` if
    it contributes its half of the required overlap, so a family's core members are all linked.
    """
    sets = linkable_sets.withColumn(
        "family", with_pushdown_barrier(_mid_frequency_minhash(col("shared")))
    )
    sets = sets.withColumn("shared", col("shared.shingle"))
    pivots = materialize(_compute_pivots(sets))

    size = col("size")
    pivot_size = F.size("pivot").cast("long")
    min_overlap = ceil(percent * size / 100)
    margin = pivot_size - 2 * F.size("removed")
    members = (
        salted_join(sets, pivots, ["family"], spread_by=["set_id"])
        .withColumn("removed", with_pushdown_barrier(array_except("pivot", "shared")))
        .select(
            "family",
            "set_id",
            "size",
            "copies",
            array_except("shared", "pivot").alias("added"),
            "removed",
            F.slice(
                "shared", 1, (F.size("shared") - min_overlap + 1).cast("int")
            ).alias("prefix"),
            (size - F.size("shared")).alias("prefix_start"),
            col("shared")[0].alias("rarest"),
            ((100 + percent) * margin >= 2 * percent * size).alias("is_core"),
        )
    )
    return materialize(members), pivots


def with_clusters(members: DataFrame) -> DataFrame:
    """Add the `cluster` number and the indexing `unit`: one cluster, or a family's entire core."""
    n_differences = F.size("added") + F.size("removed")
    weight = greatest(n_differences, lit(MAX_CLUSTER_DIFFERENCES // CLUSTER_SETS))
    with_load = with_running_sum(
        members, ["family", "is_core"], ["rarest", "set_id"], weight, "load"
    )
    unit_part = when(col("is_core"), -1).otherwise(col("cluster")).alias("part")
    return (
        with_load.withColumn(
            "cluster", floor((col("load") - 1) / MAX_CLUSTER_DIFFERENCES)
        )
        .withColumn("unit", struct("family", unit_part))
        .drop("load", "rarest")
    )


def pack_clusters(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return one row per cluster, with its `unit`, `cluster` number, `pivot` and `members`."""
    member = struct("set_id", "size", "copies", "added", "removed")
    clusters = materialize(
        members.groupBy("family", "unit", "cluster").agg(
            collect_list(member).alias("members")
        )
    )
    return salted_join(clusters, pivots, ["family"], spread_by=["cluster"]).drop(
        "family"
    )


def compute_core_links(members: DataFrame) -> DataFrame:
    """Return each core set's `n_links` within its core, and the core's lowest ID as `leader`."""
    core_members = members.filter("is_core").select("family", "set_id", "copies")
    core_totals = core_members.groupBy("family").agg(
        F.min("set_id").alias("leader"), F.sum("copies").alias("documents")
    )
    return salted_join(
        core_members, core_totals, ["family"], spread_by=["set_id"]
    ).select("set_id", "leader", (col("documents") - col("copies")).alias("n_links"))


def _mid_frequency_minhash(shared: Column) -> Column:
    """Compute a MinHash over mid-frequency shingles, to exclude rare edits and boilerplate."""

    def compute_minhash(median: Column) -> Column:
        mid_frequency = F.filter(
            shared, lambda x: x["frequency"].between(median / 2, median * 2)
        )
        return array_min(mid_frequency["shingle"])

    return let(shared[shiftright(F.size(shared), 1)]["frequency"], compute_minhash)


def _compute_pivots(sets: DataFrame) -> DataFrame:
    """Compute each family's pivot by majority vote over its members' shingles.

    A pivot always includes the family's key shingle and is at most twice the average member size.
    """
    votes = materialize(
        sets.select("family", explode("shared").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(count("*").alias("votes"))
    )
    family_sizes = votes.filter(col("shingle") == col("family")).select(
        "family", col("votes").alias("members")
    )
    return (
        HotKeys(votes, ["family"])
        .join(votes, family_sizes, spread_by=["shingle"])
        .filter(2 * col("votes") > col("members"))
        .groupBy("family")
        .agg(collect_list("shingle").alias("pivot"))
    )
