"""Collapse equivalent sets: sets of equal size that differ only in unshared shingles.

These typically come from pages generated from one template. Equivalent sets have the same overlap
with every other set, so only one representative is joined, whether or not they link to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, struct, when, xxhash64, zeroifnull

from accesslens.operators.joins import salted_join


def collapse_equivalent_sets(members: DataFrame) -> DataFrame:
    """Return one representative per equivalence class (`brood`), with the total `copies`."""
    common_cols = [
        any_value(name).alias(name) for name in members.drop("set_id", "copies").columns
    ]
    return members.groupBy(_equivalence_key()).agg(
        F.min("set_id").alias("set_id"), F.sum("copies").alias("copies"), *common_cols
    )


def expand_equivalent_links(
    members: DataFrame, representatives: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return each linked member with its total `n_links` and its representative as `leader`.

    `links` contains partial `n_links` counts from `representatives` to other equivalence classes.
    """
    external_links = links.groupBy("set_id").agg(F.sum("n_links").alias("outside"))
    class_totals = representatives.join(external_links, "set_id", "left").select(
        "brood",
        col("set_id").alias("leader"),
        col("copies").alias("documents"),
        "outside",
    )
    size = col("size")
    n_unshared = col("prefix_start")
    is_linked_within_class = 100 * (size - n_unshared) >= percent * (size + n_unshared)
    n_internal_links = when(is_linked_within_class, col("documents") - col("copies"))
    sets = members.select(
        _equivalence_key(), "set_id", "size", "prefix_start", "copies"
    )
    return (
        salted_join(sets, class_totals, ["brood"], spread_by=["set_id"])
        .withColumn("n_links", zeroifnull("outside") + zeroifnull(n_internal_links))
        .filter(col("n_links") > 0)
        .select("set_id", "leader", "n_links")
    )


def _equivalence_key() -> Column:
    delta_hash = xxhash64("added", "removed").alias("differences")
    return struct("family", "size", delta_hash).alias("brood")
