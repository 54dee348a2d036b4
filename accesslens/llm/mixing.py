"""Mixes sources to target weights by Poisson replication, with built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.functions.planning import with_pushdown_barrier, unique_column_name
from accesslens.llm.columns import let, uniform
from accesslens.llm.copies import replicate_rows_distributed, replicate_rows_locally
from accesslens.operators.joins import lookup_join
from accesslens.session import shuffle_partitions
from accesslens.sources.workspace import materialize

# Few tasks read a small source. If it is repeated more often than this, all tasks share the work.
MAX_RATE_IN_PLACE = 32

# Counts further from the mean than this many deviations are rarer than the smallest draw.
_MAX_STD_DEVIATIONS = 10

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeats and thins documents until each `source` has its target share, and shuffles them.

    A document appears a Poisson number of times, with the mean of `source_rates`; `copy_no` counts
    its appearances from 1. The number and the place of each copy depend only on `seed`, `doc_id`,
    `source` and `text`, so a repeated task or another partitioning gives the same sequence. The
    rows come in that sequence, partition after partition, and `shuffle_key` restores it.

    Null is a source like any other, and a null text has no characters. Repeated rows draw alike.
    An empty table stays empty. Other columns pass through, unless a result takes their name.
    """
    key, rate, identity, count = (
        unique_column_name(n, docs) for n in ("key", "rate", "id", "count")
    )
    # A struct matches its like in a join even if the source in it is null.
    source = struct(col("source").alias("source"))
    targets = compute_source_rates(docs, weights, temperature, epochs)
    rates = materialize(targets.select(source, "rate").toDF(key, rate))
    keyed = docs.withColumns(
        {key: source, identity: xxhash64(lit(seed), "doc_id", "source", "text")}
    )
    draw = with_pushdown_barrier(poisson_quantile(col(rate), uniform(identity)))
    counted = lookup_join(keyed, rates, [key], spread_by=[identity]).withColumn(
        count, draw
    )

    is_heavy = col(rate) > MAX_RATE_IN_PLACE
    copies = replicate_rows_locally(counted.filter(~is_heavy), count, "copy_no")
    if not rates.filter(is_heavy).isEmpty():
        heavy = replicate_rows_distributed(
            counted.filter(is_heavy), count, "copy_no", [identity]
        )
        copies = copies.union(heavy)
    copies = copies.withColumn("shuffle_key", uniform(identity, "copy_no"))
    copies = copies.drop(key, rate, identity, count)

    # The keys are uniform, so equal ranges of them are even partitions and need no sampling pass.
    partitions = shuffle_partitions(docs.sparkSession)
    shuffled = copies.repartitionById(
        partitions, (col("shuffle_key") * partitions).cast("int")
    )
    return shuffled.sortWithinPartitions("shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Each `source` with its `size`, its `target_share` and the repetition `rate` that gives it.

    A document's size is its characters plus one for its end. Shares follow `weights`, among the
    sources that exist; an unnamed source gets none. Without weights they follow the sizes to the
    power 1 / `temperature`. The mix is `epochs` times as large as the corpus.
    """
    if not all(
        0 <= number < math.inf for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    if temperature <= 0:
        raise ValueError("The temperature must be positive.")
    size = F.sum(zeroifnull(length("text")) + 1).alias("size")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(docs.groupBy("source").agg(size)).withColumn("weight", weight)
    total_size, total_weight = (
        sources.agg(F.sum(name)).scalar() for name in ("size", "weight")
    )
    share = zeroifnull(try_divide("weight", total_weight))
    return sources.select("source", "size", share.alias("target_share")).withColumn(
        "rate", epochs * col("target_share") * total_size / col("size")
    )


def poisson_quantile(mean: Column, level: Column) -> Column:
    """The smallest count at which the Poisson distribution function exceeds `level`.

    Masses are taken relative to the lowest plausible count and normalised by their sum, because
    exp(-mean) underflows for means above 745.
    """
    margin = _MAX_STD_DEVIATIONS * (sqrt(mean) + 1)
    lowest = greatest(floor(mean - margin), lit(0))

    def walk(bound: Column) -> Column:
        def step(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            return _state(
                state["mass"] * mean / (count + 1),
                total,
                when(total <= bound, count + 1).otherwise(state["quantile"]),
            )

        counts = sequence(lowest, ceil(mean + margin))
        return aggregate(counts, _state(lit(1.0), lit(0.0), lowest), step)

    return let(level * walk(lit(0.0))["total"], lambda bound: walk(bound)["quantile"])


def _state(mass: Column, total: Column, quantile: Column) -> Column:
    return struct(mass.alias("mass"), total.alias("total"), quantile.alias("quantile"))


def _lookup_source_weight(weights: Weights) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    table = map_from_arrays(
        lit(list(named)).cast("array<string>"),
        lit(list(named.values())).cast("array<double>"),
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        zeroifnull(try_element_at(table, "source"))
    )
