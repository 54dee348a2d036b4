"""Graph algorithms as iterative joins. Edges have `src` and `dst` columns, and nodes have `node`.

Intermediate results are materialized to truncate lineage and survive executor loss. Only counts
and convergence statistics are collected to the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.operators.joins import HotKeys, salted_join
from accesslens.sources.workspace import RollingTable, materialize

STEPS_PER_JOB = 6


class ShardedEdges:
    """Materialized edges for repeated joins on `src`, with high-degree nodes sharded for skew."""

    def __init__(self, edges: DataFrame):
        # Spark would infer this filter for only some joins, then shuffle the edges per variant.
        self.edges = edges.filter(col("src").isNotNull() & col("dst").isNotNull())
        self._hubs = HotKeys(self.edges, ["src"])

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of `nodes`, joined with the source node's other columns."""
        return self._hubs.join(
            self.edges, nodes.withColumnRenamed("node", "src"), "inner", ["dst"]
        )


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Compute the PageRank (`share`) of each `node`, within a relative tolerance.

    With probability `damping`, the random walk follows an edge chosen by `weight`. Otherwise, and
    always from a dangling node, it teleports to a random node. Both inputs are read twice, so pass
    materialized tables.

    The ranks are proportional to the solution of visits = 1 + inflow(visits). If an iteration
    changes all nodes by nearly the same amount, only the scale is still wrong, and the range of the
    deltas bounds the relative error of every node. The scale is corrected between jobs.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = salted_join(edges, out_weights, ["src"], spread_by=["dst"]).select(
        "src", "dst", (damping * col("weight") / col("out_weight")).alias("chance")
    )
    # A self-loop with a null probability retains each node and its previous value per iteration.
    self_loops = nodes.select(col("node").alias("src"), col("node").alias("dst"))
    edges_table = RollingTable()
    visits_table = RollingTable()
    graph = ShardedEdges(
        edges_table.store(transitions.unionByName(self_loops, allowMissingColumns=True))
    )

    visits = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    update_exprs = [
        (1 + zeroifnull(F.sum(col("visits") * col("chance")))).alias("visits"),
        F.max(when(col("chance").isNull(), col("visits"))).alias("previous"),
    ]
    delta = col("visits") - col("previous")
    while True:
        for _ in range(STEPS_PER_JOB):
            contributions = graph.leaving(visits.select("node", "visits"))
            visits = contributions.groupBy(col("dst").alias("node")).agg(*update_exprs)
        visits = visits_table.store(visits)
        delta_range, mean_delta, total = visits.agg(
            F.max(delta) - F.min(delta), avg(delta), F.sum("previous")
        ).first()
        if total is None or delta_range <= tolerance * (1 - mean_delta):
            edges_table.free()
            return visits.select("node", (col("previous") / lit(total)).alias("share"))
        visits = visits.withColumn("visits", 1 + (col("visits") - 1) / (1 - mean_delta))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with its `component`, a member node's id.

    In each iteration, every node merges into the lowest-ranked of itself and its neighbours. Odd
    iterations rank by a fresh hash. This shrinks every component by a constant factor on average,
    so even a long chain takes a logarithmic number of iterations (randomised contraction;
    Boegeholz, Brand and Todor, 2020). Even iterations rank by node id, which contracts a star
    centred on its smallest node in one step.
    """
    edges_table = RollingTable()
    edges = edges_table.store(_to_undirected(edges))
    contractions = []
    while not edges.isEmpty():
        table = RollingTable()
        mapping = table.store(_find_min_rank_neighbours(edges, len(contractions)))
        contractions.append((table, mapping))
        relabelled = edges
        for endpoint, other in (("src", "dst"), ("dst", "src")):
            labels = mapping.toDF(endpoint, f"new_{endpoint}")
            relabelled = HotKeys(edges, [endpoint]).join(
                relabelled, labels, spread_by=[other]
            )
        edges = edges_table.store(
            _to_undirected(relabelled.select("new_src", "new_dst").toDF("src", "dst"))
        )
    if not contractions:
        return edges.toDF("node", "component")
    edges_table.free()

    result_table, components = contractions.pop()
    for table, mapping in reversed(contractions):
        final_labels = components.toDF("component", "final")
        joined = salted_join(mapping, final_labels, ["component"], "left", ["node"])
        components = result_table.store(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
        table.free()
    return components


def _find_min_rank_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-ranked of itself and its neighbours."""

    def rank(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration % 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    return (
        edges.withColumn("node", explode(array("src", "dst")))
        .groupBy("node")
        .agg(F.min(least(rank("src"), rank("dst")))["node"].alias("component"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def find_shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """Return each other `node` reachable from `origin`, its minimum `hops` and predecessor `via`.

    Among equally near predecessors, `via` is the first in sort order. The search is breadth-first
    with no depth limit. Each job advances the frontier by several levels, then prunes the edges
    into visited nodes, so later jobs process progressively less data.
    """
    # A self-loop carries a node's route from one level to the next.
    with_self_loops = edges.select(explode(array("src", "dst")).alias("src"), "dst")
    edges_table = RollingTable()
    graph = ShardedEdges(
        edges_table.store(with_self_loops.filter(col("dst") != origin).distinct())
    )
    is_self_loop = col("src") == col("dst")
    extended_route = struct((col("hops") + 1).alias("hops"), col("src").alias("via"))
    best_route = F.min(
        when(is_self_loop, struct("hops", "via")).otherwise(extended_route)
    ).alias("route")

    level, settled = 1, []
    routes = graph.edges.filter(col("src") == origin).select(
        col("dst").alias("node"), lit(level).alias("hops"), col("src").alias("via")
    )
    while True:
        for _ in range(STEPS_PER_JOB):
            candidates = graph.leaving(routes).groupBy(col("dst").alias("node"))
            routes = candidates.agg(best_route).select("node", "route.*")
        level += STEPS_PER_JOB
        visited = materialize(routes)
        settled.append(visited.filter(col("hops") < level))
        routes = visited.filter(col("hops") == level)
        if routes.isEmpty():
            edges_table.free()
            return reduce(DataFrame.unionByName, settled)
        dst_hops = visited.select(col("node").alias("dst"), "hops")
        joined = salted_join(graph.edges, dst_hops, ["dst"], "left", ["src"])
        remaining_edges = joined.filter(col("hops").isNull() | is_self_loop).select(
            "src", "dst"
        )
        graph = ShardedEdges(edges_table.store(remaining_edges))
