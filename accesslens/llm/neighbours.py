"""Approximate nearest neighbour search by cosine similarity over a hierarchical k-means tree.

Only the tree, which is fitted on a bounded sample, is broadcast. Vectors and queries remain
distributed and are cogrouped into cells within each leaf. Leaves with many vectors or queries are
split into multiple cells to limit skew. Duplicate vectors are pruned to the few that a query could
return.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from accesslens.llm.columns import uniform
from accesslens.llm.kmeans_tree import KMeansTree
from accesslens.operators.joins import lookup_join
from accesslens.operators.ranking import top_per_group
from accesslens.sources.workspace import materialize

# Each row is replicated once per block of the other side, so cells are as large as memory allows.
CELL_VECTORS = 16_384
CELL_QUERIES = 16_384
CELL_COMPONENTS = 2**20
MIN_SAMPLE_PER_LEAF = 8

_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, leaf INT"
_ROUNDING_TOLERANCE = 1e-12
_SCORES_PER_PRODUCT = 2**20
_log = logging.getLogger(__name__)


@dataclass
class VectorIndex:
    """A k-means tree, the indexed `vectors` with their assigned `leaf`, and per-leaf counts."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: dict[int, int]
    dimension: int


def build_index(
    vectors: DataFrame,
    leaf_size: int | None = None,
    branching: int = 8,
    max_sample: int = 20_000,
    seed: int = 0,
) -> VectorIndex:
    """Fit a k-means tree on at most `max_sample` vectors and assign each `embedding` to a leaf.

    Nodes are split down to about `leaf_size` vectors, as far as the sample allows. The default,
    twice the square root of the vector count, balances tree traversal against leaf scan cost.

    Rows are dropped if `vec_id` is null, or the vector is null, all zeros, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    vector that sorts first. Other columns are ignored, and empty input yields an empty index.
    """
    valid_vectors = materialize(_select_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimension, total = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(size("embedding") == dimension)
    sample = _normalise_rows(
        _to_scaled_matrix(
            _sample_vectors(valid_vectors, total, max_sample, seed)["embedding"],
            dimension,
        )
    )
    leaf_size = leaf_size or 2 * math.isqrt(total)
    samples_per_leaf = max(leaf_size * len(sample) / max(total, 1), MIN_SAMPLE_PER_LEAF)
    tree = KMeansTree.fit(sample, samples_per_leaf, branching, seed)

    @arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(_normalise_rows(_to_scaled_matrix(embeddings, dimension)))
        )

    indexed = materialize(valid_vectors.withColumn("leaf", assign_leaf("embedding")))
    return VectorIndex(
        tree, indexed, dict(indexed.groupBy("leaf").count().collect()), dimension
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id`, exact cosine `score`.

    Queries use the same schema and validation rules as indexed rows. A query never matches its own
    `vec_id`. Ties are broken by the smaller id. Each query probes the number of leaves that
    `calibrate_probe_count` estimates for `recall`, or more if they hold fewer than `k` candidates.
    """
    queries = materialize(
        _select_valid_vectors(queries).filter(size("embedding") == index.dimension)
    )
    index = replace(index, vectors=_contenders(index.vectors, k))
    n_probes = calibrate_probe_count(index, queries, k, recall, calibration_queries)
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dimension = index.dimension

    @arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        points = _normalise_rows(_to_scaled_matrix(embeddings, dimension))
        leaves = [
            _select_probe_leaves(tree, leaf_sizes, point, n_probes, k + 1)
            for point in points
        ]
        return pa.array(leaves, pa.list_(pa.int32()))

    routed = materialize(queries.withColumn("leaves", route_queries("embedding")))
    leaf_queries = routed.select("vec_id", "embedding", explode("leaves").alias("leaf"))
    nearest = top_per_group(
        _search_cells(index, leaf_queries, k), ["query_id"], "score", "vec_id", k
    )
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


def calibrate_probe_count(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, sample_size: int
) -> int:
    """Return the number of leaves to probe to reach `recall` on up to `sample_size` queries.

    Ground-truth neighbours come from one brute-force pass over all vectors. The probe count is
    then increased until the probed leaves contain the target fraction of them.
    """
    sample = _sample_vectors(queries, queries.count(), sample_size, seed=1)
    dimension = index.dimension

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(
                sample, pa.table(batch), dimension, k
            ).to_batches()

    scores = index.vectors.mapInArrow(search_brute_force, _SCORES_SCHEMA)
    ground_truth = top_per_group(scores, ["query_id"], "score", "vec_id", k)
    neighbour_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )

    hits_by_rank = Counter()
    points = _normalise_rows(_to_scaled_matrix(sample["embedding"], dimension))
    for query_id, point in zip(sample["vec_id"].to_pylist(), points):
        leaf_ranks = {
            leaf: rank for rank, leaf in enumerate(index.tree.best_bins(point), 1)
        }
        hits_by_rank.update(
            leaf_ranks[leaf] for leaf in neighbour_leaves.get(query_id, [])
        )
    n_probes, hits = 1, hits_by_rank[1]
    while hits < min(recall, 1) * hits_by_rank.total():
        n_probes += 1
        hits += hits_by_rank[n_probes]
    _log.info(
        "Recall %s takes %d of %d leaves", recall, n_probes, len(index.leaf_sizes)
    )
    return n_probes


def _contenders(vectors: DataFrame, k: int) -> DataFrame:
    """Prune duplicate vectors that cannot appear in any query's top `k`.

    Identical vectors always tie, and ties are broken by the smaller id. Only the first `k` + 1 are
    needed: `k` results, plus one in case the query itself is among them.
    """
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    hot_keys = materialize(
        hashed.groupBy("hash").count().filter(col("count") > k + 1).drop("count")
    )
    if hot_keys.isEmpty():
        return vectors
    infrequent, duplicates = (
        lookup_join(hashed, hot_keys, ["hash"], how) for how in ("anti", "semi")
    )
    capped = top_per_group(
        duplicates, ["leaf", "hash", "embedding"], "hash", "vec_id", k + 1
    )
    return infrequent.select(vectors.columns).union(
        materialize(capped.select(vectors.columns))
    )


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    point: np.ndarray,
    min_probes: int,
    vectors: int,
) -> list[int]:
    leaves = []
    for rank, leaf in enumerate(tree.best_bins(point), 1):
        if leaf in leaf_sizes:
            leaves.append(leaf)
            vectors -= leaf_sizes[leaf]
        if rank >= min_probes and vectors <= 0:
            break
    return leaves


def _search_cells(index: VectorIndex, visitors: DataFrame, k: int) -> DataFrame:
    """Partition each leaf into a grid of query blocks by vector blocks and search every cell."""

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        block_size = min(block_size, math.ceil(CELL_COMPONENTS / index.dimension))
        return df.groupBy("leaf").agg(ceil(count("*") / block_size).alias(output_col))

    # Safe to broadcast: with one row per leaf, this is no larger than the tree.
    block_counts = materialize(
        count_blocks(visitors, CELL_QUERIES, "query_block").join(
            count_blocks(index.vectors, CELL_VECTORS, "vector_block"), "leaf"
        )
    )

    def group_by_cell(df: DataFrame, block_col: str, other_block_col: str):
        return (
            df.join(broadcast(block_counts), "leaf")
            .withColumn(block_col, pmod(xxhash64("vec_id"), block_col))
            .withColumn(
                other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
            )
            .groupBy("leaf", "query_block", "vector_block")
        )

    dimension = index.dimension
    return (
        group_by_cell(visitors, "query_block", "vector_block")
        .cogroup(group_by_cell(index.vectors, "vector_block", "query_block"))
        .applyInArrow(
            lambda queries, vectors: _find_top_k_matches(
                queries, vectors, dimension, k
            ),
            _SCORES_SCHEMA,
        )
    )


def _find_top_k_matches(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return the `k` most similar vectors for each query.

    Candidates are selected by matrix multiplication, which may round identical vectors differently,
    so they are rescored pairwise before ties are broken.
    """
    query_matrix, vec_matrix = (
        _to_scaled_matrix(table["embedding"], dimension) for table in (queries, vectors)
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_norms = np.linalg.norm(query_matrix, axis=1)
    vec_norms = np.linalg.norm(vec_matrix, axis=1)
    query_indices, vec_indices, scores = [], [], []
    for i, approx_scores in enumerate(_approximate_cosines(query_matrix, vec_matrix)):
        candidates = np.flatnonzero(vec_ids != query_ids[i])
        if len(candidates) > k:
            candidates = candidates[
                approx_scores[candidates]
                >= np.partition(approx_scores[candidates], -k)[-k] - _ROUNDING_TOLERANCE
            ]
        exact_scores = (vec_matrix[candidates] * query_matrix[i]).sum(axis=1) / (
            vec_norms[candidates] * query_norms[i]
        )
        top_k = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
        query_indices += [i] * len(top_k)
        vec_indices += candidates[top_k].tolist()
        scores += exact_scores[top_k].tolist()
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": vec_ids[vec_indices],
            "score": np.array(scores, float),
            "leaf": vectors["leaf"].to_numpy()[vec_indices],
        }
    )


def _approximate_cosines(
    query_matrix: np.ndarray, vec_matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one row of cosine similarities per query, multiplying in batches to bound memory."""
    query_matrix = _normalise_rows(query_matrix)
    vec_matrix = _normalise_rows(vec_matrix)
    batch_size = math.ceil(_SCORES_PER_PRODUCT / max(len(vec_matrix), 1))
    for start in range(0, len(query_matrix), batch_size):
        yield from query_matrix[start : start + batch_size] @ vec_matrix.T


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    is_finite_nonzero = forall("embedding", is_finite) & exists(
        "embedding", lambda x: x != 0
    )
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(
    vectors: DataFrame, total: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample at most `sample_size` of `total` rows deterministically by hashing `vec_id`."""
    sample_key = uniform(lit(seed), "vec_id")
    sampled = (
        vectors.filter(sample_key * total < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    return sampled.select("vec_id", "embedding").toArrow()


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return float64 rows, scaled exactly by powers of two to keep their squares in range."""
    values = pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dimension)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
