"""Tests for tree-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from accesslens.llm import neighbours
from accesslens.llm.neighbours import (
    build_index,
    calibrate_probe_count,
    find_nearest_neighbours,
)
from accesslens.llm.queries import embedding_neighbours
from tests.llm.corpus import read_sample_rows, with_extra_columns
from tests.support import make_df, rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def assert_recall_and_scores(
    result: list[tuple], vectors: dict[int, list[float]]
) -> None:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = []
    for query_id, query in zip(ids[ids % 50 == 0], matrix[ids % 50 == 0]):
        cosines = dict(zip(ids, (matrix * query).sum(axis=1)))
        ranked_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-cosines[vec_id], vec_id)
        )
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in result if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5)
        assert list(neighbour_ids) == [
            vec_id for vec_id in ranked_ids if vec_id in neighbour_ids
        ]
        assert scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbour_ids], abs=1e-14
        )
        hits += [vec_id in neighbour_ids for vec_id in ranked_ids[:5]]
    assert np.mean(hits) >= 0.9


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 100)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 10)
    rng = np.random.default_rng(11)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)]
    points += rng.normal(0, 0.2, points.shape)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(df, 64, max_sample=3000)
    queries = df.filter("vec_id % 50 = 0")
    assert sum(index.leaf_sizes.values()) == 6000
    assert (
        calibrate_probe_count(index, queries, 5, 0.96, 256) < len(index.leaf_sizes) / 4
    )
    assert_recall_and_scores(rows(find_nearest_neighbours(index, queries)), vectors)


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark, monkeypatch):
    searched_ids = []
    original_search_cells = neighbours._search_cells

    def spy_search_cells(index, probes, k):
        searched_ids.extend(rows(index.vectors, "vec_id"))
        return original_search_cells(index, probes, k)

    monkeypatch.setattr(neighbours, "_search_cells", spy_search_cells)
    df = make_df(
        spark,
        [*((n, [1.0, 0.0]) for n in range(3000)), (3000, [0.0, 1.0])],
        VECTOR_SCHEMA,
    )
    index = build_index(df)
    result = find_nearest_neighbours(index, df.filter("vec_id IN (1, 2999, 3000)"), k=2)
    assert sum(index.leaf_sizes.values()) == 3001
    assert searched_ids == [(0,), (1,), (2,), (3000,)]
    assert rows(result) == [
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
        (2999, 1, 0, 1.0),
        (2999, 2, 1, 1.0),
        (3000, 1, 0, 0.0),
        (3000, 2, 1, 0.0),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (1, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    data = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_extra_columns(
        make_df(spark, data, VECTOR_SCHEMA), "leaf score rank query_id"
    )
    result = find_nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(result) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("data", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, data):
    df = make_df(spark, data, VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(df), df).collect() == []


def test_recall_on_sample(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    assert_recall_and_scores(rows(embedding_neighbours(spark, sample_dir)), vectors)
