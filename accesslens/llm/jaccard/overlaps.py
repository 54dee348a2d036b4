"""Verify candidate cluster pairs, deriving each set's overlaps from those of its pivot."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from accesslens.operators.joins import HotKeys, salted_join
from accesslens.sources.workspace import materialize

_LINKS_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "leader": pa.binary(), "n_links": pa.int64()}
)
_SHINGLES_PER_PRODUCT = 2048
_ROWS_PER_BATCH = 10_000


def verify_candidate_links(
    candidates: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Count the links in every cluster pair of the candidate unit pairs.

    Each cluster pair yields one row per linked set, with its `n_links` to documents in the other
    cluster and a `leader`, the smallest `set_id` in its connected component within that pair.
    Both inputs must be materialized.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_rows = []
        for batch in batches:
            for left, right, is_self_pair in zip(*batch.columns):
                link_rows += _compute_cluster_links(
                    _Cluster.of(left), _Cluster.of(right), is_self_pair.as_py(), percent
                )
                if len(link_rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(link_rows, _LINKS_SCHEMA)
                    link_rows = []
        yield pa.RecordBatch.from_pylist(link_rows, _LINKS_SCHEMA)

    cluster_key = struct("unit", "cluster")
    pairs = _cluster_pairs(candidates, clusters.select("unit", cluster_key))
    enriched_pairs = pairs
    for side, other in (("left", "right"), ("right", "left")):
        payloads = clusters.select(cluster_key, struct("pivot", "members")).toDF(
            side, f"{side}_sets"
        )
        enriched_pairs = HotKeys(pairs, [side]).join(
            enriched_pairs, payloads, spread_by=[other]
        )
    is_self_pair = (col("left") == col("right")).alias("is_same")
    return enriched_pairs.select("left_sets", "right_sets", is_self_pair).mapInArrow(
        verify_batches, "set_id binary, leader binary, n_links bigint"
    )


def _cluster_pairs(unit_pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Expand unit pairs into cluster pairs. `names` maps each unit to its cluster keys."""
    pairs = unit_pairs
    for side, other in (("left", "right"), ("right", "left")):
        expanded = salted_join(
            pairs, names.toDF(side, "name"), [side], spread_by=[other]
        )
        pairs = materialize(expanded.select(other, col("name").alias(side)))
    return pairs


@dataclass
class _Cluster:
    """Sets delta-encoded against a pivot.

    Set `owners[i]` adds `shingles[i]` if `signs[i]` is 1, and removes it if `signs[i]` is -1.
    """

    pivot: np.ndarray
    set_ids: list[bytes]
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Cluster":
        set_ids, sizes, copies, added, removed = row["members"].values.flatten()
        shingles = [delta.flatten().to_numpy() for delta in (added, removed)]
        return cls(
            row["pivot"].values.to_numpy(),
            set_ids.to_pylist(),
            sizes.to_numpy(),
            copies.to_numpy(),
            np.concatenate(shingles),
            np.concatenate(
                [delta.value_parent_indices().to_numpy() for delta in (added, removed)]
            ),
            np.repeat([1, -1], list(map(len, shingles))),
        )

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `shingles`, minus the pivot's overlap with them."""
        mask = np.isin(self.shingles, shingles)
        return np.bincount(self.owners[mask], self.signs[mask], len(self.sizes))

    def differences(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return the signs as a matrix with one row per set and one column per given shingle."""
        columns = np.searchsorted(sorted_shingles, self.shingles)
        mask = sorted_shingles.take(columns, mode="clip") == self.shingles
        matrix = np.zeros((len(self.sizes), len(sorted_shingles)), np.float32)
        matrix[self.owners[mask], columns[mask]] = self.signs[mask]
        return matrix


def _compute_overlaps(left: _Cluster, right: _Cluster) -> np.ndarray:
    """Compute pairwise overlaps by intersecting only the pivots in full and applying the deltas."""
    pivot_overlap = len(np.intersect1d(left.pivot, right.pivot, assume_unique=True))
    left_pivot_overlaps = pivot_overlap + right.gains(left.pivot)
    overlaps = np.add.outer(left.gains(right.pivot), left_pivot_overlaps, dtype=float)
    common_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        shingles = common_shingles[start : start + _SHINGLES_PER_PRODUCT]
        overlaps += left.differences(shingles) @ right.differences(shingles).T
    return overlaps


def _compute_cluster_links(
    left: _Cluster, right: _Cluster, is_self_pair: bool, percent: int
) -> list[dict]:
    overlaps = _compute_overlaps(left, right)
    adjacency = 100 * overlaps >= percent * (
        np.add.outer(left.sizes, right.sizes) - overlaps
    )
    if is_self_pair:
        np.fill_diagonal(adjacency, False)
        set_ids, link_counts = left.set_ids, adjacency @ right.copies
    else:
        set_ids = left.set_ids + right.set_ids
        link_counts = np.concatenate(
            [adjacency @ right.copies, left.copies @ adjacency]
        )
    rows, columns = np.nonzero(adjacency)
    labels = _label_components(
        len(set_ids), rows, columns + len(set_ids) - len(right.set_ids)
    ).tolist()
    leaders = {
        label: set_id for set_id, label in sorted(zip(set_ids, labels), reverse=True)
    }
    return [
        {"set_id": set_id, "leader": leaders[label], "n_links": n_links}
        for set_id, label, n_links in zip(set_ids, labels, link_counts.tolist())
        if n_links
    ]


def _label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while np.any(labels[sources] != labels[targets]):
        np.minimum.at(labels, sources, labels[targets])
        np.minimum.at(labels, targets, labels[sources])
        labels = labels[labels]
    return labels
