"""Build shingle sets and find the shingles that each set shares with others."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from accesslens.functions.planning import with_pushdown_barrier
from accesslens.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    split_words,
    slice_texts,
)
from accesslens.llm.columns import document_key, text_or_empty
from accesslens.operators.joins import HotKeys, lookup_join
from accesslens.sources.workspace import RollingTable, materialize

# Prefilter sample fraction, as a multiple of a linked set's maximum fraction of unshared shingles.
PREFILTER_MARGIN = 1.6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(width: int, sample_fraction: float) -> Column:
    """Return the shingle set of `text` as a struct of 128-bit `set_id`, `size` and `shingles`.

    `shingles` contains only the hashes that fall into a fixed `sample_fraction` of the hash space.
    """
    hash_threshold = round(sample_fraction * 2**16)

    @arrow_udf("set_id binary, size bigint, shingles array<bigint>")
    def build_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch)
        ):
            sets = _hash_shingle_sets(texts, width)
            samples = [hashes[(hashes & 0xFFFF) < hash_threshold] for hashes in sets]
            fields = {
                "set_id": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
                "shingles": pack_lists(
                    np.concatenate(samples), lengths_to_offsets(list(map(len, samples)))
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_pushdown_barrier(build_shingle_sets(text_or_empty()))


def find_linkable_sets(
    docs: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Materialize the `sets` that share at least `percent` of their shingles with other sets.

    `shared` lists those shingles with their `frequency` among the prefiltered sets, rarest first.
    A shingle unique to one set counts towards its size, but is never part of an intersection.
    """
    temp_tables = RollingTable(), RollingTable()
    candidates = materialize(_prefilter_sets(docs, sets, width, percent))
    texts = docs.select(document_key().alias("document"), "text")
    full_sets = temp_tables[0].store(
        lookup_join(texts, candidates, ["document"])
        .select(shingle_set(width, 1).alias("set"), "copies")
        .select("set.*", "copies")
        .dropDuplicates(["set_id"])
    )
    postings = full_sets.select(
        "set_id", "size", "copies", explode("shingles").alias("shingle")
    )
    frequencies = temp_tables[1].store(
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    linkable_sets = materialize(
        HotKeys(frequencies, ["shingle"], weight="frequency")
        .join(postings, frequencies, spread_by=["set_id"])
        .groupBy("set_id", "size", "copies")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("shared"))
        .filter(F.size("shared").cast("long") * 100 >= percent * col("size"))
    )
    for table in temp_tables:
        table.free()
    return linkable_sets


def _prefilter_sets(
    docs: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the `document` and `copies` of each set that may meet the similarity threshold.

    Each unshared shingle lowers the upper bound on a set's similarity. Sampling about a third of
    the shingles is enough to prune most sets, which avoids shuffling their remaining shingles.
    """
    sample_fraction = min(PREFILTER_MARGIN * (100 - percent) / 100, 1)
    set_hash = xxhash64("set_id").alias("owner")
    unshared_counts = (
        docs.select(shingle_set(width, sample_fraction).alias("set"))
        .select("set.*")
        .select(set_hash, "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )
    return (
        sets.select("*", set_hash)
        .join(unshared_counts, "owner", "left")
        .filter(100 * (col("size") - zeroifnull("unshared")) >= percent * col("size"))
        .select("document", "copies")
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[word_ids]

    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    signed = hashes.view(np.int64)
    return [
        _deduplicate_sorted(signed[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
