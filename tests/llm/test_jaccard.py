"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    explode,
    least,
    lit,
    transform,
)

from accesslens.llm.jaccard import families, overlaps, skip_index
from accesslens.llm.jaccard.join import drop_near_duplicates, jaccard_join
from accesslens.llm.jaccard.shingles import shingle_set
from accesslens.llm.queries import near_duplicate_components, read_corpus_table
from accesslens.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_intact,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
    split_words,
)
from tests.support import get_physical_plan, rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    texts: list[str | None], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([components[i], components[j]])
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = rng.choices("xyz", k=rng.randint(0, 2))
    return " ".join(words)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_clusters_chains_and_shared_passages_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(families, "CLUSTER_SETS", 4)
    monkeypatch.setattr(skip_index, "BLOCK_ENTRIES", 2)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = Random(10)
    passage = generate_text(rng, 70)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\nB ", "É", "é"]
    for length in (6, 12, 30, 60, 100, 200, 400):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(40)
        ]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 40))}" for _ in range(120)]
    texts += [make_numbered_words(8 * step, 100) for step in range(30)]
    texts += [generate_text(rng, rng.randint(5, 60), "a") for _ in range(80)]
    rng.shuffle(texts)
    result = jaccard_join(documents(spark, texts), width, percent)
    assert rows(result) == brute_force_clusters(texts, width, percent)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(1000, 104),
        make_numbered_words(1000, 83),
    ]
    texts += [
        make_numbered_words(2000, 94),
        make_numbered_words(2010, 94),
        make_numbered_words(3000, 94),
        make_numbered_words(3011, 94),
    ]
    long_text = make_numbered_words(10_000, 60_000)
    texts += [
        long_text,
        f"{long_text} {make_numbered_words(100_000, 20_000)}",
        f"{make_numbered_words(200_000, 10_000)} {long_text}",
    ]
    result = rows(jaccard_join(documents(spark, texts)))
    assert [row[2] for row in result] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 8]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate cluster pairs verified by each join."""
    counts = []
    original_cluster_pairs = overlaps._cluster_pairs

    def spy_cluster_pairs(*args):
        pairs = original_cluster_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(overlaps, "_cluster_pairs", spy_cluster_pairs)
    return counts


def test_large_near_duplicate_group_needs_no_comparisons(spark, compared):
    variant = least("id", lit(20_000))
    text = concat_ws(" ", variant % 10_000, lit(make_numbered_words(0, 40)), variant)
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    groups = jaccard_join(docs).groupBy("component_id", "n_links").count()
    assert rows(groups) == [(0, 29_999, 30_000)]
    assert compared == [0]


def test_templated_pages_are_compared_once_per_length(spark, compared):
    # All pages share 40 shingles, so two match if they have at most ten unique words combined.
    repeated_ids = array_repeat(col("id"), (col("id") % 10 + 1).cast("int"))
    unique_words = transform(
        repeated_ids, lambda doc_id, pos: concat_ws("-", doc_id, pos)
    )
    text = concat_ws(" ", lit(make_numbered_words(0, 44)), unique_words)
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    assert rows(jaccard_join(docs), "doc_id", "component_id", "n_links") == [
        (n, n if n % 10 == 9 else 0, 3_000 * (9 - n % 10) - (n % 10 < 5))
        for n in range(30_000)
    ]
    assert compared == [1]


def test_deduplication_keeps_one_row_per_component_regardless_of_ids_and_columns(spark):
    a, b, c = (make_numbered_words(start, 50) for start in (0, 100, 200))
    expected = [(None, c), (1, a), (1, b), (5, None), (5, None), (6, ""), (7, "alone")]
    duplicates = [(None, a), (None, c), (1, a), (2, f"{a} more"), (3, b.upper())]
    extra_columns = "size set_id document first count _document _stays shingles"
    result = drop_near_duplicates(
        with_extra_columns(
            make_documents_df(spark, duplicates + expected), extra_columns
        )
    )
    assert rows(result, "doc_id", "text") == expected
    assert_extras_intact(result, extra_columns)


def test_shingle_udf_is_evaluated_once(spark, sample_dir):
    shingle_sets = read_corpus_table(spark, sample_dir, "documents").select(
        shingle_set(5, 1).alias("set")
    )
    postings = shingle_sets.select("set.*").select("set_id", explode("shingles"))
    assert get_physical_plan(postings).count(") ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    assert rows(near_duplicate_components(spark, sample_dir)) == [
        (docs[index]["doc_id"], size, docs[root_index]["doc_id"], degree)
        for index, size, root_index, degree in brute_force_clusters(
            [doc["text"] for doc in docs]
        )
    ]
