"""Tests for source mixing with Poisson replication."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from accesslens.llm import mixing
from accesslens.llm.copies import replicate_rows_distributed, replicate_rows_locally
from accesslens.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from accesslens.llm.queries import mixed_documents
from accesslens.operators import joins
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extras_intact,
    assert_runs_no_python,
    documents,
    with_extra_columns,
)
from tests.support import make_df, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    sources = ["web"] * 8100 + ["books"] * 900 + [None] * 100
    return make_df(
        spark,
        [(n, "text", None, s, None) for n, s in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def exact_quantile(mean: float, probability: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_inverse_cdf(spark):
    means = [0.0, 1e-9, 0.3, 1.0, 7.5, 130.0, 800.0, 20_000.0]
    cases = [
        (mean, level) for mean in means for level in (1e-9, 0.1, 0.5, 0.9, 0.999999)
    ]
    df = make_df(spark, cases, "mean DOUBLE, level DOUBLE")
    result = df.select(poisson_quantile(col("mean"), col("level"))).collect()
    assert [row[0] for row in result] == [exact_quantile(*case) for case in cases]


def test_source_shares_match_weights_with_poisson_counts(skewed):
    mixed = mix_sources(skewed, {"web": 2, "books": 1, None: 1, "absent": 9}).collect()
    shares = {
        source: n / 9100 for source, n in Counter(row.source for row in mixed).items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, None: 0.25}, abs=0.02)
    sampled_ids = {row.doc_id for row in mixed if row.source == "web"}
    assert len(sampled_ids) / 8100 == pytest.approx(
        1 - math.exp(-4550 / 8100), abs=0.02
    )
    assert len({(row.doc_id, row.copy_no) for row in mixed}) == len(mixed)


def test_default_shares_are_proportional_to_sqrt_of_source_size(skewed):
    shares = dict(rows(compute_source_rates(skewed), "source", "target_share"))
    assert shares == pytest.approx({"web": 9 / 13, "books": 3 / 13, None: 1 / 13})


def test_output_order_is_shuffled_and_independent_of_query_plan(skewed, monkeypatch):
    mixed = mix_sources(skewed).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "books" for row in mixed[:1300]) == pytest.approx(
        300, abs=50
    )
    assert mix_sources(skewed, seed=1).collect() != mixed
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert mix_sources(skewed.repartition(5)).collect() == mixed


def test_replication_of_one_row_is_distributed_across_tasks(spark):
    df = make_df(
        spark, enumerate([None, 0, 1, 2, 3, 16, 17, 40_000]), "id INT, count BIGINT"
    )
    distributed_df = replicate_rows_distributed(df, "count", "copy_no", ["id"])
    assert rows(distributed_df) == rows(replicate_rows_locally(df, "count", "copy_no"))
    rows_per_task = (
        distributed_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in rows_per_task.collect()) < 10_000


def test_distributed_replication_matches_local_for_heavily_upsampled_source(
    skewed, monkeypatch
):
    docs = with_extra_columns(skewed, "copy_no _first")
    weights = {"web": 1, None: 1}
    distributed_df = mix_sources(docs, weights)
    assert_runs_no_python(get_physical_plan(distributed_df))
    assert get_physical_plan(distributed_df).count(") Exchange") == 2
    monkeypatch.setattr(mixing, "MAX_RATE_IN_PLACE", math.inf)
    assert distributed_df.collect() == mix_sources(docs, weights).collect()


def test_handles_nulls_long_texts_duplicate_rows_and_column_collisions(spark):
    data = [(None,) * 5] * 2 + [
        (1, "", None, None, 0),
        (2, "x" * 1_000_000, None, None, 0),
    ]
    extra_columns = "rate count doc identity source_key size"
    docs = with_extra_columns(
        make_df(spark, data, DOCUMENT_SCHEMA), f"{extra_columns} copy_no"
    )
    mixed_df = mix_sources(docs, epochs=12)
    copy_counts = Counter(doc_id for doc_id, _ in rows(mixed_df, "doc_id", "copy_no"))
    assert set(copy_counts) == {None, 1, 2} and copy_counts[None] % 2 == 0
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    assert_extras_intact(mixed_df.drop("text"), extra_columns)


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(
    spark, skewed
):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(skewed, {}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(skewed, {"web": -1})


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(mixed_documents(spark, sample_dir))
    assert_runs_no_python(plan)
    assert plan.count(") Exchange") == 1
