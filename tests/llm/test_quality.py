"""Tests for quality rules against a pure-Python reference implementation."""

from collections import Counter
from random import Random

from accesslens.llm.quality import QualityRule, apply_quality_rules
from accesslens.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_intact,
    assert_runs_no_python,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
    split_words,
)
from tests.support import get_physical_plan, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a\n\n \n \na\na\r\na \n#*$%&|<>",
        "a " * 200_000,
    ]
    texts += [generate_text(rng, length, "a b") for length in (20, 300, 2000)]
    texts += ["".join(rng.choices("ab \n", k=400)), generate_text(rng, 200_000)]
    result = apply_quality_rules(documents(spark, texts))
    assert rows(result, "doc_id", *COUNT_COLUMNS) == [
        (n, *expected_counts(t)) for n, t in enumerate(texts)
    ]


def test_each_rule_at_its_threshold(spark):
    def make_text(word_count: int) -> str:
        return " ".join(f"w{n}" if n % 2 else "the" for n in range(word_count))

    ngram = "p1 p2 p3 p4 p5 "
    cases = {
        make_text(10): [],
        make_text(9): ["n_words"],
        ngram * 2 + make_text(40): [],
        ngram * 2 + make_text(39): ["repeat_word_ratio"],
        "#" + make_text(10): [],
        "##" + make_text(10): ["symbol_ratio"],
        make_text(49).upper(): [],
        make_text(50).upper(): ["stop_word_ratio"],
        "x" * 200 + make_text(10): ["mean_word_length"],
        make_text(60).replace(" ", "\n"): ["dup_line_char_ratio", "words_per_line"],
        "no no no no " + make_text(6): [],
        "no no no no no " + make_text(5): ["stutter_ratio"],
        "thirteen char\n" * 2 + make_text(10) + "-more": [],
        "thirteen char\n" * 2 + make_text(10) + "more": ["dup_line_char_ratio"],
    }
    result = apply_quality_rules(documents(spark, cases)).collect()
    assert {row.text: row.broken for row in result} == cases
    assert all(row.kept == (not row.broken) for row in result)


def test_custom_rules_and_stop_words(spark):
    docs = documents(spark, ["och en", "the end"])
    result = apply_quality_rules(
        docs, [QualityRule("stop_word_ratio", low=0.5)], stop_words={"och"}
    )
    assert rows(result.filter("kept"), "text") == [("och en",)]
    assert apply_quality_rules(docs, []).filter("kept").count() == 2


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        make_documents_df(spark, [(None, "a b")] * 2), "kept N_WORDS _fields a.b"
    )
    assert (
        rows(apply_quality_rules(docs), "doc_id", "n_words", "kept")
        == [(None, 2, False)] * 2
    )
    assert_extras_intact(apply_quality_rules(docs), "_fields a.b")
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_counts_match_reference_and_predictions_agree_with_labels(
    spark, sample_dir
):
    result = document_quality(spark, sample_dir)
    counts_by_id = {
        doc["doc_id"]: expected_counts(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assert rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == [
        (doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        for doc_id, counts in sorted(counts_by_id.items())
    ]
    predictions = dict(rows(result.filter("NOT base_failed"), "doc_id", "kept"))
    labels = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert sum(
        predictions[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.98 * len(labels)


def test_plan_is_single_scan_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(document_quality(spark, sample_dir).filter("kept"))
    assert_runs_no_python(plan)
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all(") <= 2
