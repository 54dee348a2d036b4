"""Tests for the corpus pipeline stages. The credential used here is fake."""

from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from accesslens.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from accesslens.sources.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extras_intact,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df, rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(15)
    texts = {n: generate_text(rng, 80) for n in range(40)}
    texts |= {40: generate_text(rng, 100_000), 41: "kalo mine token=" + "0a" * 10}
    unique_rows = [(n, text, "aa", f"s{n % 2}", len(text)) for n, text in texts.items()]
    duplicate_rows = [
        unique_rows[0],
        (50, texts[1] + " ka", None, None, 0),
        (None, texts[2], None, None, None),
    ]
    non_alpha_rows = [
        (60, None, "aa", None, None),
        (61, "", None, None, 0),
        (62, "1 2", "aa", "s0", 3),
    ]
    extra_columns = "row score lang_pred secrets copy_no size"
    docs = with_extra_columns(
        make_df(spark, unique_rows + duplicate_rows + non_alpha_rows, DOCUMENT_SCHEMA),
        extra_columns,
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
        assert_extras_intact(results[-1], extra_columns)
    _, known_language_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert known_language_df.count() == len(unique_rows + duplicate_rows)
    assert rows(deduplicated_df, "doc_id", "text") == list(texts.items())
    texts[41] = "kalo mine [REDACTED]"
    assert rows(redacted_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in texts.items()
    ]
    assert len(set(rows(mixed_df, "doc_id"))) < mixed_df.count()
    assert rows(encoded_df, "doc_id") == rows(mixed_df, "doc_id")
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert all(
        tokenizer.decode(row.piece_ids) == texts[row.doc_id]
        for row in encoded_df.collect()
    )


def test_language_filter_keeps_all_documents_without_training_labels(spark):
    docs = documents(spark, ["no label"])
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        == docs.collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
