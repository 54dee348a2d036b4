"""Tests for the byte CNN and language identification on synthetic languages and held-out data."""

import zlib
from random import Random

import numpy as np
import pytest

from accesslens.llm.byte_cnn import ByteCnn, extract_windows
from accesslens.llm.language import (
    filter_languages,
    identify_languages,
    train_language_model,
)
from accesslens.llm.queries import document_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extras_intact,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
)
from tests.support import make_df, rows

SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "ak ol im en ur", "cc": "жа ло ми не ру"}


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(4)
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 5
    data = [
        (n, generate_text(rng, 60, SYLLABLES[lang]), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (*row, None, None)
        for row in [(None, None, "aa"), (1, "123", "dd"), (2, "ka", None)]
    ]
    return make_df(spark, data + invalid_rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_examples=200, steps=100)


def test_gradients_match_finite_differences():
    network = ByteCnn.fit(
        [b"abcdefgh", b"stuvwxyz"], np.array([0, 1]), filters=2, steps=0, seed=0
    )
    network.banks = [bank.astype(float) for bank in network.banks]
    network.weights, network.bias = network.weights.astype(float), network.bias.astype(
        float
    )
    data = np.random.default_rng(0).integers(0, 256, 300).astype(np.uint8)
    windows = extract_windows(data, np.array([0, 130]), np.array([128, 128]))
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[[0, 1], labels]).mean()

    parameters = [*network.banks, network.weights, network.bias]
    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        parameter[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_identifies_rare_languages_and_scores_full_text(spark, model):
    rng = Random(5)
    texts = [generate_text(rng, 30, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_text(rng, 50_000, SYLLABLES["aa"])
        + generate_text(rng, 150_000, SYLLABLES["bb"])
    )
    predictions = identify_languages(documents(spark, texts), model)
    result = rows(predictions, "doc_id", "lang_pred", "score")
    assert [row[1] for row in result] == ["aa", "bb", "cc", "bb"]
    assert [row[2] for row in result] == pytest.approx([1, 1, 1, 0.75], abs=0.03)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(spark, [None, "", " 12 ?! 😀", "kalo mine ruka", "AKOL IMEN URAK"])
    predictions = rows(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert predictions[:3] == [(n, "und", 0) for n in range(3)]
    assert rows(filter_languages(docs, model), "doc_id") == [(3,), (4,)]
    assert rows(filter_languages(docs, model, ["bb"]), "doc_id") == [(4,)]


def test_training_does_not_depend_on_partitioning(training, model):
    retrained = train_language_model(
        training.repartition(7), max_examples=200, steps=100
    )
    assert retrained.languages == ["aa", "bb", "cc"]
    assert np.array_equal(retrained.network.weights, model.network.weights)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs = with_extra_columns(
        make_documents_df(spark, [(None, "kalo mine")] * 70), "score _fields draw"
    )
    result = identify_languages(docs, model)
    assert len(set(rows(result, "lang_pred", "score"))) == 1
    assert_extras_intact(result, "_fields draw")
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained = train_language_model(documents(spark, []))
    assert set(rows(identify_languages(docs, untrained), "lang_pred", "score")) == {
        ("und", 0)
    }


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    result = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
