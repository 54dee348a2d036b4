"""Tests for subword tokenization: round trips and parity with exhaustive search and SentencePiece."""

import struct
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from accesslens.llm import pieces
from accesslens.llm.double_array import DoubleArrayTrie
from accesslens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from accesslens.llm.queries import PIECE_MODEL, document_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_intact,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
)
from tests.support import make_df, rows

hypothesis_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


def unigram_model_file(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback and no normalisation to protobuf."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [encode_piece(piece, score, 1) for piece, score in scores.items()]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x18\x01\x20\x00")
    )


@hypothesis_settings
@given(st.sets(st.text("abé\x00", min_size=1, max_size=4)), st.text("abcé\x00"))
def test_trie_finds_every_key_at_every_position(keys, text):
    values = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode() + b"\xff"
    matches = DoubleArrayTrie.build(values).matches(np.frombuffer(data, np.uint8))
    actual = {
        (pos, n, value)
        for n, hits in enumerate(matches, 1)
        for pos, value in zip(*hits)
    }
    assert actual == {
        (pos, len(key), value)
        for key, value in values.items()
        for pos in range(len(data))
        if data.startswith(key, pos)
    }


@hypothesis_settings
@given(st.lists(st.text() | st.text("theinra é▁1\n"), min_size=1, max_size=4))
def test_segmentations_are_optimal_and_round_trip(model, texts):
    best_score = best_score_under(
        tuple(model.spellings.to_pylist()), tuple(model.scores)
    )
    encoded = model.encode(pa.array(texts))
    assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]
    for text, ids in zip(texts, encoded.to_pylist()):
        assert model.scores[ids].sum() == pytest.approx(
            best_score(f" {text}".encode()) if text else 0
        )


@cache
def best_score_under(spellings: tuple[bytes, ...], scores: tuple[float, ...]):
    piece_scores = dict(sorted(zip(spellings, scores)))

    @cache
    def best_score(data: bytes) -> float:
        prefixes = [
            data[:n] for n in range(1, len(data) + 1) if data[:n] in piece_scores
        ]
        return max(
            (
                piece_scores[prefix] + best_score(data[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    return best_score


def test_unigram_model_ids_match_sentencepiece(tmp_path):
    rng = Random(6)
    vocab = "▁ k a l o m i ka lo mi ▁ka ▁lo alo omi kalo ▁mika é i▁k".split()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        unigram_model_file({piece: rng.uniform(-9, -2) for piece in vocab})
    )
    texts = [generate_text(rng, 8, "ka lo mi é ü 漢") for _ in range(200)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel.load(str(path)).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("block_bytes", [1, 7, 500])
def test_long_segment_encoding_is_independent_of_block_size(
    model, monkeypatch, block_bytes
):
    unbroken_text = "".join(Random(8).choices("acgt", k=900))
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[1:],
            unbroken_text,
            "a" * 333,
            " " * 250,
            "-" * 99 + " end",
            "漢字語" * 40,
        ]
    )
    expected = model.encode(texts)
    monkeypatch.setattr(pieces, "SHORT_SEGMENT_BYTES", 3)
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block_bytes)
    assert model.encode(texts) == expected


def test_lattice_size_is_bounded_for_text_without_breaks(model, monkeypatch):
    input_lengths = []
    original_matches = DoubleArrayTrie.matches

    def spy_matches(trie: DoubleArrayTrie, data: np.ndarray):
        input_lengths.append(len(data))
        return original_matches(trie, data)

    monkeypatch.setattr(DoubleArrayTrie, "matches", spy_matches)
    unbroken_text = "".join(Random(9).choices("acgt", k=500_000))
    assert model.decode(model.encode(pa.array([unbroken_text]))).to_pylist() == [
        unbroken_text.encode()
    ]
    assert max(input_lengths) < 2 * pieces.BLOCK_BYTES


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(7), 600_000),
        "a" * 20_000,
        "漢字" * 50_000,
    ]
    encoded_df = encode_pieces(documents(spark, texts), model).drop("text")
    decoded = rows(decode_pieces(encoded_df, model), "doc_id", "text")
    assert decoded == [(doc_id, text or "") for doc_id, text in enumerate(texts)]


def test_decode_handles_invalid_ids(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [None, [], [1, 2], [None, -1, 0, 10**6, lead_byte_id]]
    df = make_df(spark, enumerate(id_lists), "n INT, piece_ids ARRAY<INT>")
    decoded = rows(decode_pieces(df, model), "n", "text")
    assert decoded == [(0, ""), (1, ""), (2, ""), (3, "\ufffd" * len(id_lists[3]))]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs = with_extra_columns(
        make_documents_df(spark, [(None, None)] * 2), "piece_ids _fields"
    )
    assert (
        rows(encode_pieces(docs, model, True), "piece_ids", "round_trip")
        == [([], True)] * 2
    )
    assert_extras_intact(encode_pieces(docs, model), "_fields")
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_sentencepiece_decodes_sample_ids_to_original_text(spark, sample_dir):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    result = document_pieces(spark, sample_dir).collect()
    assert all(row.round_trip for row in result)
    assert {row.doc_id: tokenizer.decode(row.piece_ids) for row in result} == {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
