"""Tests that token files match full-text encoding by the tokenizers library."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from accesslens.llm import token_files, tokenizing
from accesslens.llm.queries import (
    WORD_TOKENIZER,
    stored_token_ids,
    resolve_tokenizer_path,
)
from accesslens.llm.token_files import (
    TokenFile,
    read_token_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
)
from tests.support import rows


def expected_documents(tokenizer_name: str, pairs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    offset = 0
    expected = []
    for doc_id, text in pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return expected


@pytest.fixture(scope="module")
def tokenizers():
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return reference, tokenizing.BatchTokenizer(reference.to_str())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text() | st.text("aA's.1 \n\t\u0301\u00a0Σ<|>"))
def test_cached_encoding_matches_full_text_encoding(tokenizers, text):
    reference, cached = tokenizers
    assert cached.drops_white_space
    ids, _ = cached.encode(pa.array([text]))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_long_and_duplicate_documents_round_trip_in_order(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 700)
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(8), 50_000),
        *(generate_text(Random(n), n) for n in range(60)),
    ]
    pairs = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = with_extra_columns(
        make_documents_df(spark, reversed(pairs)), "shard start ids"
    )
    output_dir = str(tmp_path / "a b")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(name), 1, sequence_length=7
    )
    assert rows(read_token_documents(spark, output_dir)) == expected_documents(
        name, pairs
    )


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 48)
    pairs = [(0, generate_text(Random(9), 100))]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    (shard,) = write_token_files(
        make_documents_df(spark, pairs), str(tmp_path), tokenizer_path, 1, 16
    ).collect()

    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(str(tmp_path / shard.file))
    sequences = [token_file[index] for index in range(len(token_file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(token_file) == shard.n_sequences
    assert all(
        len(ids) == len(mask) == 16 and not ids.flags.owndata for ids, mask in sequences
    )
    unpadded_ids = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert (
        unpadded_ids.astype("<u4").tobytes()
        == expected_documents(WORD_TOKENIZER, pairs)[0][3]
    )


def test_orphan_files_are_ignored_and_output_is_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, ["a"]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    write_token_files(*args)
    (tmp_path / "shard-000000-lost.arrows").write_bytes(b"made-up half of a file")
    assert rows(read_token_documents(spark, str(tmp_path)), "doc_id", "n_tokens") == [
        (0, 2)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_documents(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    pairs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(WORD_TOKENIZER, pairs)
    ]
    assert rows(stored_token_ids(spark, sample_dir)) == expected
