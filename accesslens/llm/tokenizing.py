"""Tokenize batches of texts with the `tokenizers` library, within a single task."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from accesslens.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    split_words,
    unpack_bytes,
)

MAX_CACHE_BYTES = 48 * 2**20
# Each call scans the whole cache, and it takes about this much text to amortize that cost.
TEXT_BYTES_PER_CALL = 8 * 2**20

_WORDS_PER_CALL = 1000
_WHITESPACE_PROBE_TEXT = (
    " It's  a\ttest,\n\nof 12 (words) é\u0301 \u0301x\x0b語\x0cend.\r\n"
)


class BatchTokenizer:
    """Tokenizer that encodes full texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words
    individually. In that case each word is encoded only once, as long as it fits in the cache.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        text_ids, *ids_per_word = self._encode_texts(
            [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
        )
        self.drops_white_space = text_ids == list(chain(*ids_per_word))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        if not self.drops_white_space:
            id_lists = self._encode_texts(texts.to_pylist())
            return np.fromiter(chain(*id_lists), np.uint32), lengths_to_offsets(
                list(map(len, id_lists))
            )
        unique_words, word_indices, offsets = split_words(texts)
        data, byte_offsets = unpack_bytes(
            self._look_up(unique_words.cast(pa.string())).take(word_indices)
        )
        ids = data.view(np.uint32)
        return ids, byte_offsets[offsets] // ids.itemsize

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes. Cache misses are encoded, and cached if they fit."""
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        slots = np.full(len(unique_words), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = unique_words.filter(slots < 0)
        slots[slots < 0] = len(self._ids) + np.arange(len(misses))
        chunks = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.chunked_array([*self._words.chunks, misses]),
                ids,
            )
        return ids.take(slots)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pack_bytes(np.array(encoding.ids, np.uint32), lengths_to_offsets(counts))
