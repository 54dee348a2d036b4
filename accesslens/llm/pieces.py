"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of the pieces."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from accesslens.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    slice_by_size,
    slice_texts,
    unpack_bytes,
)
from accesslens.llm.columns import text_or_empty, with_struct_fields
from accesslens.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "▁"
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
# Longer segments, such as DNA sequences or runs of dashes, are encoded individually in blocks.
SHORT_SEGMENT_BYTES = 4096
BLOCK_BYTES = 2**14

_ID_LIST_TYPE = pa.list_(pa.int32())
_REPLACEMENT_BYTES = "\ufffd".encode()
_INVALID_UTF8_BYTE = 0xFF


@dataclass
class PieceModel:
    """A piece vocabulary with log scores. Its size depends on the model file, not the corpus.

    The trie stores space markers as plain spaces. A literal marker in the input is therefore
    encoded with byte fallback and survives a round trip.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    joinable: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load the vocabulary of a SentencePiece model, which must support byte fallback.

        Unigram scores are used unchanged. BPE scores are only ranks, so they are converted to log
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback.")
        piece_bytes = [
            _piece_to_bytes(processor, piece) for piece in range(len(processor))
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]

        # The last score is the "no piece" sentinel. UTF-8 continuation bytes have no fallback cost.
        scores = np.full(len(processor) + 1, -np.inf)
        scores[normal_ids] = _log_scores(
            np.array([processor.get_score(piece) for piece in normal_ids])
        )
        scores[byte_ids] = scores[normal_ids].min() - FALLBACK_PENALTY
        scores[byte_ids[0x80:0xC0]] = 0

        joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for p in normal_ids for pair in zip(piece_bytes[p], piece_bytes[p][1:])
        }:
            joinable[pair] = True
        return cls(
            DoubleArrayTrie.build({piece_bytes[piece]: piece for piece in normal_ids}),
            scores,
            np.array(byte_ids, np.int32),
            pa.array([*piece_bytes, _REPLACEMENT_BYTES], pa.large_binary()),
            joinable,
            (
                " "
                if processor.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
                else ""
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids of the highest-scoring segmentation of each text.

        A byte pair that occurs in no piece is always a token boundary. Texts are split at these
        boundaries, mostly into words, and each distinct segment is encoded only once.
        """
        prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
        data, offsets = unpack_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_bytes(data, boundaries).dictionary_encode()
        encoded = self._solve(segments.dictionary).take(segments.indices)
        id_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        return pack_lists(
            encoded.flatten(), id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = unpack_bytes(self.spellings.take(ids))
        texts = pack_bytes(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts).cast(
            pa.binary()
        )

    def _solve(self, segments: pa.Array) -> pa.Array:
        """Return each segment's optimal piece ids. Both Viterbi variants give identical results."""
        is_long = pc.binary_length(segments).to_numpy() > SHORT_SEGMENT_BYTES
        short_segments = segments.filter(~is_long)
        encoded = [pa.array([], _ID_LIST_TYPE)]
        encoded += [
            self._viterbi_together(short_segments[chunk])
            for chunk in slice_texts(short_segments)
        ]
        encoded += [
            self._viterbi_alone(segment) for segment in segments.filter(is_long)
        ]
        indices = (
            np.where(
                is_long, len(short_segments) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _viterbi_together(self, segments: pa.Array) -> pa.Array:
        """Run vectorised Viterbi on a batch, with one iteration per byte of its longest segment."""
        data, offsets = unpack_bytes(segments)
        data = np.insert(data, offsets[1:], _INVALID_UTF8_BYTE)
        offsets = offsets + np.arange(len(offsets))
        lattice = self._lattice(data)
        best_scores = np.zeros(len(data))
        lengths = np.zeros(len(data), np.int32)

        starts = offsets[:-1]
        positions = offsets[1:] - 2
        suffix_length = 0
        while len(positions):
            suffix_length += 1
            pieces = lattice[:suffix_length, positions]
            suffix_scores = best_scores[
                positions + np.arange(1, len(pieces) + 1)[:, None]
            ]
            path_scores = self.scores[pieces] + suffix_scores
            best_scores[positions], lengths[positions] = (
                path_scores.max(axis=0),
                path_scores.argmax(axis=0) + 1,
            )
            is_active = positions > starts
            starts = starts[is_active]
            positions = positions[is_active] - 1

        on_path = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions + lengths[positions]
            positions = positions[lengths[positions] > 0]
        path = np.flatnonzero(on_path)
        return pack_lists(
            lattice[lengths[path] - 1, path], np.searchsorted(path, offsets)
        )

    def _viterbi_alone(self, segment: pa.Scalar) -> pa.Array:
        """Run Viterbi backwards over one segment, building the lattice one block at a time."""
        data = np.frombuffer(segment.as_buffer(), np.uint8)
        piece_lengths = pc.binary_length(self.spellings).to_numpy().astype(np.int32)
        max_length = int(piece_lengths.max())
        best_pieces = np.empty(len(data), np.int32)
        best_scores = [0.0]
        for start in reversed(range(0, len(data), BLOCK_BYTES)):
            size = min(BLOCK_BYTES, len(data) - start)
            block_with_lookahead = np.append(
                data[start : start + size + max_length], np.uint8(_INVALID_UTF8_BYTE)
            )
            lattice = self._lattice(block_with_lookahead).T[:size]
            positions, rows = np.nonzero(lattice >= 0)
            pieces = lattice[positions, rows]
            edges = positions, positions + rows + 1, pieces, self.scores[pieces]
            best_scores = [-math.inf] * size + best_scores[:max_length]
            block_pieces = [0] * size
            for position, end, piece, score in zip(
                *(column[::-1].tolist() for column in edges)
            ):
                if (path_score := score + best_scores[end]) >= best_scores[position]:
                    best_scores[position], block_pieces[position] = path_score, piece
            best_pieces[start : start + size] = block_pieces

        lengths = memoryview(piece_lengths[best_pieces])
        on_path = np.zeros(len(data), bool)
        position = 0
        while position < len(data):
            on_path[position] = True
            position += lengths[position]
        return pa.array([best_pieces[on_path]], _ID_LIST_TYPE)

    def _lattice(self, data: np.ndarray) -> np.ndarray:
        """Build a lattice where [n - 1, p] is the id of the n-byte piece starting at p, or -1."""
        matches = list(self.trie.matches(data))
        lattice = np.full((max(len(matches), 1), len(data)), -1, np.int32)
        lattice[0] = self.byte_ids[data]
        for row, (starts, pieces) in zip(lattice, matches):
            row[starts] = pieces
        return lattice


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add `piece_ids`, the most likely segmentation of the full `text`, without normalisation.

    If `verify` is set, also add `round_trip`, which is true if the ids decode to the original text.
    Null and empty texts yield no ids. Ties are broken in favour of the shorter first piece. No
    shuffle is required. Duplicate rows get identical ids, and empty input yields empty output.
    Other columns are preserved unless an output column has the same name.
    """

    @arrow_udf("piece_ids array<int>" + (", round_trip boolean" if verify else ""))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch)
        ):
            fields = {"piece_ids": model.encode(texts)}
            if verify:
                decoded = model.decode(fields["piece_ids"])
                fields["round_trip"] = pc.equal(decoded, texts.cast(pa.binary()))
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(docs, encode(text_or_empty()))


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing column of that name.

    Space markers become spaces and control pieces are dropped. Null ids, unknown ids and invalid
    UTF-8 become U+FFFD. A null or empty list yields an empty string.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(id_lists.value_lengths().to_numpy()):
                yield model.decode(id_lists[chunk])

    decoded = decode(coalesce("piece_ids", array()))
    return rows.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _piece_to_bytes(source: SentencePieceProcessor, piece_id: int) -> bytes:
    if source.is_control(piece_id):
        return b""
    if source.is_unknown(piece_id):
        return _REPLACEMENT_BYTES
    piece_text = source.id_to_piece(piece_id)
    if source.is_byte(piece_id):
        return bytes([int(piece_text.strip("<>"), 16)])
    return piece_text.replace(SPACE_MARKER, " ").encode()


def _log_scores(scores: np.ndarray) -> np.ndarray:
    if np.any(scores != np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks) - math.log((1 / ranks).sum())
