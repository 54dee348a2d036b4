"""Store token ids as fixed-length sequences in Arrow stream files, for zero-copy random access.

A folder contains one `.arrows` file per shard and a Parquet table `manifest` that lists them in
order. Each row of a file is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for large vocabularies;
- `attention_mask`: a fixed-size list that is false on the padding at the end of a shard;
- `documents`: the `doc_id` and exclusive `end` of every document that ends in the sequence.

Each task attempt writes to a unique file name, and Spark commits the manifest. Orphaned files from
lost executors are therefore never listed or read.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64
from tokenizers import Tokenizer

from accesslens.llm.arrays import pack_bytes, pack_lists, slice_texts
from accesslens.llm.columns import text_or_empty
from accesslens.llm.tokenizing import TEXT_BYTES_PER_CALL, BatchTokenizer
from accesslens.operators.sequences import with_running_sum
from accesslens.sources import filesystem
from accesslens.sources.tables import write_table

MANIFEST_SCHEMA = "shard BIGINT, file STRING, n_sequences BIGINT, n_tokens BIGINT"
TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write the token ids of each full `text`, followed by `eos_token_id`, and return the manifest.

    Documents are sorted by ascending `doc_id`, nulls first, and may span sequence boundaries. Each
    shard holds about `shard_bytes` of text. Duplicate rows are kept, and texts that share an id are
    ordered by their hash. A null or empty text produces only `eos_token_id`. Other columns are
    ignored. Empty input produces an empty manifest. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = _SequenceLayout(
        sequence_length, np.uint16 if max_id < 2**16 else np.uint32, eos_token_id
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    folder_uri = filesystem.uri(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            tokenizer = BatchTokenizer(tokenizer_broadcast.value)
            sequences = layout.pack(chain([first_batch], batches), tokenizer)
            yield _write_shard(folder_uri, TaskContext.get().partitionId(), sequences)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / shard_bytes)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return write_table(
        sorted_docs.mapInArrow(write_shard, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds its token ids,
    including the EOS token, as little-endian unsigned 32-bit integers.
    """
    folder_uri = filesystem.uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile(f"{folder_uri}/{shard['file']}")
            yield from file.documents(shard["end"] - shard["n_tokens"])

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        filesystem.escape_glob(f"{folder}/manifest")
    )
    return (
        with_running_sum(manifest, [], ["shard"], col("n_tokens"), "end")
        .repartitionById(max(manifest.count(), 1), col("shard").cast("int"))
        .mapInArrow(
            read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )
    )


class TokenFile:
    """Reader for the sequences of one shard. Local files are memory-mapped for zero-copy access."""

    def __init__(self, uri: str):
        fs, path = _storage(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_stream(path) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and mask. All batches except the last have the same length."""
        batch_index, row = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int) -> Iterator[pa.RecordBatch]:
        """Yield rows for `read_token_documents`. `start` is the token count of earlier shards."""
        remainder = np.empty(0, "<u4")
        for batch in self._batches:
            ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
            doc_ids, ends = batch["documents"].flatten().flatten()
            rows = batch["documents"].value_parent_indices().to_numpy()
            ends = (
                len(remainder)
                + rows * batch["input_ids"].type.list_size
                + ends.to_numpy()
            )
            offsets = np.concatenate([[0], ends])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_bytes(ids, offsets).cast(pa.binary()),
                }
            )
            start = start + offsets[-1]
            remainder = ids[offsets[-1] :]


@dataclass(frozen=True)
class _SequenceLayout:
    """Layout for packing a stream of documents into sequences and record batches."""

    length: int
    id_type: type
    end_id: int

    def pack(
        self, docs: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer
    ) -> Iterator[pa.RecordBatch]:
        capacity = max(TOKENS_PER_BATCH // self.length, 1) * self.length
        ids = np.empty(0, self.id_type)
        ends = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        chunks = (
            batch[span]
            for batch in docs
            for span in slice_texts(batch["text"], TEXT_BYTES_PER_CALL)
        )
        for chunk in chunks:
            new_ids, offsets = tokenizer.encode(chunk["text"])
            ends = np.concatenate(
                [ends, len(ids) + offsets[1:] + np.arange(1, len(offsets))]
            )
            ids = np.concatenate(
                [ids, np.insert(new_ids.astype(ids.dtype), offsets[1:], self.end_id)]
            )
            doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
            while len(ids) >= capacity:
                n_docs = int(np.searchsorted(ends, capacity, side="right"))
                yield self._batch(ids[:capacity], ends[:n_docs], doc_ids[:n_docs])
                ids = ids[capacity:]
                ends = ends[n_docs:] - capacity
                doc_ids = doc_ids[n_docs:]
        if len(ids):
            yield self._batch(ids, ends, doc_ids)

    def _batch(
        self, ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % self.length), constant_values=self.end_id)
        mask = np.arange(len(padded)) < len(ids)
        rows, eos_positions = np.divmod(ends - 1, self.length)
        doc_boundaries = pa.StructArray.from_arrays(
            [doc_ids, pa.array(eos_positions + 1, pa.int32())], ["doc_id", "end"]
        )
        row_offsets = np.searchsorted(rows, np.arange(len(padded) // self.length + 1))
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, self.length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, self.length),
                "documents": pack_lists(doc_boundaries, row_offsets),
            }
        )


def _write_shard(
    folder: str, shard: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write the batches of one shard and return its manifest entry."""
    fs, path = _storage(folder)
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrows"
    entry = {"shard": shard, "file": name, "n_sequences": 0, "n_tokens": 0}
    first_batch = next(batches)
    fs.create_dir(path)
    with (
        fs.open_output_stream(f"{path}/{name}") as sink,
        pa.ipc.new_stream(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
    return pa.RecordBatch.from_pylist([entry])


def _storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a path or Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
