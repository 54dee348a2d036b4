"""Audit formatted conversations by parsing them and hashing their turns and loss-masked text."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from accesslens.llm import chat_template
from accesslens.llm.arrays import limit_arrow_batch_size
from accesslens.llm.reply_trees import TURNS_PER_PART, format_reply_trees, turns_to_tree

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def compute_conversation_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations and return one row of counts and SHA-256 digests per conversation.

    See `turns_to_tree` and `format_reply_trees` for how malformed rows are handled.
    """
    parts = _parse_formatted_parts(
        format_reply_trees(*turns_to_tree(turns), turns_per_part=turns_per_part)
    )
    if turns.groupBy("conv_id").count().where(col("count") > turns_per_part).isEmpty():
        return _digest_single_part(parts)
    is_single_part = col("n_parts") == 1
    return _digest_single_part(parts.where(is_single_part)).union(
        _digest_multipart(parts.where(~is_single_part))
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Parse each part into `turns` (role and text lines), `loss` (loss span text) and counts."""
    formatted = col("formatted")
    parsed = parts.withColumns(
        {
            "turns": chat_template.parse_turns(formatted),
            "loss": chat_template.extract_masked_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        "part",
        "n_parts",
        array_join(lines, "").alias("turns"),
        "loss",
        size("turns").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _digest_single_part(parts: DataFrame) -> DataFrame:
    return parts.select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_multipart(parts: DataFrame) -> DataFrame:
    """Hash each conversation incrementally in one task, since SHA-256 needs its input in order."""
    schema = _digest_single_part(parts).schema
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts = dict.fromkeys(_COUNT_COLUMNS, 0)
            hashers = {name: hashlib.sha256() for name in _TEXT_COLUMNS}
            for part in conv_parts:
                for name in _COUNT_COLUMNS:
                    counts[name] += part[name]
                for name in _TEXT_COLUMNS:
                    hashers[name].update(part[name].encode())
            digests = {
                f"{name}_sha256": hashers[name].hexdigest() for name in _TEXT_COLUMNS
            }
            row = {"conv_id": conv_id, **counts, **digests}
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    limit_arrow_batch_size(parts.sparkSession)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)
