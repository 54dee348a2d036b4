"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    floor,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from accesslens.functions.planning import with_pushdown_barrier, unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 2048


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents with a null or duplicate `doc_id`."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if used inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span's substring, using zero-based code point offsets [`start`, `end`).

    Spark scans a string from the beginning to find an offset. Splitting the text into chunks first
    avoids quadratic time when a long text has many spans.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            floor(span[field] / _CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        joined_chunks = array_join(
            transform(sequence(first, last), lambda i: get(chunks, i)), ""
        )
        return joined_chunks.substr(
            span["start"] % _CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0),
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, with_pushdown_barrier(struct))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
