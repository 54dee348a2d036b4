"""Small test corpora. All texts defined here are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces ",
    "no\u00a0break\u2003here\x1cor\x85here\u2028",
    "ÉCOLE École e\u0301cole ΟΔΟΣ İ",
    "😀 漢字 𠀀𠀁 ▁marker \x00 \ufeff",
    "<s></s><unk><0x41> <|endoftext|>",
    'it\'s "quoted": 12,345.6!',
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    random: Random, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo zu pe"
) -> str:
    """Generate `num_words` random words of one to three syllables each."""
    choices = syllables.split()
    return " ".join(
        "".join(random.choices(choices, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, id_text_pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in id_text_pairs],
        DOCUMENT_SCHEMA,
    )


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in column_names.split()})


def assert_extras_intact(result: DataFrame, column_names: str) -> None:
    actual = {
        tuple(row[name] for name in column_names.split()) for row in result.collect()
    }
    assert actual == {tuple(column_names.split())}


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def assert_runs_no_python(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
