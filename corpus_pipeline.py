"""Build a shuffled, tokenised training mix from raw documents.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared folder,
so losing an executor only recomputes part of one stage. Usage: `corpus_pipeline.py DATA_DIR OUTPUT`.

Every stage reads texts without truncation and returns empty output for empty input. All stages but
the last return exactly their input columns, regardless of how any extra columns are named.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from accesslens.llm.credentials import redact_secrets
from accesslens.llm.jaccard.join import drop_near_duplicates
from accesslens.llm.language import filter_languages, train_language_model
from accesslens.llm.mixing import mix_sources
from accesslens.llm.pieces import PieceModel, encode_pieces
from accesslens.llm.queries import (
    PIECE_MODEL,
    is_held_out,
    read_corpus_table,
    resolve_tokenizer_path,
)
from accesslens.session import build_session
from accesslens.sources.workspace import RollingTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident match to a corpus language.

    Documents are classified by text, even if `lang` is null. Null and empty texts are dropped, and
    duplicate rows get the same result. Without usable training data, all documents are kept.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs
    return _apply_preserving_columns(docs, lambda df: filter_languages(df, model))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest `doc_id` in each group.

    Identical rows are reduced to one, and null IDs sort last. All null and empty texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged.
    """

    def redact(df: DataFrame) -> DataFrame:
        n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
        return redact_secrets(df).withColumn("n_chars", n_chars)

    return _apply_preserving_columns(docs, redact)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample small sources, downsample large ones and shuffle the result.

    Null counts as a source. Null and empty texts are sampled too; duplicate rows sample identically.
    """
    return _apply_preserving_columns(docs, mix_sources)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids` and `round_trip`, overwriting those columns if present.

    All rows are kept, including duplicates. Null and empty texts produce no token IDs.
    """
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(docs, model, verify=True).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. The caller writes the final result."""
    staging_table = RollingTable()
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        docs = staging_table.store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, keeping only the input columns and never overwriting extra columns."""
    safe_names = [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turns raw documents into a training mix."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
