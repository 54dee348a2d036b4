"""Queries that run each operator on a full table in a data directory and return auditable results.

Token files are read back and reported as counts and checksums. `chat_digests` does the same for
formatted conversations.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from accesslens.llm import credentials, quality, url_filter
from accesslens.llm.jaccard.join import jaccard_join
from accesslens.llm.language import identify_languages, train_language_model
from accesslens.llm.mixing import mix_sources
from accesslens.llm.neighbours import build_index, find_nearest_neighbours
from accesslens.llm.pieces import PieceModel, encode_pieces
from accesslens.llm.token_files import read_token_documents, write_token_files
from accesslens.sources.tables import table_path
from accesslens.sources.workspace import materialize, output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUERY_STRIDE = 50
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the holdout split, the third excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the standalone kinds."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [part.kind for part in credentials.CREDENTIAL_PARTS if not part.needs]
    return credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using URL_RULES, falling back to its path template."""
    labelled = url_filter.label_pages(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    urls = materialize(labelled.select("page_id", "url", "is_bad"))
    return url_filter.filter_urls(urls, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model, verify=True
    )
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "round_trip", "piece_ids")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    folder = output_folder(spark, output, "token_files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of QUERY_STRIDE."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, base-rule and overall results, and failed rules."""
    base_measures = lit([rule.measure for rule in quality.BASE_RULES])
    return quality.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken", base_measures).alias("base_failed"),
        "kept",
        array_join("broken", ",").alias("broken"),
    )
