"""Log template mining on rejected lines, to identify formats the parser does not support."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    md5,
    regexp_replace,
    split,
    struct,
    transform,
    unhex,
    when,
)

from accesslens.functions import log_line
from accesslens.operators.joins import salted_join
from accesslens.operators.parsing import parse_lines
from accesslens.sources.tables import read_table
from accesslens.sources.workspace import materialize

# Minimum support for a template word, as an absolute count so unrelated rejections have no effect.
MIN_WORD_LINES = 3

# Patterns for variable fields and their placeholders, applied in order.
_MASKS = (
    (r"\t", "<tab> "),
    (r"(?<![^ ])(?=[^ ]*?[\x00-\x1f\x7f\uFFFD])[^ ]+", "<binary>"),
    (r"(?:\\x\p{XDigit}{2})++", "<escaped>"),
    (r"\[[\w:/]++ [+-]\d{4}\]", "[<time> <zone>]"),
    (r"(?<!\S)\[\d[\w:/]*+(?:(?=\])|(?: [+-]?\d*)?\z)", "[<time>"),
    (r"\d{4}-\d\d-\d\d[T ][\d:.]++(?:Z|[+-][\d:]++)?", "<timestamp>"),
    (r"(?<!\S)\S++ \S++ \S++(?= \[<time>)", "<client>"),
    (r'(?<=[\d-]) "[^"]*+" "(?:[^"\\]|\\.)*+"', ' "<referrer>" "<agent>"'),
    (r"\b(?:GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS|CONNECT|TRACE)\b", "<method>"),
    (r"\bHTTP/[\d.]++", "<protocol>"),
    (r'(?<![^\s"=])(?:https?:/)?/(?:[^\s"<]|"(?=[^\s<,}]))*+', "<path>"),
    (r"(?<![\w.:-])[\w-]++(?:[.:]++[\w-]++){2,}+", "<name>"),
    (r"(?<!\w)(?=\w*?\d)\w+", "<n>"),
)


def _mask_variables(line: Column) -> Column:
    """Replace timestamps, addresses, paths, numbers and other variable fields with placeholders."""
    return reduce(lambda text, mask: regexp_replace(text, *mask), _MASKS, line)


def _tokenize(template: Column) -> Column:
    """Split a template into words, placeholders and separators."""
    return split(template, r"(?<=[\p{L}<>])(?![\p{L}<>])|(?<![\p{L}<>])(?=[\p{L}<>])")


def _is_word(piece: Column) -> Column:
    return piece.rlike(r"^\p{L}+\z")


def _with_format_words(templates: DataFrame, min_support: int) -> DataFrame:
    """Add `format_words`: the words of each template that occur in at least `min_support` lines."""
    templates = templates.withColumn(
        "shape", unhex(md5(concat_ws(" ", "reason", "template")))
    )
    words = array_distinct(F.filter(_tokenize(col("template")), _is_word))
    occurrences = materialize(
        templates.select("shape", "lines", explode(words).alias("word"))
    )
    word_support = occurrences.groupBy("word").agg(F.sum("lines").alias("support"))
    vocabulary = word_support.filter(col("support") >= min_support)
    frequent_words = (
        salted_join(occurrences, vocabulary, ["word"], spread_by=["shape"])
        .groupBy("shape")
        .agg(collect_list("word").alias("format_words"))
    )
    return templates.join(frequent_words, "shape", "left")


def _generalise_template(template: Column, format_words: Column) -> Column:
    """Replace each run of words not in `format_words` with a single `<text>` placeholder."""

    def mask_rare_word(token: Column) -> Column:
        should_keep = ~_is_word(token) | array_contains(format_words, token)
        return when(should_keep, token).otherwise("<text>")

    tokens = transform(_tokenize(template), mask_rare_word)
    return regexp_replace(array_join(tokens, ""), r"<text>(?:[ ._-]<text>)++", "<text>")


def _aggregate_by_template(df: DataFrame, template: Column) -> DataFrame:
    return df.groupBy("reason", template.alias("template")).agg(
        F.sum("lines").alias("lines"), F.min("example").alias("example")
    )


def mine_templates(lines: DataFrame, min_word_lines: int = MIN_WORD_LINES) -> DataFrame:
    """Group rejected lines by reason and template, keeping each group's first line as an example.

    Known variable fields are masked first. The remaining words are then classified as constant or
    variable by the number of lines they occur in (Vaarandi and Pihelgas, 2015).
    """
    line = col("line")
    rejected = parse_lines(lines).filter(~col("is_valid"))
    annotated_lines = rejected.select(
        "line",
        log_line.rejection_reason(line).alias("reason"),
        lit(1).alias("lines"),
        struct("line_id", "file_name", "line").alias("example"),
    )
    masked_templates = materialize(
        _aggregate_by_template(
            annotated_lines, coalesce(_mask_variables(line), lit("<unreadable>"))
        )
    )
    total_lines = masked_templates.agg(F.sum("lines")).first()[0] or 1
    template = _generalise_template(col("template"), col("format_words"))
    return _aggregate_by_template(
        _with_format_words(masked_templates, min_word_lines), template
    ).select(
        "reason",
        "template",
        "lines",
        (col("lines") / total_lines).alias("share"),
        col("example.line_id").alias("example_line_id"),
        col("example.file_name").alias("example_file"),
        col("example.line").alias("example_line"),
    )


def rejected_line_templates(
    spark: SparkSession, data_dir: str, min_word_lines: int = MIN_WORD_LINES
) -> DataFrame:
    """Report the templates of rejected lines, each with its count, share and an example."""
    return mine_templates(read_table(spark, data_dir, "log_lines"), min_word_lines)
