"""Learn a path template tree for each host, one level per pass over distinct normalised paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from accesslens.operators.joins import salted_join
from accesslens.sources.workspace import RollingTable

WILDCARD = "*"
# The path is not split beyond this depth; the remainder is treated as its last segment.
MAX_DEPTH = 8
# Segments that occur in fewer URLs than this are treated as variables, such as titles or names.
MIN_SUPPORT = 5
# A branch differs significantly if its z-score against the parent's label rate exceeds this.
Z_SCORE_THRESHOLD = 2.58

# (pattern, replacement) pairs: escape literal wildcard characters first, then mask variable parts.
_NORMALISATION_RULES = (
    (r"\*", "%2A"),
    (r"\{", "%7B"),
    (r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![G-Zg-z])", "{id}"),
    (r"(?<!%|%[0-9A-Fa-f])[0-9]+", "{n}"),
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


def normalise_path(path: Column) -> Column:
    """Replace numbers in the path with `{n}` and long hexadecimal identifiers with `{id}`."""
    for pattern, replacement in _NORMALISATION_RULES:
        path = regexp_replace(path, pattern, replacement)
    return path


def learn_templates(urls: DataFrame) -> DataFrame:
    """Map each `host` and `shape` to a `template` and that template's `labelled` and `bad` counts.

    `urls` must have `host`, `shape` and `is_bad` (null if unlabelled). Under each node, branches
    with a label rate similar to the node's are merged into a wildcard, along with their subtrees.
    A branch keeps its literal segment if its label rate differs significantly, if it is the only
    child, or if it is frequent but unlabelled, so that it does not inherit its siblings' labels.
    """
    shapes_table = RollingTable()
    branches_table = RollingTable()
    shapes = shapes_table.store(
        urls.groupBy("host", "shape")
        .agg(
            count("*").alias("urls"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        .withColumn("template", lit(""))
    )
    segments = split("shape", "/", MAX_DEPTH + 1)
    for depth in range(1, shapes.agg(F.max(size(segments))).first()[0] or 0):
        with_segment = shapes.withColumn("segment", get(segments, depth))
        branch_keys = ["host", "template", "segment"]
        branches = branches_table.store(
            with_segment.filter(col("segment").isNotNull())
            .groupBy(*branch_keys)
            .agg(*_sum_counts())
        )
        with_name = salted_join(
            with_segment, _label_branches(branches), branch_keys, "left", ["shape"]
        )
        extended = with_name.withColumn("template", concat_ws("/", "template", "name"))
        shapes = shapes_table.store(extended.select(*shapes.columns))
    branches_table.free()

    template_counts = shapes.groupBy("host", "template").agg(*_sum_counts())
    shape_templates = shapes.select("host", "shape", "template")
    return salted_join(
        shape_templates, template_counts, ["host", "template"], spread_by=["shape"]
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(count_col).alias(prefix + count_col) for count_col in _COUNT_COLUMNS]


def _label_branches(branches: DataFrame) -> DataFrame:
    """Assign each branch its `name` in the template: its literal segment or the wildcard."""
    node_keys = ["host", "template"]
    nodes = branches.groupBy(*node_keys).agg(
        count("*").alias("fan_out"), *_sum_counts("node_")
    )
    bad_rate = zeroifnull(try_divide("node_bad", "node_labelled"))
    expected = col("labelled") * bad_rate
    is_significant = F.abs(col("bad") - expected) > Z_SCORE_THRESHOLD * sqrt(
        expected * (1 - bad_rate)
    )
    is_frequent_unlabelled = (col("labelled") == 0) & (col("urls") >= MIN_SUPPORT)
    is_literal = (
        is_significant
        | is_frequent_unlabelled
        | (col("fan_out") == 1)
        | (col("segment") == "")
    )
    name = when(is_literal, col("segment")).otherwise(WILDCARD).alias("name")
    return salted_join(branches, nodes, node_keys, spread_by=["segment"]).select(
        *node_keys, "segment", name
    )
