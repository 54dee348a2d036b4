"""Classify URLs with hand-written rules, falling back to learned path templates."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    try_divide,
    when,
)

from accesslens.functions.planning import unique_column_name
from accesslens.llm import quality
from accesslens.llm.columns import let, text_or_empty, with_struct_fields
from accesslens.llm.path_templates import learn_templates, normalise_path
from accesslens.operators.joins import lookup_join
from accesslens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w+;"
)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    min_purity: float = 0.8,
    prior: float = 0.2,
    prior_weight: float = 2.0,
) -> DataFrame:
    """Run `apply_url_rules`, then add a `template`, its `purity` and a `verdict` for every URL.

    `is_bad` is the label, and is null for unlabelled URLs. A template's purity is its fraction of
    bad labels, smoothed with `prior_weight` pseudo-counts of which the fraction `prior` is bad. A
    URL that matches no rule is blocked if the purity is at least `min_purity`, so a few bad pages
    are not enough to block a template.

    Null, empty and malformed `url` values get an empty host and path and are classified together.
    Duplicate rows are all counted, and empty input produces an empty result. Other columns pass
    through unless an output column has the same name. `pages` is read twice, so materialize labels
    that are expensive to compute.
    """
    join_key = unique_column_name("shape", pages)
    template_col = unique_column_name("learned", pages)
    url_shape = struct("host", normalise_path(col("path")).alias("shape"))
    rule_results = apply_url_rules(pages, rules).withColumn(join_key, url_shape)

    smoothed = try_divide(
        col("bad") + prior * prior_weight, col("labelled") + prior_weight
    )
    templates = materialize(
        learn_templates(rule_results.select(f"{join_key}.*", "is_bad")).select(
            struct("host", "shape").alias(join_key),
            struct("template", coalesce(smoothed, lit(prior)).alias("purity")).alias(
                template_col
            ),
        )
    )
    template_verdict = when(col(template_col)["purity"] >= min_purity, BLOCK).otherwise(
        ALLOW
    )
    results = col(template_col).withField(
        "verdict", coalesce("verdict", template_verdict)
    )
    joined = lookup_join(rule_results, templates, [join_key], spread_by=["url"])
    return with_struct_fields(joined, results).drop(join_key, template_col)


def apply_url_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of `url`, the best matching `rule`, and that rule's `verdict`.

    `rules` maps a host and path prefix, such as `example.com/en/`, to ALLOW or BLOCK. A rule
    matches URLs on its host or any subdomain whose path starts with its prefix. The longest rule
    wins, with ties going to the longer host. If no rule matches, `rule` and `verdict` are null.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = with_struct_fields(
        pages, struct(lower_host.alias("host"), path.alias("path"))
    )

    def evaluate_rule(rule: str) -> Column:
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        return when(_matches_rule(rule), outcome)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        parsed, coalesce(*map(evaluate_rule, sorted_rules), no_match)
    )


def label_pages(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add an `is_bad` label and the columns from `apply_url_rules` to an unlabelled crawl.

    A page is bad if a rule blocks it or, when no rule matches, if the visible text of its `html`
    fails the quality rules. A page with neither a matching rule nor HTML stays unlabelled.
    """
    visible_text = regexp_replace("html", _MARKUP_PATTERN, " ")
    is_low_quality = when(
        col("html").isNotNull(), ~let(visible_text, quality.assess)["kept"]
    )
    is_bad = coalesce(col("verdict") == BLOCK, is_low_quality)
    return apply_url_rules(pages, rules).withColumn("is_bad", is_bad)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host_matches = (col("host") == host.lower()) | col("host").endswith(
        f".{host.lower()}"
    )
    return host_matches & col("path").startswith(slash + path)
