"""Secret scanning with proximity matching of credential parts, using only built-in functions.

Strong parts, such as an access key, are reported on their own. Weak parts, such as a user name,
an endpoint or a random-looking token, are reported only if a complementary part occurs nearby in
the same scope, which is a paragraph or a section of a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from accesslens.functions.planning import unique_column_name
from accesslens.llm.columns import document_key, let, extract_substrings, text_or_empty
from accesslens.operators.joins import lookup_join
from accesslens.sources.workspace import materialize

LINK_DISTANCE = 200
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Part:
    """Detection rule for one kind of credential part.

    Candidates are the leftmost, non-overlapping matches of `pattern` that also match the `check`
    regex. If `needs` lists kinds, a match is reported only near a match of one of them. `marker`
    and `names` are prefilters: if either is set, a text is scanned only if it contains the marker
    or assigns a value to one of the names.
    """

    kind: str
    pattern: str
    check: str = ""
    needs: tuple[str, ...] = ()
    marker: str = ""
    names: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_PASSWORD_NAMES = "(?i:password|passwd|passphrase|pwd|secret)"
_USER_NAMES = "(?i:user(?:_?name)?|login|(?:client|account|app|key)_?s?id)"
_HOST_NAMES = "(?i:host|server|endpoint)"
_SECRET_ASSIGNMENT_PATTERN = rf"{_SECRET_NAMES}{_ASSIGNMENT_PATTERN}"
_SECRET_KINDS = ("assign", "hex", "password")

CREDENTIAL_PARTS = (
    Part(
        "assign",
        rf"{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        check=rf"^{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}",
        names=_SECRET_NAMES,
    ),
    Part("access", r"AKIA[A-Z0-9]{14,}", marker="AKIA"),
    # This pattern runs on every text, and Java matches enumerated characters faster than ranges.
    Part("hex", r"[0123456789abcdef]{16,}"),
    Part(
        "password",
        rf"""{_PASSWORD_NAMES}{_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        check=rf"^(?!{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12,}}$)",
        needs=("access", "identifier", "endpoint"),
        names=_PASSWORD_NAMES,
    ),
    # A bare key links only to access keys and identifiers, so it reuses their prefilters.
    Part(
        "bare_key",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}",
        check=r"^(?!/)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        needs=("access", "identifier"),
        marker="AKIA",
        names=_USER_NAMES,
    ),
    Part(
        "identifier",
        rf"{_USER_NAMES}{_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        needs=(*_SECRET_KINDS, "bare_key"),
        names=_USER_NAMES,
    ),
    Part(
        "endpoint",
        r"""(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+"""
        rf"|{_HOST_NAMES}{_ASSIGNMENT_PATTERN}[\w-]+\.[\w.-]+(?::\d+)?",
        needs=("assign", "password", "url_login"),
        marker="://",
        names=_HOST_NAMES,
    ),
    Part("url_login", r"://[^\s/:@]+:[^\s/@]+@", needs=("endpoint",), marker="://"),
)
# A blank line or a line like `[section]` starts a new scope.
_SCOPE_BREAK = Part(
    "scope_break", r"\n[\x20\t\r]*(?:\[[^\]\n]{1,80}\][\x20\t\r]*)?(?=\n)"
)


def find_secrets(docs: DataFrame, distance: int = LINK_DISTANCE) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each credential part in `text`.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by their order
    in CREDENTIAL_PARTS. Two parts can be linked if they are at most `distance` characters apart.

    Null, empty and secret-free texts get an empty array. Rows with a null or duplicate `doc_id` get
    the spans of their own text, and empty input gives empty output. Linking shuffles only offsets,
    regardless of text length. Other columns pass through; an existing `secrets` is replaced.
    """
    join_key = unique_column_name("document", docs)
    spans = materialize(
        _collect_reported_spans(materialize(_find_candidates(docs)), distance).toDF(
            join_key, "secrets"
        )
    )
    keyed_docs = docs.drop("secrets").withColumn(join_key, document_key())
    joined = lookup_join(keyed_docs, spans, [join_key], "left").drop(join_key)
    return joined.withColumn("secrets", coalesce("secrets", array().cast(SPANS_SCHEMA)))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", distance: int = LINK_DISTANCE
) -> DataFrame:
    """Run `find_secrets` and replace the spans in `text` with `placeholder`, merging overlaps.

    Null texts and texts without secrets are unchanged. Span offsets refer to the original text.
    """
    text = text_or_empty()
    clean_segments = extract_substrings(text, _find_gaps(col("secrets"), length(text)))
    redacted = when(size("secrets") > 0, array_join(clean_segments, placeholder))
    return find_secrets(docs, distance).withColumn(
        "text", redacted.otherwise(col("text"))
    )


def _find_gaps(spans: Column, text_length: Column) -> Column:
    """Return the intervals that no span covers, by pairing each sorted end with the next start."""
    starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    ends = array_append(spans["start"], text_length.cast("long"))
    gaps = arrays_zip(starts, ends).cast("array<struct<start: bigint, end: bigint>>")
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])


def _may_hold(text: Column, parts: Sequence[Part]) -> Column:
    """Build a prefilter for texts that may contain any of the parts, cheapest checks first."""
    conditions = [text.contains(part.marker) for part in parts if part.marker]
    if names := sorted({part.names for part in parts if part.names}):
        conditions.append(_may_contain_assignment(text, "|".join(names)))
    conditions += [
        text.rlike(part.pattern) for part in parts if not (part.marker or part.names)
    ]
    return reduce(or_, conditions)


def _may_contain_assignment(text: Column, names: str) -> Column:
    """Check for `names` with a lookbehind at each `:` or `=`, rather than at every character.

    A lookbehind must have bounded length, so two preceding spaces also count as a possible match.
    """
    pattern = rf"""[:=](?<=[\w"'\x20].)(?<=(?:{names})["']?\x20?.|\x20\x20.)"""
    return (text.contains(":") | text.contains("=")) & text.rlike(pattern)


def _find_matches(text: Column, part: Part) -> Column:
    """Return each match's length and `advance`, its end offset relative to the previous end."""

    def build_match_structs(matches: Column) -> Column:
        segments = arrays_zip(
            matches.alias("match"), split(text, part.pattern).alias("gap")
        )
        match_structs = transform(
            F.slice(segments, 1, size(matches)).cast(
                "array<struct<match: string, gap: string>>"
            ),
            lambda segment, index: struct(
                lit(part.kind).alias("kind"),
                index.alias("index"),
                length(segment["match"]).alias("length"),
                (length(segment["gap"]) + length(segment["match"])).alias("advance"),
                segment["match"].rlike(part.check).alias("passes"),
            ),
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    text_to_scan = (
        when(_may_hold(text, [part]), text) if part.marker or part.names else text
    )
    return let(
        regexp_extract_all(text_to_scan, lit(part.pattern), 0), build_match_structs
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate part, with `document`, `scope`, `kind`, `start` and `end`."""
    text = col("text")
    matches = let(
        concat(*(_find_matches(text, part) for part in CREDENTIAL_PARTS)),
        lambda hits: when(
            size(hits) > 0, concat(hits, _find_matches(text, _SCOPE_BREAK))
        ),
    )
    frame = (Window.unboundedPreceding, Window.currentRow)
    kind_window = (
        Window.partitionBy("document", "kind").orderBy("index").rowsBetween(*frame)
    )
    document_window = (
        Window.partitionBy("document").orderBy("start", "kind").rowsBetween(*frame)
    )
    is_scope_break = col("kind") == _SCOPE_BREAK.kind
    return (
        docs.filter(_may_hold(text, CREDENTIAL_PARTS))
        .select(document_key().alias("document"), text_or_empty().alias("text"))
        .select("document", inline(matches))
        .distinct()
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .filter("passes")
        .withColumn("scope", count_if(is_scope_break).over(document_window))
        .filter(~is_scope_break)
        .select("document", "scope", "kind", "start", "end")
    )


def _collect_reported_spans(candidates: DataFrame, distance: int) -> DataFrame:
    """Collect the sorted spans of strong parts and linked weak parts for each `document`."""
    is_weak = col("kind").isin([part.kind for part in CREDENTIAL_PARTS if part.needs])
    linked_parts = _filter_linked_weak_parts(
        candidates.filter(is_weak), candidates, distance
    )
    kind_order = array_position(
        lit([part.kind for part in CREDENTIAL_PARTS]), col("kind")
    ).alias("place")
    sorted_spans = sort_array(collect_set(struct("start", kind_order, "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return (
        candidates.filter(~is_weak)
        .unionByName(linked_parts)
        .groupBy("document")
        .agg(spans)
    )


def _filter_linked_weak_parts(
    weak_parts: DataFrame, candidates: DataFrame, distance: int
) -> DataFrame:
    """Keep weak parts near a required kind, using a binned range join. May return duplicates.

    Each candidate is padded by `distance` on both sides, so its interval is longer than a bin.
    Within a bin, the intervals of one kind therefore merge into at most two ranges: one from the
    left edge and one up to the right edge. A weak part is compared with these two ranges rather
    than with every candidate.
    """
    bin_width = max(distance, 1)

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / bin_width), floor(end / bin_width)))

    padded_start = col("start") - distance
    padded_end = col("end") + distance
    covers_bin_start = padded_start <= col("cell") * bin_width
    bin_coverage = (
        candidates.withColumn("cell", explode_bins(padded_start, padded_end))
        .groupBy("document", "scope", "cell", col("kind").alias("needed"))
        .agg(
            F.max(when(covers_bin_start, padded_end)).alias("covered_until"),
            F.min(when(~covers_bin_start, padded_start)).alias("covered_from"),
        )
    )
    required_kinds = coalesce(
        *(
            when(col("kind") == p.kind, lit(list(p.needs)))
            for p in CREDENTIAL_PARTS
            if p.needs
        )
    )
    return (
        weak_parts.withColumn("cell", explode_bins(col("start"), col("end")))
        .withColumn("needed", explode(required_kinds))
        .join(bin_coverage, ["document", "scope", "cell", "needed"])
        .filter(
            (col("start") <= col("covered_until")) | (col("end") >= col("covered_from"))
        )
        .select(*weak_parts.columns)
    )
