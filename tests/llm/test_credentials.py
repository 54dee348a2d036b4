"""Tests for secret detection and redaction. All keys, passwords and addresses are fake."""

import hashlib
import re
from itertools import product
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accesslens.llm import credentials
from accesslens.llm.credentials import find_secrets, redact_secrets
from accesslens.llm.queries import document_secrets
from accesslens.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_intact,
    assert_runs_no_python,
    documents,
    read_sample_rows,
    with_extra_columns,
    make_documents_df,
)
from tests.support import make_df, get_physical_plan, rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp0Key" * 4


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_text(spark, texts, **options) -> dict[str, list[tuple]]:
    result = find_secrets(documents(spark, texts), **options).collect()
    return {row.text: list(map(tuple, row.secrets)) for row in result}


def test_standalone_secrets_match_reference_regexes(spark):
    rng = Random(2)
    fragments = [
        "token",
        "API_Key",
        "secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD3",
        "0123abcd",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token: secret: " + "x" * 12]
    texts += ["toKen=" + "x" * 11, "to\N{KELVIN SIGN}en=" + "x" * 12]
    texts += [
        "a" * 15,
        "a" * 1_000_000,
        ACCESS_KEY[:17],
        ACCESS_KEY[:18],
        f"é {ACCESS_KEY} " * 20_000,
    ]
    for text, spans in spans_by_text(spark, texts).items():
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == reference_spans(text)


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        BARE_KEY: [],
        "user=alice https://db.test/a": [],
        "password: sesame": [],
        f"see https://docs.test/?id={BARE_KEY}": [],
        f"{ACCESS_KEY} {BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY}\n \n{BARE_KEY}": ["access"],
        "user=alice\npwd=sesame\nhost=db.test:5432": [
            "identifier",
            "password",
            "endpoint",
        ],
        "user=alice\n[other]\npwd=sesame": [],
        "mysql://alice:sesame@db.test/shop": ["endpoint", "url_login"],
        f"client_id: shop-1, {BARE_KEY}": ["identifier", "bare_key"],
        "user=alice" + " " * 200 + "pwd=sesame": ["identifier", "password"],
        "user=alice" + " " * 201 + "pwd=sesame": [],
    }
    actual = spans_by_text(spark, cases)
    assert {
        text: [span[0] for span in spans] for text, spans in actual.items()
    } == cases


def test_grid_pairs_exactly_the_matches_within_distance(spark):
    rng = Random(3)
    parts = ["user=" + "x" * rng.randint(3, 40) for _ in range(200)] + [
        "pwd=sesame"
    ] * 200
    rng.shuffle(parts)
    text = "".join(part + " " * rng.randint(1, 30) for part in parts)
    users, passwords = (
        [(kind, *match.span()) for match in re.finditer(pattern, text)]
        for kind, pattern in (("identifier", "user=x+"), ("password", "pwd=sesame"))
    )
    nearby_pairs = [
        (a, b) for a in users for b in passwords if max(a[1] - b[2], b[1] - a[2]) <= 17
    ]
    expected = sorted(
        {span for pair in nearby_pairs for span in pair}, key=lambda span: span[1]
    )
    assert spans_by_text(spark, [text], distance=17)[text] == expected


def test_prefilter_drops_texts_without_credential_markers_before_search(
    spark, tmp_path
):
    clean_texts = [
        "Note: the user lost a token at 10:30",
        '{"title": "x = y"}',
        "=" * 80,
        *EDGE_CASE_TEXTS,
    ]
    candidate_texts = [ACCESS_KEY, "0a" * 8, "Token : x", "'user'=x", "ssh://db.test"]
    documents(spark, [*clean_texts, BARE_KEY, *candidate_texts]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    operators = re.findall(
        r"(?m)^\(\d+\) (\w+)", get_physical_plan(credentials._find_candidates(docs))
    )
    assert operators.index("Filter") < operators.index("Generate")
    filtered_df = docs.filter(
        credentials._may_hold(col("text"), credentials.CREDENTIAL_PARTS)
    )
    assert {row.text for row in filtered_df.collect()} == set(candidate_texts)


def test_prefilter_does_not_change_detected_spans(spark, monkeypatch):
    names = "password passwd passphrase PWD Secret token apikey API_KEY user username user_name"
    names += " login clientid account_sid App_Id keysid host server endpoint"
    separators = ["=", ":", " = ", "'=", '" : "', "'  :", " " * 50 + "="]
    parts = [
        f"{name}{separator}made-up.test"
        for name, separator in product(names.split(), separators)
    ]
    parts += [ACCESS_KEY, BARE_KEY, "0123456789abcdef", "redis://alice:sesame@db.test"]
    complements = ["", " pwd=sesame", " login=alice", f" {ACCESS_KEY}", f" {BARE_KEY}"]
    # The last prefix is a deliberately truncated UTF-8 sequence.
    prefixes = [b"", "😀".encode(), b"\xf0\x9f"]
    texts = [
        prefix + (a + b).encode()
        for prefix, a, b in product(prefixes, parts, complements)
    ]
    data = list(product([None, 1, 1], [None, b"", *texts]))
    docs = make_df(spark, data, "doc_id BIGINT, text BINARY")
    docs = docs.withColumn("text", col("text").cast("string"))

    def collect_spans() -> list[tuple]:
        return rows(find_secrets(docs).withColumn("text", F.hex("text")))

    with_prefilter = collect_spans()
    monkeypatch.setattr(credentials, "_may_hold", lambda text, parts: lit(True))
    assert with_prefilter == collect_spans()
    assert len(with_prefilter) == len(data)
    kinds = {span.kind for *_, secrets in with_prefilter for span in secrets}
    assert kinds == {part.kind for part in credentials.CREDENTIAL_PARTS}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        ACCESS_KEY: "[REDACTED]",
        f"é😀\n{ACCESS_KEY} " * 30_000: "é😀\n[REDACTED] " * 30_000,
        f'😀 token = "x{"0a" * 10}.tail" and {ACCESS_KEY}.': '😀 [REDACTED]" and [REDACTED].',
    }
    redacted_df = redact_secrets(documents(spark, cases))
    assert rows(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))


def test_handles_duplicate_ids_and_rows_and_column_collisions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    data = [(None, f"a {ACCESS_KEY}"), (1, "clean")] + [(1, ACCESS_KEY)] * 2000
    extra_columns = "kind start end _document document _shard"
    result = find_secrets(
        with_extra_columns(make_documents_df(spark, data), f"{extra_columns} secrets")
    )
    assert result.count() == len(data)
    assert all(
        list(map(tuple, row.secrets)) == reference_spans(row.text)
        for row in result.collect()
    )
    assert_extras_intact(result, extra_columns)
    assert redact_secrets(documents(spark, [])).collect() == []


def test_sample_digests_match_reference_without_python_udfs(spark, sample_dir):
    result = document_secrets(spark, sample_dir)
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows(result.drop("spans")) == sorted(expected)
    assert_runs_no_python(get_physical_plan(result))
