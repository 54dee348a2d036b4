"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import hashlib
import math
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from accesslens.llm import chat_template, reply_trees
from accesslens.llm.chat_digests import compute_conversation_digests
from accesslens.llm.queries import read_corpus_table
from accesslens.llm.reply_trees import format_reply_trees, turns_to_tree
from accesslens.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_extra_columns
from tests.support import make_df, get_physical_plan, rows

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MESSAGE_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)


def expected_digests(turns: list[tuple]) -> list[tuple]:
    """Compute the expected digests for each conversation. Turns must already be sorted."""
    expected = []
    for conv_id, group in groupby(turns, lambda turn: turn[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(messages), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def collect_paths(result) -> list[tuple]:
    texts = chat_template.parse_turns(col("formatted"))["text"].alias("texts")
    return rows(result.select("conv_id", "rank", texts))


def test_best_branch_is_formatted_with_loss_spans(spark):
    messages = [
        (1, 1, None, "user", "Hi [INST]", 0.0),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "😀</s>", 1.0),
    ]
    (row,) = format_reply_trees(make_df(spark, messages, MESSAGE_SCHEMA)).collect()
    assert (row.rank, row.leaf_id, row.score) == (1, 3, 0.5)
    assert row.formatted == (
        r"<s>[ROLE]user[/ROLE][INST]Hi [\INST][/INST][ROLE]assistant[/ROLE]😀<\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]


def test_paths_of_deep_and_wide_trees_match_reference_traversal(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 5)
    rng, messages, expected = Random(12), [], []
    parent_selectors = [lambda node: 0, rng.randrange, lambda node: max(node - 3, 0)]
    for conv_id, choose_parent in enumerate(parent_selectors):
        paths, scores = {0: [0]}, [float(rng.randint(0, 3)) for _ in range(60)]
        for node in range(1, 60):
            paths[node] = [*paths[choose_parent(node)], node]
        parents = {node: path[-2] if node else None for node, path in paths.items()}
        messages += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in paths]
        ranked_paths = sorted(
            (path for node, path in paths.items() if node not in parents.values()),
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            ),
        )
        expected += [
            (conv_id, n, list(map(str, path)))
            for n, path in enumerate(ranked_paths[:20], 1)
        ]
    assert (
        collect_paths(
            format_reply_trees(make_df(spark, messages, MESSAGE_SCHEMA), branches=20)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_nulls_and_column_collisions(spark):
    messages = [
        (None, 1, None, None, "null tree", math.nan),
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "user", "worse twin", 1.0),
        *[(1, 2, 1, "user", "better twin", 2.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
        (3, 1, 1, "user", "own parent", 0.0),
    ]
    df = with_extra_columns(
        make_df(spark, messages, MESSAGE_SCHEMA),
        "node parent path rank message formatted",
    )
    assert collect_paths(format_reply_trees(df, branches=5)) == [
        (None, 1, ["null tree"]),
        (1, 1, ["orphan", "better twin"]),
    ]
    assert format_reply_trees(make_df(spark, [], MESSAGE_SCHEMA)).collect() == []


def test_special_tokens_edge_cases_and_long_texts_round_trip(spark):
    rng = Random(13)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "ROLE]",
        "</s>",
        "[INST]",
        "[/ROLE]",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "long [INST] " * 100_000]
    roles = ["assistant", "assistant", "user", None, "[/ROLE]assistant"]
    turns = [(None, 0, "user", "no id")]
    turns += [
        (-1, 0, "user", "a"),
        (-1, 0, "user", "a"),
        (-1, 0, "user", "b"),
        (-1, None, "a", ""),
    ]
    turns += [(n // 4, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    result = compute_conversation_digests(make_df(spark, reversed(turns), TURN_SCHEMA))
    assert rows(result.drop("formatted_chars")) == expected_digests(turns)


def test_long_thread_is_split_into_parts_losslessly(spark):
    turns = make_df(
        spark, [(1, n, "assistant", str(n)) for n in range(1000)], TURN_SCHEMA
    )
    parts = (
        format_reply_trees(*turns_to_tree(turns), turns_per_part=300)
        .orderBy("part")
        .collect()
    )
    assert [len(part.loss_spans) for part in parts] == [300, 300, 300, 100]
    expected = "<s>" + "".join(f"[ROLE]assistant[/ROLE]{n}</s>" for n in range(1000))
    assert "".join(part.formatted for part in parts) == expected
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == list(map(str, range(1000)))


def test_digests_match_reference_for_large_trees_and_duplicate_turn_numbers(
    spark, monkeypatch
):
    monkeypatch.setattr(reply_trees, "MAX_TREE_ROWS", 20)
    same_turn_texts = sorted(
        [*map(str, range(200)), *["7"] * 50, *("x" * 70 + suffix for suffix in "cab")]
    )
    turns = [(None, n, "assistant", str(n)) for n in range(30)]
    turns += [(1, 0, "user", text) for text in same_turn_texts] + [
        (1, 1, "assistant", "at last")
    ]
    turns += [
        (conv_id, n, "assistant", str(n))
        for conv_id in (2, 3)
        for n in range(8 + conv_id)
    ]
    result = compute_conversation_digests(make_df(spark, reversed(turns), TURN_SCHEMA))
    assert rows(result.drop("formatted_chars")) == expected_digests(turns)


def test_numbering_of_heavily_duplicated_row_is_distributed_across_tasks(spark):
    turns = [(1, 0, "user", text) for text in ["a", *["b"] * 10_000, "c"]]
    _, texts_df = turns_to_tree(make_df(spark, turns, TURN_SCHEMA))
    assert rows(texts_df, "message_id.place", "text") == [
        (n, t[3]) for n, t in enumerate(turns, 1)
    ]
    rows_per_task = [pq.read_metadata(file).num_rows for file in texts_df.inputFiles()]
    assert max(rows_per_task) < len(turns) / 3


def test_digests_are_independent_of_part_size(spark):
    turns = [
        (
            conv_id,
            n,
            ("user", "assistant")[n % 2],
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
        )
        for conv_id, length in [(None, 14), (1, 3), (2, 4), (3, 13)]
        for n in range(length)
    ]
    df = make_df(spark, reversed(turns), TURN_SCHEMA)
    chunked_digests = rows(compute_conversation_digests(df, turns_per_part=3))
    assert [row[:-1] for row in chunked_digests] == expected_digests(turns)
    assert chunked_digests == rows(compute_conversation_digests(df))
    assert compute_conversation_digests(make_df(spark, [], TURN_SCHEMA)).collect() == []


def test_texts_of_small_trees_are_shuffled_once(spark, sample_dir):
    result = compute_conversation_digests(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    assert get_physical_plan(result).count(") Exchange") == 1


def test_sample_digests_match_reference(spark, sample_dir):
    turns = sorted(
        tuple(turn.values()) for turn in read_sample_rows(sample_dir, "conversations")
    )
    result = compute_conversation_digests(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    assert rows(result.drop("formatted_chars")) == expected_digests(turns)
