"""Convert reply trees to conversations, one per top-ranked root-to-leaf path.

Self-joins double the distance covered in each iteration (pointer jumping), so a tree of depth d
needs about log2(d) of them. They carry only ids and scores. Texts are never materialized and are
joined to the selected paths in one shuffle by tree. Only a tree too large for one task needs a
second shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    inline,
    length,
    lit,
    nanvl,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from accesslens.llm import chat_template
from accesslens.llm.columns import text_or_empty
from accesslens.llm.copies import replicate_rows_distributed
from accesslens.operators.joins import lookup_join, salted_join
from accesslens.operators.ranking import top_per_group
from accesslens.operators.sequences import with_previous, with_running_sum
from accesslens.sources.workspace import RollingTable, materialize

TURNS_PER_PART = 4096
# A tree with more messages and selected turns than this is split across tasks.
MAX_TREE_ROWS = 8192

_SPLIT_PREFIX_CHARS = 64


def format_reply_trees(
    messages: DataFrame,
    texts: DataFrame | None = None,
    branches: int = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top `branches` paths of each tree as conversations.

    `messages` has `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`. The last two
    may instead be supplied in `texts`, keyed by `conv_id` and `message_id`, for every message.
    Paths are ranked by mean score; ties go to the longer path, then the smaller leaf id. The result
    has `conv_id`, `rank`, `leaf_id`, `score`, the `formatted` text and its `loss_spans`: the
    `start` and exclusive `end` of each assistant text, in code points. Texts are never truncated.

    Each path produces one row with `part` 0. A path with more than `turns_per_part` turns is split
    into `n_parts` rows that concatenate to the full conversation, so no task has to hold an
    arbitrarily long thread.

    A message whose parent is null or missing is a root. Messages with a null id, or whose parent
    chain leads into a cycle, are dropped. Duplicate ids resolve to the highest-scoring message. A
    null `conv_id` is a valid key, a null role or text is treated as empty, and a null or NaN score
    as 0. Other columns are ignored, and empty input produces an empty result.
    """
    path = (
        col("path")
        .withField("part", floor(col("depth") / turns_per_part))
        .withField("n_parts", ceil(col("path.length") / turns_per_part))
        .dropFields("length")
    )
    step = struct(path.alias("path"), "depth")
    steps = _select_best_paths(materialize(_build_nodes(messages)), branches)
    rows = (
        _resolve_contents(messages, texts)
        .unionByName(
            steps.select("node.*", step.alias("step")), allowMissingColumns=True
        )
        .withColumn("tree", xxhash64("conv_id"))
    )
    small_trees, large_trees = _split_hot_keys(rows, "tree", MAX_TREE_ROWS)
    formatted = _render_conversations(
        _attach_turn_content(small_trees.repartition("tree"))
    )
    return (
        formatted
        if large_trees is None
        else formatted.union(_render_conversations(_attach_turn_content(large_trees)))
    )


def turns_to_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert `conv_id`, `turn`, `role` and `text` rows to the messages and texts of linear trees.

    Each row becomes a reply to the previous row. Rows are ordered by turn (nulls last), then by
    role and text. A message id consists of the turn and the position (`place`) within that turn,
    so texts are shuffled for numbering only when rows share a turn.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *_content_columns(),
        xxhash64("conv_id", "turn").alias("slot"),
    )
    unique_turns, tied_turns = _split_hot_keys(rows, "slot", 1)
    numbered = unique_turns.withColumn("place", lit(1).cast("long"))
    if tied_turns is not None:
        numbered = numbered.unionByName(_with_position_in_turn(tied_turns))
    message_id = struct(col("turn").isNull().alias("is_last"), "turn", "place")
    texts = numbered.select("conv_id", message_id.alias("message_id"), "role", "text")
    ids = texts.select("conv_id", "message_id", lit(0.0).alias("score"))
    return (
        with_previous(ids, ["conv_id"], ["message_id"], col("message_id"), "parent_id"),
        texts,
    )


def _with_position_in_turn(tied_turns: DataFrame) -> DataFrame:
    """Number the rows within each turn.

    Duplicate rows are collapsed for sorting, and a skewed turn is split by role and text prefix.
    """
    prefix = substring(concat_ws("\0", "role", "text"), 1, _SPLIT_PREFIX_CHARS).alias(
        "start"
    )
    table, count = RollingTable(), col("count")
    rows = table.store(tied_turns.groupBy(*tied_turns.columns, prefix).count())
    rows = with_running_sum(
        rows, ["conv_id", "turn"], ["start"], count, "end", ["role", "text"]
    )
    copies = replicate_rows_distributed(rows, "count", "copy_no", ["slot", "end"])
    position = col("end") - count + col("copy_no")
    return table.store(copies.select(*tied_turns.columns, position.alias("place")))


def _split_hot_keys(
    rows: DataFrame, key: str, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those whose key occurs at most `threshold` times and the rest (or None)."""
    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > threshold).select(key)
    )
    if hot_keys.isEmpty():
        return rows, None
    return tuple(
        lookup_join(rows, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )


def _content_columns() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("role", "text")]


def _dedup_priority() -> Column:
    """Return the sort key used to deduplicate messages with the same id."""
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0)))
    return struct(score.alias("score"), "parent_id").alias("standing")


def _resolve_contents(messages: DataFrame, texts: DataFrame | None) -> DataFrame:
    """Return each message's `content`. For duplicate ids, the maximum is used downstream."""
    source, fields = (
        (messages, [_dedup_priority(), *_content_columns()])
        if texts is None
        else (texts, _content_columns())
    )
    return source.select("conv_id", "message_id", struct(*fields).alias("content"))


def _build_nodes(messages: DataFrame) -> DataFrame:
    id_type = messages.select("message_id").schema[0].dataType.simpleString()

    def node_key(message_id: Column) -> Column:
        return struct("conv_id", message_id.cast(id_type).alias("message_id"))

    parent_id = col("standing.parent_id")
    return (
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.max(_dedup_priority()).alias("standing"))
        .select(
            node_key(col("message_id")).alias("node"),
            when(parent_id.isNotNull(), node_key(parent_id)).alias("parent"),
            "standing.score",
        )
    )


def _select_best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    """Return every `node` on each top-ranked `path`, with its `depth` from the root."""
    path_scores, ancestor_tables = _compute_path_scores(nodes)
    # Avoid an anti join, which Spark would repeat for each branch of the `path_scores` union.
    joined = path_scores.join(
        nodes.select("parent").distinct(), expr("node = parent"), "left"
    )
    leaves = joined.filter(col("parent").isNull()).select(
        "node",
        "node.conv_id",
        struct((col("total") / col("length")).alias("score"), "length").alias("merit"),
    )
    top_leaves = top_per_group(leaves, ["conv_id"], "merit", "node", branches)
    path = struct(
        "conv_id",
        col("place").alias("rank"),
        col("node.message_id").alias("leaf_id"),
        "merit.score",
        "merit.length",
    )
    depth = (col("merit.length") - 1).alias("depth")
    return _expand_paths(
        top_leaves.select(path.alias("path"), "node", depth), ancestor_tables
    )


def _compute_path_scores(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the path `length` and `total` score of each `node` reachable from a root.

    Also returns a list of ancestor tables, where table n maps a node to the ancestor 2**n levels
    `above` it. Each iteration materializes only the nodes that had not yet reached a root.
    """
    state = nodes.select(
        "node",
        col("parent").alias("above"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    is_resolved = col("above").isNull()
    resolved = state.filter(is_resolved)
    ancestor_tables = []
    prev_count = None
    # Each iteration resolves at least one node to its root, unless only cycles remain.
    while (count := state.filter(~is_resolved).count()) not in (0, prev_count):
        pending = state.filter(~is_resolved)
        prev_count = count
        ancestor_tables.append(pending.select("node", "above"))
        ancestor_state = resolved.union(pending).toDF(
            "above", "next", "more_length", "more_total"
        )
        state = materialize(
            salted_join(pending, ancestor_state, ["above"], "left", ["node"]).select(
                "node",
                col("next").alias("above"),
                (col("length") + zeroifnull("more_length")).alias("length"),
                (col("total") + zeroifnull("more_total")).alias("total"),
            )
        )
        resolved = resolved.union(state.filter(is_resolved))
    return resolved, ancestor_tables


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Add the nodes between each leaf and its root, applying the longest ancestor jumps first."""
    table = RollingTable()
    steps = table.store(leaves)
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        ancestor_steps = salted_join(
            steps, ancestors, ["node"], spread_by=["path"]
        ).select(
            "path", col("above").alias("node"), (col("depth") - 2**level).alias("depth")
        )
        # Drop jumps past the root, which point to a missing parent.
        steps = table.store(steps.unionByName(ancestor_steps.filter(col("depth") >= 0)))
    return steps


def _attach_turn_content(rows: DataFrame) -> DataFrame:
    """Add the message's role and text to each step. A message has at most one step per branch."""
    return (
        rows.groupBy("tree", "conv_id", "message_id")
        .agg(F.max("content").alias("content"), collect_list("step").alias("steps"))
        .select("tree", inline("steps"), "content.role", "content.text")
    )


def _render_conversations(turns: DataFrame) -> DataFrame:
    role = col("role")
    bos = when(col("depth") == 0, chat_template.BOS_TOKEN).otherwise("")
    segments = turns.select(
        "tree",
        "path",
        "depth",
        role,
        concat(bos, chat_template.opening(role)).alias("opening"),
        chat_template.escape_control_tokens(col("text")).alias("body"),
        chat_template.closing(role).alias("closing"),
    )
    turn_text = concat("opening", "body", "closing")
    path_window = Window.partitionBy("tree", "path").orderBy("depth")
    end = F.sum(length(turn_text)).over(path_window) - length("closing")
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_texts = sort_array(collect_list(struct("end", turn_text.alias("piece"))))[
        "piece"
    ]
    loss_spans = sort_array(collect_list(when(role == chat_template.ASSISTANT, span)))
    return (
        segments.withColumn("end", end)
        .groupBy("tree", "path")
        .agg(
            array_join(sorted_texts, "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )
        .select("path.*", "formatted", "loss_spans")
    )
