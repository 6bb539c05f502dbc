"""Format reply trees as training conversations using only built-in DataFrame functions.

Each message references its parent. Pointer jumping (self-joins that double the distance on each
iteration) sums the scores from every leaf to its root. The top branches are then selected, and the
same jump tables are reused to collect their messages. Each branch is rendered as a single string:

    <|im_start|>user
    Hello<|im_end|>

`&` and `<|` are escaped in message text so that a message cannot inject a turn delimiter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    expr,
    inline,
    lit,
    nanvl,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from vaultmart.llm.jobs import stored, sanitize_text, work_tables
from vaultmart.operators.joins import join_on, union_all
from vaultmart.session import scratch_folder

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_BRANCH_KEY = ("conv_id", "leaf_id")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear parent-child chains.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are preserved.
    """
    turns = turns.select("conv_id", "turn", sanitize_text("role"), sanitize_text())
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.withColumn("message_id", row_number().over(turn_window))
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0 AS score"
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Render the top `branches` branches of each conversation, one string per branch.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is a
    root-to-leaf path, ranked by highest mean score, then greatest length, then lowest leaf id.
    The result has `conv_id`, `leaf_id`, `rank`, `score`, the `formatted` text, and its `loss_mask`:
    the `start` and exclusive `end` offsets, in code points, of each `trained_role` message's text.

    Null roles and texts become empty strings, null scores become 0, and rows with a null `conv_id`
    form one conversation. A message with a null or missing parent is a root. Rows with the same ids
    are deduplicated, keeping the highest score. Messages with a null id, or with no path to a root
    because of a cycle, are dropped. Text is never truncated, other columns are ignored, and empty
    input returns an empty result.
    """
    spark = messages.sparkSession
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    version = struct(
        score.alias("score"), "parent_id", sanitize_text("role"), sanitize_text()
    )
    messages = messages.filter(col("message_id").isNotNull()).groupBy(
        "conv_id", "message_id"
    )
    messages = messages.agg(F.max(version).alias("best"))
    # With columnar storage, the text column is not read again until the branches are selected.
    messages = stored(
        messages.select("conv_id", "message_id", "best.*"), scratch_folder(spark)
    )

    with work_tables(spark) as materialize:
        paths, jump_tables = _compute_root_paths(messages, materialize)
        top_leaves = _select_top_leaves(messages, paths, branches)
        branch_nodes = top_leaves.withColumn("message_id", col("leaf_id"))
        for jump_table in reversed(jump_tables):
            branch_nodes = _with_ancestors(branch_nodes, jump_table)
        branch_nodes = stored(branch_nodes, scratch_folder(spark))
    content = messages.select("conv_id", "message_id", "role", "text")
    return _render_branches(
        _join_messages(branch_nodes, content, "message_id"), trained_role
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(substr(raw_turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1], _TEXT_ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_masked_text(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    # A fixed-width encoding allows slicing by offset without scanning from the start.
    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            # Include the preceding newline so a leading U+FEFF is not read as a byte order mark.
            start = 4 * span.start - 3
            length = 4 * (span.end - span.start + 1)
            line = decode(
                substring(encoded, start.cast("int"), length.cast("int")), "UTF-32"
            )
            return _unescape(substr(line, lit(2)), _TEXT_ESCAPES)

        return transform(loss_mask, decode_span)

    return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]


def _join_messages(
    df: DataFrame, messages: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on `conv_id` and `key`. Messages grow with the input, so never broadcast."""
    return join_on(df, messages.hint("merge"), ["conv_id", key], how)


def _compute_root_paths(
    messages: DataFrame, materialize: Callable
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `length` and score `total` of each message's root path, plus the jump tables.

    The jump tables map each message to its `ancestor` 1, 2, 4, ... levels up. A message is resolved
    once it reaches its root. If an iteration resolves none, only cycles remain and the loop stops.
    """
    parents = messages.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    paths = _join_messages(messages.drop("role", "text"), parents, "parent_id", "left")
    paths = paths.selectExpr(
        "conv_id", "message_id", "ancestor", "1L AS length", "score AS total"
    )
    resolved = []
    jump_tables = []
    pending_count = None
    while True:
        paths = materialize(paths)
        resolved.append(paths.filter("ancestor IS NULL"))
        jump_table = paths.filter("ancestor IS NOT NULL")
        previous_count = pending_count
        pending_count = jump_table.count()
        if pending_count in (0, previous_count):
            return union_all(resolved), jump_tables
        jump_tables.append(jump_table)
        next_hops = union_all([jump_table, *resolved])
        next_hops = next_hops.toDF(
            "conv_id", "ancestor", "next", "more_length", "more_total"
        )
        paths = _join_messages(jump_table, next_hops, "ancestor").selectExpr(
            "conv_id",
            "message_id",
            "next AS ancestor",
            "length + more_length AS length",
            "total + more_total AS total",
        )


def _select_top_leaves(
    messages: DataFrame, paths: DataFrame, branches: int
) -> DataFrame:
    """Return each conversation's top leaves with their `rank`, `score` and depth (`place`)."""
    parents = messages.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = _join_messages(paths, parents, "message_id", "left_anti")
    leaves = leaves.selectExpr(
        "conv_id", "message_id AS leaf_id", "total / length AS score", "length AS place"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("place"), "leaf_id"
    )
    ranked = leaves.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= branches)


def _with_ancestors(nodes: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each branch with the `jump_table` ancestors of the nodes collected so far."""
    node_and_ancestor = """array(
        struct(message_id, place), struct(ancestor AS message_id, place - length AS place)
    )"""
    nodes = _join_messages(nodes, jump_table, "message_id", "left")
    nodes = nodes.select(*_BRANCH_KEY, "rank", "score", inline(expr(node_and_ancestor)))
    return nodes.filter("message_id IS NOT NULL")


def _render_branches(nodes: DataFrame, trained_role: str) -> DataFrame:
    text = _escape(col("text"), _TEXT_ESCAPES)
    role = _escape(col("role"), _ROLE_ESCAPES)
    turn = concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))
    branch_window = Window.partitionBy(*_BRANCH_KEY).orderBy("place")
    nodes = nodes.withColumn(
        "end", F.sum(F.length(turn)).over(branch_window) - len(TURN_END)
    )
    span = struct((col("end") - F.length(text)).alias("start"), "end")
    turns = sort_array(collect_list(struct("place", turn.alias("turn"))))
    loss_mask = sort_array(collect_list(when(col("role") == trained_role, span)))
    return nodes.groupBy(*_BRANCH_KEY, "rank", "score").agg(
        concat_ws("", turns.turn).alias("formatted"), loss_mask.alias("loss_mask")
    )


def _escape(text: Column, escapes: tuple) -> Column:
    for plain, escaped in escapes:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple) -> Column:
    return _escape(
        text, tuple((escaped, plain) for plain, escaped in reversed(escapes))
    )
