"""Tests for formatting reply trees with the chat template. All conversations are synthetic."""

import random

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows
from vaultmart.llm.chat_format import (
    format_reply_trees,
    extract_masked_text,
    parse_turns,
    turns_to_messages,
)

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "message_id": "bigint",
    "parent_id": "bigint",
    "role": "string",
    "text": "string",
    "score": "int",
}
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<",
    "|",
    "&",
    "&lt;|",
    "&amp;",
    "\n",
    "😀",
    "\ufeff",
    "ok",
]


def collect_parsed_conversations(conversations, *columns: str) -> list[tuple]:
    turns = parse_turns("formatted")
    masked = extract_masked_text("formatted", "loss_mask")
    return collect_sorted_rows(
        conversations.select(*columns, turns.alias("turns"), masked.alias("masked"))
    )


def test_top_ranked_branches_round_trip(spark):
    rng = random.Random(14)
    messages = []
    expected = []
    for conv_id in (None, *range(30)):
        paths = {None: []}
        for message_id in range(rng.randint(1, 40)):
            parent_id = rng.choice(list(paths)[-3:])
            role = rng.choice(["user", "assistant", "odd\n<|role"])
            text = "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 5)))
            messages.append(
                (conv_id, message_id, parent_id, role, text, rng.randint(-2, 2))
            )
            paths[message_id] = [*paths[parent_id], messages[-1]]
        leaves = paths.keys() - {
            message[2] for path in paths.values() for message in path
        }
        mean_scores = {
            leaf: sum(message[5] for message in paths[leaf]) / len(paths[leaf])
            for leaf in leaves
        }
        ranked_leaves = sorted(
            leaves, key=lambda leaf: (-mean_scores[leaf], -len(paths[leaf]), leaf)
        )
        for rank, leaf in enumerate(ranked_leaves[:2], 1):
            turns = [message[3:5] for message in paths[leaf]]
            masked = [text for role, text in turns if role == "assistant"]
            expected.append((conv_id, rank, leaf, turns, masked))
    result = format_reply_trees(
        with_conflicting_columns(create_df(spark, MESSAGE_SCHEMA, messages)), branches=2
    )
    assert collect_parsed_conversations(
        result, "conv_id", "rank", "leaf_id"
    ) == sort_rows(expected)
    assert "Python" not in physical_plan(result)


def test_malformed_trees_keep_only_reachable_messages(spark):
    messages = [
        (1, 1, 99, "user", "an orphan", None),
        *[(1, 2, 1, "assistant", "Hi", 5)] * 2,
        (1, 2, 1, "assistant", "a worse version", 4),
        (1, None, 2, "user", "no id", 9),
        (2, 1, 2, "user", "a cycle", 1),
        (2, 2, 1, "user", "a cycle", 1),
        (2, 3, 2, "user", "under a cycle", 1),
    ]
    result = format_reply_trees(create_df(spark, MESSAGE_SCHEMA, messages))
    formatted = (
        "<|im_start|>user\nan orphan<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert collect_sorted_rows(result) == [(1, 2, 1, 2.5, formatted, [(59, 61)])]


def test_selects_best_branch_with_high_fan_out(spark):
    replies = spark.range(1, 50_000).selectExpr(
        "1L", "id", "0L", "'assistant'", "concat('reply ', id)", "int(id = 777)"
    )
    messages = create_df(
        spark, MESSAGE_SCHEMA, [(1, 0, None, "user", "question", 0)]
    ).union(replies)
    result = format_reply_trees(messages)
    expected_turns = [("user", "question"), ("assistant", "reply 777")]
    assert collect_parsed_conversations(result) == [(expected_turns, ["reply 777"])]
    assert "Broadcast" not in physical_plan(result)


def test_all_turns_are_kept_in_deterministic_order(spark):
    long_text = "long " * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        *[(1, 2, "user", "b")] * 2,
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    result = format_reply_trees(
        turns_to_messages(
            with_conflicting_columns(create_df(spark, TURN_SCHEMA, turns))
        )
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        *[("user", "b")] * 2,
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert collect_parsed_conversations(result) == [(expected_turns, [long_text])]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_reply_trees(
            turns_to_messages(create_df(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )
