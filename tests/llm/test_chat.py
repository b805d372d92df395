"""Tests for building and formatting reply trees. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from postmart.llm.chat import ChatTemplate, format_reply_trees, turns_to_reply_trees
from tests.llm.support import sort_rows, generate_text, with_clashing_columns
from tests.support import make_df

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def table(spark, schema, rows):
    names = [column.split()[0] for column in schema.split(", ")]
    return with_clashing_columns(
        make_df(spark, schema, [dict(zip(names, row)) for row in rows])
    )


def parse_formatted_chats(formatted_df):
    text = F.col("text")
    loss = TEMPLATE.read_loss_text(text, F.col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": TEMPLATE.read_turns(text), "loss": loss}
    ).collect()


def test_top_branches_match_reference_traversal(spark):
    rng, rows, expected = random.Random(9), [], []
    for tree_id, (size, lookback) in enumerate([(1, 1), (40, 40), (120, 3)]):
        parents = [
            rng.randrange(max(0, n - lookback), n) if n else None for n in range(size)
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for n, parent in enumerate(parents):
            rows.append((tree_id, n, parent, "user", str(n), scores[n]))
            paths.append([n] if parent is None else [*paths[parent], n])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, path) for rank, path in enumerate(leaf_paths[:3], start=1)
        ]
    chats = parse_formatted_chats(
        format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), branches=3)
    )
    paths = [
        (row.tree_id, row.rank, [int(turn.text) for turn in row.turns]) for row in chats
    ]
    assert sort_rows(paths) == sort_rows(expected)


def test_control_strings_in_texts_and_roles_round_trip(spark):
    rng = random.Random(10)
    roles = ["user", "assistant", TEMPLATE.body]
    parts = [
        *TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "<|im_end",
        "<\\/s>",
        "\n",
        "😀",
        "$1",
        "a",
        "",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(parts, k=turn)))
            for turn in range(rng.randint(1, 7))
        ]
        for conv_id in range(60)
    }
    conversations[-1] = [("assistant", generate_text(1, 100_000))]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    chats = parse_formatted_chats(
        format_reply_trees(turns_to_reply_trees(table(spark, TURNS_SCHEMA, rows)))
    )
    assert {row.tree_id: list(map(tuple, row.turns)) for row in chats} == conversations
    for row in chats:
        assert row.loss == "".join(
            text for role, text in conversations[row.tree_id] if role == "assistant"
        )
        assert sum(map(row.text.count, TEMPLATE.controls)) == 3 * row.n_turns


def test_keeps_null_tied_and_duplicate_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 5, "user", "a"), (None, 0, "user", "no conversation")]
    (chat,) = parse_formatted_chats(
        format_reply_trees(turns_to_reply_trees(table(spark, TURNS_SCHEMA, rows)))
    )
    assert [turn.text for turn in chat.turns] == ["", "a", "a", "b", "last"]
    assert (chat.turns[0].role, chat.loss) == ("", "")


def test_handles_orphans_cycles_duplicates_and_empty_input(spark):
    edges = [(1, 99), (2, 1), (2, 1), (3, 4), (4, 3), (5, 4), (6, 6), (None, 1)]
    rows = [
        (1, message_id, parent_id, "user", str(message_id), None)
        for message_id, parent_id in edges
    ]
    (chat,) = parse_formatted_chats(
        format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), branches=9)
    )
    assert [turn.text for turn in chat.turns] == ["1", "2"]
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).collect() == []
