"""Tests for reply threads and mention PageRank against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest

from postmart.operators.mentions import compute_mention_pagerank
from postmart.operators.threads import resolve_thread_roots
from postmart.queries.snapshot import Snapshot
from postmart.storage.scratch import scratch_scope
from tests.support import data_dir, make_df, rows_of


def find_root_and_depth(parents, message_id):
    visited = []
    while parents[message_id] in parents:
        if message_id in visited:
            return None, None
        visited.append(message_id)
        message_id = parents[message_id]
    return message_id, len(visited)


def assert_roots(spark, parents):
    rows = [
        {
            "row_id": child,
            "channel_name": "c",
            "message_id": child,
            "reply_to_msg_id": parent,
        }
        for child, parent in parents.items()
    ]
    schema = (
        "row_id bigint, channel_name string, message_id bigint, reply_to_msg_id bigint"
    )
    actual_df = resolve_thread_roots(make_df(spark, schema, rows))
    expected = [
        (child, *find_root_and_depth(parents, child)) for child in sorted(parents)
    ]
    assert rows_of(actual_df, "message_id", "root_message_id", "depth") == expected


@pytest.mark.parametrize("depth", [0, 2, 3, 4, 15, 16])
def test_thread_roots_at_iteration_boundaries(spark, depth):
    assert_roots(spark, {step: step - 1 for step in range(depth + 1)})


def test_thread_roots_with_deep_chains_cycles_and_skew(spark):
    rng = random.Random(5)
    parents = {
        n: rng.choice([None, rng.randrange(400)] + [n + 1] * 9) for n in range(400)
    }
    parents |= {1000 + n: 999 + n for n in range(300)}
    parents |= {2000 + n: 2000 + (n + 1) % 64 for n in range(70)}
    parents |= {3000 + n: 1200 for n in range(400)}
    assert_roots(spark, parents)


def assert_ranks(messages_df):
    posts = rows_of(messages_df, "channel_name", "message_text")
    edges = [
        (channel, mention.lower())
        for channel, text in posts
        for mention in re.findall(r"@([A-Za-z0-9_-]+)", text or "")
        if mention.lower() != channel
    ]
    posting_channels = {channel for channel, _ in posts}
    nodes = sorted(posting_channels | {target for _, target in edges})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for channel, target in edges:
        adjacency[nodes.index(channel), nodes.index(target)] += 1
    transition_matrix = np.where(
        adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1.0
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport
    )

    actual = rows_of(compute_mention_pagerank(messages_df))
    expected_nodes = [
        (node, node in posting_channels, n)
        for node, n in zip(nodes, adjacency.sum(axis=0))
    ]
    assert [row[:3] for row in actual] == expected_nodes
    assert np.abs(np.array([row[3] for row in actual]) - expected_ranks).sum() < 1e-7


def test_pagerank_matches_exact_solution_on_sample_data(spark):
    assert_ranks(Snapshot(spark, data_dir("sf0.001")).messages())


def test_pagerank_with_self_mentions_and_channels_without_posts(odd):
    with scratch_scope() as scratch_tables:
        assert_ranks(odd.messages())
        assert (
            sum(table.exists() for table in scratch_tables) == 1 < len(scratch_tables)
        )
    assert not any(table.exists() for table in scratch_tables)


def test_pagerank_is_empty_for_empty_input(spark, empty_dir):
    assert compute_mention_pagerank(Snapshot(spark, empty_dir).messages()).isEmpty()
