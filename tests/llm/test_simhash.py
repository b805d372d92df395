"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random

import pytest

from postmart.llm.components import connected_components
from postmart.llm.simhash import (
    anchor_offsets,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import reference_simhash_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df


def make_corpus():
    """Build a corpus with chains of small edits and one large cluster of near-duplicates."""
    rng, texts = random.Random(4), []
    for seed in range(6):
        words = generate_text(seed, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = generate_text(rng.random(), 1).upper()
            texts.append(" ".join(words))
    texts += [f"{generate_text(9, 150)} {n}" for n in range(100)] + [
        generate_text(10, 20_000)
    ]
    return (
        list(zip(rng.sample(range(1000), len(texts)), texts))
        + EDGE_CASE_ROWS
        + [(None, "")]
    )


@pytest.mark.parametrize("distance, tile_rows", [(3, 8), (4, 4096)])
def test_groups_match_all_pairs_reference(choppy_spark, distance, tile_rows):
    groups = find_near_duplicate_groups(
        make_documents_df(choppy_spark, make_corpus()), 3, distance, tile_rows
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        reference_simhash_groups(make_corpus(), distance)
    )
    assert 10 < len({row[2] for row in actual}) < len({row[1] for row in actual}) / 2


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    docs = make_documents_df(
        spark, [(8, text), (7, text.replace(" ", "\n ")), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(doc_id,) for doc_id in (-5, 7, 9001, 9002, 9002, None, 2**62)]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(expected)


def test_anchor_code_has_covering_radius_one():
    assert [len(offsets) for offsets in anchor_offsets(1)] == [1] * 32
    assert [len(offsets) for offsets in anchor_offsets(2)] == [1] + [16] * 31


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(-500, 500), 200)
    chains = nodes[:150], nodes[150:]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges = [{"node": max(pair), "parent": min(pair)} for pair in pairs]
    actual = connected_components(
        make_df(spark, "node long, parent long", edges)
    ).collect()
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
