"""Build the site style tree, score the importance of its nodes and detect noisy subtrees."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.pages.dom import Page, digest
from postmart.llm.pages.markup import PROSE_TAGS
from postmart.relational.joins import lookup_join

OUTLINE_SCHEMA = (
    "layout long, "
    "tree array<struct<node: long, parent: long, in_article: boolean, has_title: boolean>>, "
    "features array<struct<node: long, feature: long, chars: int, prose_chars: int>>"
)

# Each additional style shifts weight from a node's descendants to its own presentation entropy.
_ATTENUATION = 0.9


def outline_of(page: Page) -> dict:
    """Return the layout, nodes and features that a page contributes to the site style tree.

    A node's features are its style (the sequence of its children, with a character count of 0)
    and its texts. Link text counts as prose only in paragraphs inside a main or article element.
    """
    features = {
        (node.path, digest(repr(list(node.children))), 0, 0) for node in page.nodes
    }
    for node, tag, text, link_chars in page.blocks:
        is_prose = node.in_content and tag in PROSE_TAGS and tag != "li"
        prose_chars = len(text) if is_prose else len(text) - link_chars
        features.add((node.path, digest(f"text {text}"), len(text), prose_chars))
    article_nodes = {block.node for block in page.article}
    title_nodes = {block.node for block in page.article if block.tag == "h1"}
    tree = [
        (
            node.path,
            node.parent and node.parent.path,
            node in article_nodes,
            node in title_nodes,
        )
        for node in page.nodes
    ]
    return {"layout": page.layout, "tree": tree, "features": sorted(features)}


def compute_node_importance(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Compute pages, styles, presentation, content and chars (mean per page) for each node.

    For a node on m pages, ``presentation`` is the base-m entropy of its styles. ``content`` is one
    minus the length-weighted mean base-m entropy of each distinct text's distribution over the
    pages. Both range from 0 (identical on every page) to 1 (different on every page).
    """
    feature_counts_df = (
        outlines.select(F.inline("features"))
        .groupBy("node", "feature")
        .agg(
            F.count("*").alias("n"),
            F.max("chars").alias("chars"),
            F.max("prose_chars").alias("prose"),
        )
    )
    n, is_style = F.col("n"), F.col("chars") == 0
    node_stats_df = feature_counts_df.groupBy("node").agg(
        F.sum(F.when(is_style, n)).alias("pages"),
        F.count_if(is_style).alias("styles"),
        F.sum(F.when(is_style, n * F.log(n))).alias("style_logs"),
        F.sum("chars").alias("distinct_chars"),
        F.sum("prose").alias("prose"),
        F.sum(F.col("prose") * F.log(n)).alias("prose_logs"),
        F.sum(n * F.col("chars")).alias("all_chars"),
    )
    n_pages = F.col("pages")
    to_base_m = F.when(n_pages >= max(2, min_pages), 1 / F.log(n_pages)).otherwise(0.0)
    informative_chars = F.col("prose") - F.col("prose_logs") * to_base_m
    return node_stats_df.select(
        "node",
        "pages",
        "styles",
        (1 - F.col("style_logs") / n_pages * to_base_m).alias("presentation"),
        F.coalesce(F.try_divide(informative_chars, "distinct_chars"), F.lit(0.0)).alias(
            "content"
        ),
        (F.col("all_chars") / n_pages).alias("chars"),
    )


def find_noisy_subtrees(
    outlines: DataFrame, threshold: float, min_pages: int
) -> DataFrame:
    """Return the article nodes in noisy subtrees as ``noise``, for each layout that has any."""
    layouts_df = outlines.select("layout", "tree").distinct()
    nodes_df = layouts_df.select("layout", F.posexplode("tree").alias("place", "at"))
    nodes_df = nodes_df.select("layout", "place", "at.*")
    scored_df = lookup_join(
        nodes_df, compute_node_importance(outlines, min_pages), ["node"], "inner"
    )
    node_cols = [name for name in scored_df.columns if name not in ("layout", "place")]
    preorder_nodes = F.sort_array(F.collect_list(F.struct("place", *node_cols)))
    trees_df = scored_df.groupBy("layout").agg(preorder_nodes.alias("tree"))
    noise_df = trees_df.mapInArrow(
        partial(_detect_layout_noise, threshold, min_pages),
        "layout long, noise array<long>",
    )
    return noise_df.filter(F.size("noise") > 0)


def _detect_layout_noise(
    threshold: float, min_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        noise = [
            _find_noisy_nodes(tree.as_py(), threshold, min_pages)
            for tree in batch["tree"]
        ]
        yield batch.select(["layout"]).append_column(
            "noise", pa.array(noise, pa.list_(pa.int64()))
        )


def _find_noisy_nodes(tree: list[dict], threshold: float, min_pages: int) -> list[int]:
    """Return the article nodes in low-importance subtrees or outside the main content subtree."""
    _score_subtrees(tree)
    article_nodes = [node for node in tree if node["in_article"]]
    if not article_nodes:
        return []
    main_node = max(
        article_nodes,
        key=lambda node: (round(node["chars"] * node["content"], 6), node["chars"]),
    )
    main_and_ancestors = {main_node["node"]}
    for node in reversed(tree):
        if node["node"] in main_and_ancestors:
            main_and_ancestors.add(node["parent"])

    # Find the smallest subtree with the main node, the title and at least half of the total score.
    content_root = tree[0]
    for node in tree:
        is_candidate = node["node"] in main_and_ancestors and node["pages"] >= min_pages
        if (
            is_candidate
            and node["has_title"]
            and 2 * node["worth"] >= tree[0]["worth"] > 0
        ):
            content_root = node
    content_paths = {content_root["node"]}
    for node in tree:
        if node["parent"] in content_paths and (
            node["importance"] >= threshold or node["node"] in main_and_ancestors
        ):
            content_paths.add(node["node"])
    return [node["node"] for node in article_nodes if node["node"] not in content_paths]


def _score_subtrees(tree: list[dict]) -> None:
    """Annotate each node in place with its subtree's text ``size`` and text score (``worth``).

    A subtree's ``importance`` is a weighted average of its root's presentation entropy and its
    text score per character.
    """
    nodes_by_path = {node["node"]: node for node in tree}
    for node in tree:
        node["size"] = node["chars"] * node["in_article"]
        node["worth"] = node["size"] * node["content"]
    for node in reversed(tree):
        presentation_weight = 1 - _ATTENUATION ** node["styles"]
        score_per_char = node["worth"] / node["size"] if node["size"] else 0.0
        node["importance"] = (
            presentation_weight * node["presentation"]
            + (1 - presentation_weight) * score_per_char
        )
        if parent := nodes_by_path.get(node["parent"]):
            parent["size"] += node["size"]
            parent["worth"] += node["size"] * max(score_per_char, node["importance"])
            parent["has_title"] |= node["has_title"]
