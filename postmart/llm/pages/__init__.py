"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged by element path. A node is important if its presentation or
content varies between pages, as measured by entropy; anything repeated on every page is
boilerplate. Low-importance subtrees are pruned from each page.

The tree is a DataFrame with one row per node, built by aggregation, so a host of any size is
distributed across all tasks. Noise is detected once per layout (the set of paths a page uses).
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postmart.llm.arrays import split_batches
from postmart.llm.frames import text_as_bytes, checkpoint, text_or_empty
from postmart.llm.pages.dom import Page, parse
from postmart.llm.pages.style_tree import (
    OUTLINE_SCHEMA,
    find_noisy_subtrees,
    outline_of,
)
from postmart.llm.words import as_list
from postmart.relational.joins import lookup_join
from postmart.relational.sizes import repartition_if_small

PageExtractor = Callable[[Page], dict]

_BLOCK_SCHEMA = "layout long, nodes array<long>, blocks array<string>"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, min_pages: int = 3
) -> DataFrame:
    """Return page_id, url and the extracted text for each row of ``pages`` (page_id, url, html).

    The text contains the page's blocks in order, one per line, with HTML entities decoded and
    whitespace collapsed. Subtrees with importance below ``threshold`` are removed. User comments
    and rotating ads vary as much as real content, so they are removed based on their markup, or
    because they are outside the subtree containing a site's titles and most of its content.
    Nodes on fewer than ``min_pages`` pages are not penalised for repetition.

    Null, empty or textless HTML yields an empty text; malformed HTML is parsed on a best-effort
    basis. Pages without a host are grouped as one site. Duplicate rows count as separate pages.
    The largest content block is kept even if all of a site's pages are identical.
    """
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    html_df = repartition_if_small(pages).select(
        "page_id", "url", host.alias("host"), text_as_bytes("html").alias("text")
    )
    outlines = checkpoint(
        _map_pages(html_df.select("host", "text"), outline_of, OUTLINE_SCHEMA)
    )
    noise_df = checkpoint(find_noisy_subtrees(outlines.rows, threshold, min_pages)).rows
    outlines.release()

    joined_df = lookup_join(
        _map_pages(html_df, _extract_article_blocks, _BLOCK_SCHEMA),
        noise_df,
        ["layout"],
        "left",
    )
    noisy_nodes = F.coalesce("noise", F.array())
    content_blocks = F.filter(
        "blocks", lambda _, i: ~F.array_contains(noisy_nodes, F.col("nodes")[i])
    )
    return joined_df.select(
        "page_id", "url", F.array_join(content_blocks, "\n").alias("text")
    )


def _extract_article_blocks(page: Page) -> dict:
    return {
        "layout": page.layout,
        "nodes": [block.node.path for block in page.article],
        "blocks": [block.text for block in page.article],
    }


def _map_pages(
    html_df: DataFrame, describe: PageExtractor, schema_ddl: str
) -> DataFrame:
    """Parse each page, replacing host and text with the columns that ``describe`` returns."""
    extracted_schema = StructType.fromDDL(schema_ddl)
    schema = StructType([*html_df.drop("host", "text").schema, *extracted_schema])
    return html_df.mapInArrow(
        partial(_map_page_batches, describe, to_arrow_schema(extracted_schema)), schema
    )


def _map_page_batches(
    describe: PageExtractor, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        raw_pages = zip(as_list(batch["text"]), as_list(batch["host"]))
        rows = [
            describe(parse(html.decode(errors="replace"), host))
            for html, host in raw_pages
        ]
        passthrough = batch.drop_columns(["host", "text"])
        extracted = pa.RecordBatch.from_pylist(rows, schema)
        yield pa.record_batch(
            [*passthrough.columns, *extracted.columns],
            [*passthrough.column_names, *schema.names],
        )
