"""Detect benchmark items in documents, including copies with different numbers, names and units.

Items and documents are normalized to templates and joined on token window (n-gram) hashes. Matches
at the same relative offset form an alignment, which is kept only if its slots are consistent:
each item value maps to a single replacement, and distinct names stay distinct. Windows are also
joined on their literal wording, because case changes prevent names from being detected.

Tasks prefilter windows with a bounded-size Bloom filter and emit only candidate matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm import templates
from postmart.llm.arrays import (
    to_list_array,
    split_batches,
    valid_window_mask,
    window_hashes,
)
from postmart.llm.frames import (
    text_as_bytes,
    checkpoint,
    select_keyed_texts,
    exclude_documents,
)
from postmart.llm.words import WordEncoder
from postmart.relational.joins import lookup_join
from postmart.relational.sizes import repartition_if_small

# The Bloom filter has one 64-bit block per benchmark window, capped at 32 MiB. Beyond the cap,
# more false positives reach the exact join, which discards them.
_MAX_BLOOM_FILTER_BLOCKS = 2**22

_WINDOW_SCHEMA = (
    "window long, by_template boolean, position int, n_tokens int, tokens array<long>"
)
_WINDOW_KEY = ["window", "by_template"]
_DOCUMENT_KEY = ["doc_id", "variant"]


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens. A shorter item forms a single window, and items shorter than
    ``min_item_tokens`` are skipped as too common. A document is contaminated when matches cover
    at least ``min_tokens`` of an item's tokens, or at least the fraction ``min_share``.

    Slots alone match any list of values, so a template alignment requires a non-slot token and
    ``min_literal_words`` literal words in total. Unchanged names and units count as literals,
    because a capitalized verb at the start of a sentence looks like a name.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_literal_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.7


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (item_id, text).

    Columns: doc_id, variant, item_id, matched_tokens, item_tokens, and reparameterised, which is
    true if any slot value differs. Null and empty texts on either side never match.
    Duplicate rows produce a single match. Document and item IDs may be null.
    """
    items = benchmark.select("item_id", text_as_bytes().alias("text")).distinct()
    items = items.withColumn("item", F.xxhash64("text"))
    texts = items.select("item", "text").distinct()
    index = checkpoint(
        texts.mapInArrow(partial(_item_windows, rules), f"item long, {_WINDOW_SCHEMA}"),
        windows=F.count("*"),
        sizes=F.collect_set(F.size("tokens")),
        bare=F.count_if(_is_slot_only("tokens")),
    )
    bloom_filter = _build_bloom_filter(index.rows, index.measures["windows"])
    candidates = repartition_if_small(select_keyed_texts(docs)).mapInArrow(
        partial(_document_windows, bloom_filter, sorted(index.measures["sizes"])),
        f"doc_id long, variant int, {_WINDOW_SCHEMA}",
    )
    item_windows = index.rows.withColumnsRenamed(
        {"position": "item_position", "tokens": "expected"}
    )
    doc_windows = checkpoint(candidates.drop("n_tokens")).rows
    matches = lookup_join(
        doc_windows.filter(~_is_slot_only("tokens")), item_windows, _WINDOW_KEY, "inner"
    )
    if index.measures["bare"]:
        matches = matches.unionByName(
            _match_slot_only_windows(doc_windows, item_windows, matches)
        )

    covered = _consistent_alignments(matches, rules).withColumn(
        "place", F.explode("places")
    )
    item_matches = covered.groupBy(
        *_DOCUMENT_KEY, "item", F.col("n_tokens").alias("item_tokens")
    ).agg(
        F.size(F.collect_set("place")).alias("matched_tokens"),
        F.max("reparameterised").alias("reparameterised"),
    )
    threshold = F.least(F.lit(rules.min_tokens), F.col("item_tokens") * rules.min_share)
    item_matches = checkpoint(
        item_matches.filter(F.col("matched_tokens") >= threshold)
    ).rows
    index.release()
    return lookup_join(
        item_matches, items.select("item", "item_id"), ["item"], "inner"
    ).select(
        *_DOCUMENT_KEY, "item_id", "matched_tokens", "item_tokens", "reparameterised"
    )


def assess_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the longest item match for each input row.

    Match columns are item_id, matched_tokens and reparameterised (null, 0 and false if no match).
    """
    longest = F.max(F.struct("matched_tokens", "item_id", "reparameterised")).alias(
        "longest"
    )
    doc_key = F.struct(*_DOCUMENT_KEY).alias("document")
    matches = find_contamination(docs, benchmark, rules).groupBy(doc_key)
    matches = matches.agg(F.count("*").alias("n_items"), longest)
    joined = select_keyed_texts(docs).select(doc_key).join(matches, "document", "left")
    return joined.select("document.doc_id", "n_items", "longest.*").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("matched_tokens", F.lit(0)).cast("long").alias("matched_tokens"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by ``find_contamination``."""
    return exclude_documents(docs, find_contamination(docs, benchmark, rules))


def _match_slot_only_windows(
    doc_windows: DataFrame, item_windows: DataFrame, seed_matches: DataFrame
) -> DataFrame:
    """Match slot-only windows within the alignments established by ``seed_matches``.

    Joining on the hash alone would cross join every position in a numeric table with every list.
    """
    doc_key = F.struct(*_DOCUMENT_KEY).alias("document")
    alignments = (
        seed_matches.filter("by_template")
        .select(doc_key, "item", _alignment_shift())
        .distinct()
    )
    expected = lookup_join(
        alignments, item_windows.filter(_is_slot_only("expected")), ["item"], "inner"
    )
    expected = expected.withColumn("position", F.col("item_position") + F.col("shift"))
    slot_only = doc_windows.filter(_is_slot_only("tokens")).select("*", doc_key)
    slot_only = slot_only.join(expected, ["document", "position", *_WINDOW_KEY])
    return slot_only.drop("document", "shift")


def _is_slot_only(tokens_col: str) -> Column:
    return F.col("by_template") & F.forall(
        tokens_col, lambda code: _token_kind(code) != templates.WORD
    )


def _token_kind(code: Column) -> Column:
    return code.bitwiseAND(2**templates.KIND_BITS - 1)


def _alignment_shift() -> Column:
    return (F.col("position") - F.col("item_position")).alias("shift")


def _consistent_alignments(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return each slot-consistent alignment's item positions and whether any slot value changed."""
    alignment_key = [*_DOCUMENT_KEY, "item", "n_tokens", "by_template"]
    token_pairs = F.posexplode(F.arrays_zip("expected", "tokens")).alias("step", "pair")
    tokens = matches.select(
        *alignment_key, _alignment_shift(), "item_position", token_pairs
    )
    old = F.col("pair.expected")
    new = F.col("pair.tokens")
    kind = _token_kind(old)
    position = F.col("item_position") + F.col("step")
    slot = F.struct(kind.alias("kind"), old.alias("old"), new.alias("new"))
    alignments = tokens.groupBy(*alignment_key, "shift").agg(
        F.collect_set(position).alias("places"),
        F.collect_set(
            F.when((old == new) & (kind != templates.NUMBER), position)
        ).alias("literal"),
        F.collect_set(
            F.when(F.col("by_template") & (kind != templates.WORD), slot)
        ).alias("slots"),
    )
    alignments = alignments.filter(
        ~F.col("by_template") | (F.size("literal") >= rules.min_literal_words)
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter("slots", lambda x: x["kind"] == templates.NAME)
    consistent = alignments.filter(
        all_distinct(F.col("slots")["old"]) & all_distinct(name_slots["new"])
    )
    changed = F.exists("slots", lambda x: x["old"] != x["new"])
    return consistent.select(*alignment_key, "places", changed.alias("reparameterised"))


def _build_bloom_filter(index: DataFrame, n_windows: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter. Each window hash sets two bits in one block."""
    blocks = np.zeros(
        min(2 ** n_windows.bit_length(), _MAX_BLOOM_FILTER_BLOCKS), np.int64
    )
    block_index = (
        F.shiftrightunsigned("window", 32).bitwiseAND(len(blocks) - 1).alias("cell")
    )
    bitmask = F.expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))"
    )
    block_masks = (
        index.groupBy(block_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return index.sparkSession.sparkContext.broadcast(blocks)


def _might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = blocks[(hashes >> 32) & (len(blocks) - 1)]
    return ((bits >> (hashes & 63)) & (bits >> ((hashes >> 6) & 63)) & 1).astype(bool)


def _item_windows(
    rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = WordEncoder(templates.encode_words, np.uint64)
    for batch in split_batches(batches):
        codes, offsets = encode(batch["text"])
        lengths = np.diff(offsets)
        sizes = np.where(
            lengths < rules.min_item_tokens, 0, np.minimum(lengths, rules.window)
        )
        for size in set(sizes.tolist()) - {0}:
            starts = np.flatnonzero(
                valid_window_mask(offsets, size) & np.repeat(sizes == size, lengths)
            )
            for by_template, hashes in _iter_window_hashes(codes, size):
                yield _build_window_batch(
                    batch, codes, offsets, size, starts, hashes, by_template
                )


def _document_windows(
    screen: Broadcast, sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = WordEncoder(templates.encode_words, np.uint64)
    for batch in split_batches(batches):
        codes, offsets = encode(batch["text"])
        for size in sizes:
            for by_template, hashes in _iter_window_hashes(codes, size):
                starts = np.flatnonzero(
                    valid_window_mask(offsets, size)
                    & _might_contain(screen.value, hashes)
                )
                yield _build_window_batch(
                    batch, codes, offsets, size, starts, hashes, by_template
                )


def _iter_window_hashes(
    codes: np.ndarray, size: int
) -> Iterator[tuple[bool, np.ndarray]]:
    yield True, window_hashes(templates.to_template_codes(codes), size).view(np.int64)
    yield False, window_hashes(templates.to_lexical_codes(codes), size).view(np.int64)


def _build_window_batch(
    batch: pa.RecordBatch,
    codes: np.ndarray,
    offsets: np.ndarray,
    size: int,
    starts: np.ndarray,
    hashes: np.ndarray,
    by_template: bool,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts``, with their source rows' key columns."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    keys = batch.drop_columns("text").take(row_indices)
    tokens = codes.view(np.int64)[(starts[:, None] + np.arange(size)).ravel()]
    windows = {
        "window": hashes[starts],
        "by_template": np.full(len(starts), by_template),
        "position": (starts - offsets[row_indices]).astype(np.int32),
        "n_tokens": np.diff(offsets)[row_indices].astype(np.int32),
        "tokens": to_list_array(tokens, np.arange(len(starts) + 1) * size),
    }
    return pa.record_batch({**dict(zip(keys.column_names, keys.columns)), **windows})
