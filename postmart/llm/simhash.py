"""Near-duplicate detection using SimHash and an anchor-point similarity join (Afrati et al., 2012).

Fingerprints within Hamming distance d differ in at most d // 2 bits in at least one of two
disjoint 31-bit fields. A field's anchors are the 2**26 codewords of the length-31 Hamming code,
which has covering radius 1: every value has exactly one nearest codeword, its home anchor. Each
fingerprint is replicated to every anchor within distance 1 + d // 2, so it reaches the home anchor
of each neighbour, where the full fingerprints are compared. For d = 3 the replication factor is at
most 32. An equally selective code over all 64 bits would need many thousands of copies.

Fingerprints are deduplicated before the join, skewed anchors are split into tiles of bounded size,
and tasks emit a spanning forest of their edges instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.arrays import (
    iter_chunk_ranges,
    ragged_indices,
    concat_ranges,
    run_offsets,
    iter_text_batches,
    valid_window_mask,
)
from postmart.llm.components import connected_components, local_connected_components
from postmart.llm.frames import (
    join_findings,
    text_as_bytes,
    checkpoint,
    doc_id,
    checkpoint_findings,
    text_variant,
)
from postmart.llm.words import as_list, split_words
from postmart.relational.joins import lookup_join
from postmart.relational.sizes import repartition_if_small

SEED = 42
MAX_DISTANCE = 5

_FIELD_BITS = 31
_FIELD_SHIFTS = (0, 32)
_CHECK_BITS = 5
_TILE_KEY = ["anchor", "home_slice", "visitor_slice"]
_COMPARISON_BATCH_SIZE = 2**20
_MAX_BATCH_BYTES = 2**18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each row's doc_id, variant, fingerprint and component_id (its group's minimum doc_id).

    ASCII letters are lowercased and every shingle, including repeats, is hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words forms a single shingle; null or blank text has fingerprint zero and is
    matched like any other. Fingerprints match if their Hamming distance is at most
    ``max_distance``, and groups are the connected components of those matches.

    Rows with a null doc_id have no group and are excluded from matching. ``tile_rows`` limits the
    number of fingerprints compared per tile; it does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"need shingles of 1 word or more, and a distance of 0 to {MAX_DISTANCE}"
        )
    columns = (
        doc_id(),
        text_variant().alias("variant"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints_df = checkpoint(repartition_if_small(docs).select(*columns)).rows
    with_id_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
    aggregated_df = with_id_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"), (F.count("*") > 1).alias("is_shared")
    )
    distinct_df = checkpoint(aggregated_df).rows
    groups_df = _assign_groups(
        distinct_df,
        connected_components(
            _find_similarity_edges(distinct_df, max_distance, tile_rows)
        ),
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("leader", "doc_id"))
    return lookup_join(fingerprints_df, groups_df, ["fingerprint"], "left").select(
        "doc_id", "variant", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum doc_id in each near-duplicate group.

    Only one row is kept even if that doc_id is repeated. Rows with a null doc_id belong to no
    group and are always kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    members_df = (
        groups_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "variant")
        .agg(
            F.max(F.col("doc_id") == F.col("component_id")).alias("leads"),
            F.count("*").alias("copies"),
        )
    )
    duplicates_df = members_df.filter("NOT leads OR copies > 1").drop("copies")
    findings = checkpoint_findings(duplicates_df, repeated_leaders=F.count_if("leads"))
    joined_df, finding_col = join_findings(docs, findings)
    deduplicated_df = joined_df.filter(F.col(finding_col).isNull())
    if findings.measures["repeated_leaders"]:
        deduplicated_df = deduplicated_df.union(
            joined_df.filter(F.col(finding_col)["leads"]).dropDuplicates([finding_col])
        )
    return deduplicated_df.drop(finding_col)


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""

    def compute_simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(batch, shingle_words)
            for batch in iter_text_batches(texts, _MAX_BATCH_BYTES)
        ]
        return pa.array(np.concatenate(chunks))

    return F.arrow_udf(compute_simhash, "long")(text_as_bytes())


def anchor_offsets(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks to all codewords within ``radius``, home anchor first.

    A field's syndrome is the XOR of i + 1 over its set bits i. Codewords have syndrome 0.
    """
    offsets = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_FIELD_BITS), weight):
            syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
            offsets[syndrome].append(sum(1 << bit for bit in bits))
    return offsets


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    word_counts = np.diff(offsets)
    starts = np.flatnonzero(valid_window_mask(offsets, shingle_words))
    columns = [words.take(starts + step) for step in range(shingle_words)]
    shingles = as_list(pc.binary_join_element_wise(*columns, b" "))
    text_indices, _ = ragged_indices(np.maximum(word_counts - shingle_words + 1, 0))
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    shingles += [
        b" ".join(as_list(words[offsets[row] : offsets[row + 1]])) for row in short_rows
    ]
    text_indices = np.concatenate([text_indices, short_rows])

    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _assign_groups(distinct_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's minimum doc_id, as ``leader``."""
    members_df = parents_df.select(
        F.col("node").alias("fingerprint"), "parent"
    ).unionByName(
        parents_df.select(F.col("parent").alias("fingerprint"), "parent").distinct()
    )
    joined_df = distinct_df.join(members_df, "fingerprint", "left").filter(
        "is_shared OR parent IS NOT NULL"
    )
    components_df = checkpoint(
        joined_df.withColumn("parent", F.coalesce("parent", "fingerprint"))
    ).rows
    min_ids_df = checkpoint(
        components_df.groupBy("parent").agg(F.min("least").alias("leader"))
    ).rows
    groups_df = lookup_join(components_df, min_ids_df, ["parent"], "inner")
    return checkpoint(groups_df.select("fingerprint", "leader")).rows


def _find_similarity_edges(
    distinct_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return enough (node, parent) edges to connect all fingerprints within ``max_distance``."""
    anchored_df = _assign_anchors(distinct_df, 1 + max_distance // 2)
    anchor_counts_df = anchored_df.groupBy("anchor").agg(
        F.count_if("at_home").alias("homes"), F.count("*").alias("n")
    )
    candidate_anchors_df = anchor_counts_df.filter("homes > 0 AND n > 1").select(
        "anchor",
        F.ceil(F.col("homes") / tile_rows).alias("home_slices"),
        F.ceil(F.col("n") / tile_rows).alias("visitor_slices"),
    )
    candidates_df = lookup_join(
        anchored_df, checkpoint(candidate_anchors_df).rows, ["anchor"], "inner"
    )
    tiled_df = candidates_df.select("anchor", "fingerprint", F.inline(_assign_tiles()))
    sorted_df = tiled_df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "is_host"
    )
    return sorted_df.mapInArrow(
        partial(_compare_tiles, max_distance), "node long, parent long"
    )


def _assign_anchors(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within ``radius`` of one of its fields."""
    fields = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**_FIELD_BITS - 1)
        + (field_index << _FIELD_BITS)
        for field_index, shift in enumerate(_FIELD_SHIFTS)
    ]

    def compute_syndrome_bit(bit: int) -> Column:
        parity_mask = sum(
            1 << position
            for position in range(_FIELD_BITS)
            if (position + 1) >> bit & 1
        )
        return F.bit_count(F.col("field").bitwiseAND(parity_mask)) % 2 * 2**bit

    syndrome = reduce(add, map(compute_syndrome_bit, range(_CHECK_BITS)))
    offsets = F.from_json(F.lit(str(anchor_offsets(radius))), "array<array<long>>")[
        syndrome
    ]
    fields_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*fields)).alias("field")
    )
    return fields_df.select("*", F.posexplode(offsets).alias("rank", "offset")).select(
        F.col("field").bitwiseXOR(F.col("offset")).alias("anchor"),
        "fingerprint",
        (F.col("rank") == 0).alias("at_home"),
    )


def _assign_tiles() -> Column:
    """Return a fingerprint's tiles in its anchor's comparison grid.

    Every fingerprint is assigned one grid column on the probe (visitor) side. At its home anchor,
    it is also assigned one grid row on the build (host) side.
    """

    def hash_to_slice(count_col: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(count_col))

    def list_slices(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    def make_tile(home_slice: Column, visitor_slice: Column, is_host: bool) -> Column:
        tile = home_slice.alias("home_slice"), visitor_slice.alias("visitor_slice")
        return F.struct(*tile, F.lit(is_host).alias("is_host"))

    probe_tiles = F.transform(
        list_slices("home_slices"),
        lambda i: make_tile(i, hash_to_slice("visitor_slices"), False),
    )
    build_tiles = F.transform(
        list_slices("visitor_slices"),
        lambda i: make_tile(hash_to_slice("home_slices"), i, True),
    )
    return F.when(F.col("at_home"), F.concat(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        is_host = batch["is_host"].to_numpy(zero_copy_only=False)
        offsets = _tile_offsets(batch)
        tile_indices, _ = ragged_indices(np.diff(offsets))
        build_rows = np.flatnonzero(is_host)
        probe_starts = offsets[tile_indices[build_rows]]
        probe_counts = np.bincount(tile_indices[~is_host], minlength=len(offsets))[
            tile_indices[build_rows]
        ]
        nodes = parents = np.empty(0, np.int64)
        for start, end in iter_chunk_ranges(probe_counts, _COMPARISON_BATCH_SIZE):
            left = np.repeat(
                fingerprints[build_rows[start:end]], probe_counts[start:end]
            )
            right = fingerprints[
                concat_ranges(probe_starts[start:end], probe_counts[start:end])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, parents = local_connected_components(
                np.concatenate([nodes, left[is_match]]),
                np.concatenate([parents, right[is_match]]),
            )
        yield pa.record_batch({"node": nodes, "parent": parents})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_offsets(rows)[-2]
        pending = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from pending


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))
