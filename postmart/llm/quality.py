"""Quality filtering with heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on the relative frequencies of word unigrams, word bigrams
and character n-grams (over UTF-8 bytes), all hashed into one fixed-size weight vector. Documents
are scored within each partition in Arrow batches, so scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    mix_hashes,
    row_sums,
    split_batches,
    iter_text_batches,
    valid_window_mask,
    window_hashes,
)
from postmart.llm.calibration import Calibration, calibrate, sigmoid
from postmart.llm.frames import text_as_bytes, doc_id
from postmart.llm.words import IndexedWords, as_list, index_words
from postmart.relational.sizes import repartition_if_small

# Heuristic rules: reject documents with too few words or too many words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Minimum predicted probability of good quality required to keep a document.
KEEP_THRESHOLD = 0.5

_FEATURE_BITS = 16
_WORD_GRAMS = (1, 2)
_CHARACTER_GRAMS = (2, 3)
_EPOCHS = 4
_LEARNING_RATE = 0.5
_DAMPING = 0.01
_HELD_OUT_EVERY = 4
_MAX_BATCH_BYTES = 2**19

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ASSESSMENT_SCHEMA = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
_ASSESSMENT_SCHEMA += ", base_failed boolean, kept boolean, probability double"


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, and its probability calibration."""

    weights: np.ndarray
    calibration: Calibration

    def probability(self, texts: pa.Array, words: IndexedWords) -> np.ndarray:
        margins = np.zeros(len(texts))
        for buckets, offsets in _hash_ngrams(texts, words):
            weight_sums = row_sums(self.weights.take(buckets), offsets, np.float64)
            margins += weight_sums / np.maximum(np.diff(offsets), 1)
        return self.calibration.probability(margins)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000
) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    At most ``max_rows`` documents are sampled by a hash of doc_id, and only their hashed features
    are collected to the driver. Documents that fail the heuristic rules are excluded, since they
    are rejected regardless of their score. Every fourth example is held out for calibration.

    Null labels are ignored, and conflicting labels resolve to the minimum. Unless both classes
    are present, training is skipped and the model accepts every document.
    """
    doc_labels = labels.filter(F.col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.min("quality").cast("int") > 0).alias("good")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(doc_id(), text_as_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    ranked = texts.select(F.xxhash64("doc_id", "text").alias("rank"), "good", "text")
    schema = "rank long, good boolean, slots array<int>, shares array<float>"
    return _fit(ranked.mapInArrow(_extract_features, schema).toArrow())


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return doc_id, five counts, base_failed, kept and the probability of good quality per row.

    The counts are n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier line) and n_repeat_words (words in 5-grams that occur more than
    once in the text). ``base_failed`` is true if a heuristic rule fails, which includes null and
    empty texts. Other rows are kept if their probability is at least ``threshold``. The doc_id
    does not affect the result.
    """
    assessments = repartition_if_small(docs).select(
        "doc_id", _assessment_column(model, threshold).alias("verdict")
    )
    return assessments.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that ``assess_quality`` marks as kept."""
    return repartition_if_small(docs).filter(
        _assessment_column(model, threshold)["kept"]
    )


def _assessment_column(model: QualityModel, threshold: float) -> Column:
    def assess_batch(texts: pa.Array) -> pa.Array:
        words = index_words(texts)
        counts = _compute_counts(texts, words)
        base_failed = _violates_rules(counts)
        probability = model.probability(texts, words)
        keep_mask = ~base_failed & (probability >= threshold)
        assessments = {
            **counts,
            "base_failed": base_failed,
            "kept": keep_mask,
            "probability": probability,
        }
        return pa.record_batch(assessments).to_struct_array()

    def assess_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                assess_batch(batch)
                for batch in iter_text_batches(texts, _MAX_BATCH_BYTES)
            ]
        )

    return F.arrow_udf(assess_texts, _ASSESSMENT_SCHEMA)(text_as_bytes())


def _compute_counts(texts: pa.Array, words: IndexedWords) -> dict[str, np.ndarray]:
    word_bytes, word_offsets = flatten_bytes(words.distinct)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return row_sums(row_sums(byte_mask, word_offsets)[words.indexes], words.bounds)

    def count_duplicate_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": count_per_text(word_bytes & 0xC0 != 0x80),
        "n_symbols": count_per_text(
            np.isin(word_bytes, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
        ),
        "n_dup_lines": np.array(
            [count_duplicate_lines(text) for text in as_list(texts)], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: IndexedWords) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    row_prefixes = np.repeat(
        np.arange(len(word_counts), dtype=np.uint64) << np.uint64(32), word_counts
    )
    window_starts = np.flatnonzero(valid_window_mask(words.bounds, REPEAT_WINDOW))
    hashes = window_hashes(
        mix_hashes(row_prefixes | words.indexes.astype(np.uint64)), REPEAT_WINDOW
    )[window_starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = window_starts[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    ]
    is_repeated = np.zeros(len(words.indexes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return row_sums(is_repeated, words.bounds)


def _violates_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def _hash_ngrams(
    texts: pa.Array, words: IndexedWords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets."""

    def select_valid_ngrams(buckets: np.ndarray, offsets: np.ndarray, size: int):
        ngram_counts = np.maximum(np.diff(offsets) - size + 1, 0)
        return buckets[valid_window_mask(offsets, size)], sizes_to_offsets(ngram_counts)

    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.distinct)), np.uint64
    )
    for size in _WORD_GRAMS:
        hashes = window_hashes(vocab_hashes[words.indexes], size) >> np.uint64(
            64 - _FEATURE_BITS
        )
        yield select_valid_ngrams(hashes.astype(np.uint32), words.bounds, size)
    data, offsets = flatten_bytes(texts)
    for size in _CHARACTER_GRAMS:
        hashes = np.full(len(data), size << 8, np.uint32)
        for shift in range(min(size, len(data))):
            hashes[: len(data) - shift] += data[shift:]
            hashes *= np.uint32(0x9E3779B1)
        yield select_valid_ngrams(
            hashes >> np.uint32(32 - _FEATURE_BITS), offsets, size
        )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts that pass the heuristic rules as sparse vectors with unique bucket indices."""
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        texts = batch["text"]
        row_prefixes = np.arange(len(batch) + 1) << _FEATURE_BITS
        words = index_words(texts)
        keys = []
        frequencies = []
        for buckets, offsets in _hash_ngrams(texts, words):
            sizes = np.diff(offsets)
            unique_keys, counts = np.unique(
                np.repeat(row_prefixes[:-1], sizes) | buckets, return_counts=True
            )
            keys.append(unique_keys)
            frequencies.append(counts / sizes[unique_keys >> _FEATURE_BITS])
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        frequencies = np.bincount(inverse, np.concatenate(frequencies)).astype(
            np.float32
        )
        buckets = (keys % 2**_FEATURE_BITS).astype(np.int32)
        offsets = np.searchsorted(keys, row_prefixes)
        vectors = batch.drop_columns("text").append_column(
            "slots", to_list_array(buckets, offsets)
        )
        vectors = vectors.append_column("shares", to_list_array(frequencies, offsets))
        yield vectors.filter(~_violates_rules(_compute_counts(texts, words)))


def _fit(examples: pa.Table) -> QualityModel:
    """Fit the model using SGD with AdaGrad updates, visiting examples in deterministic order."""
    order = np.argsort(examples["rank"].to_numpy(), kind="stable")
    labels = examples["good"].to_numpy()
    weights = np.zeros(2**_FEATURE_BITS)
    squared_grad_sums = np.full(2**_FEATURE_BITS, _DAMPING**2)
    if labels.all() or not labels.any():
        return QualityModel(weights.astype(np.float32), Calibration(0.0, np.inf))

    rows = zip(examples["slots"], examples["shares"])
    vectors = [
        (buckets.values.to_numpy(), frequencies.values.to_numpy())
        for buckets, frequencies in rows
    ]
    indices_by_label = (order[labels[order]], order[~labels[order]])
    holdout_indices = np.concatenate(
        [
            indices[_HELD_OUT_EVERY - 1 :: _HELD_OUT_EVERY]
            for indices in indices_by_label
        ]
    )
    for row in np.tile(order[~np.isin(order, holdout_indices)], _EPOCHS):
        buckets, frequencies = vectors[row]
        gradient = (
            sigmoid(np.sum(weights[buckets] * frequencies)) - labels[row]
        ) * frequencies
        squared_grad_sums[buckets] += gradient**2
        weights[buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[buckets])
        )
    margins = np.array(
        [np.sum(weights[vectors[row][0]] * vectors[row][1]) for row in holdout_indices]
    )
    return QualityModel(
        weights.astype(np.float32), calibrate(margins, labels[holdout_indices])
    )
