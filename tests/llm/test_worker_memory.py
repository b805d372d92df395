"""Tests that Python worker memory stays bounded regardless of vocabulary and input size."""

import pickle
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from postmart.llm.words import WordEncoder
from tests.llm.support import make_documents_df


def checksums(words):
    """Return stub codes (each word's CRC32, repeated 0-2 times) and the code count per word."""
    code_counts = np.array([len(word) % 3 for word in words], np.int64)
    return (
        np.repeat([zlib.crc32(word.encode()) for word in words], code_counts),
        code_counts,
    )


def test_cache_evicts_rare_words_and_encodes_frequent_words_once():
    encode_counts = Counter()

    def encode(words):
        encode_counts.update(word for word in words if not word.startswith("rare"))
        return checksums(words)

    encoder = WordEncoder(encode, np.uint32)
    for batch in range(30):
        rare_words = " ".join(f"rare{batch}-{n}".ljust(100, "x") for n in range(12_000))
        texts = [f"{rare_words} often", "", "and very often", "later" * (batch > 9)]
        codes, bounds = encoder(pa.array(texts, pa.binary()))
        for text, actual in zip(texts, np.split(codes, bounds[1:-1]), strict=True):
            assert actual.tolist() == checksums(text.split())[0].tolist()
    encoder_state = [value for value in vars(encoder).values() if value is not encode]
    assert len(pickle.dumps(encoder_state)) < 20 * 2**20
    assert encode_counts == dict.fromkeys(["often", "and", "very", "later"], 1)


def test_empty_input_returns_no_codes():
    codes, bounds = WordEncoder(checksums, np.uint32)(pa.array([], pa.binary()))
    assert (codes.tolist(), bounds.tolist()) == ([], [0])


def test_packing_stage_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    corpus_pipeline.pack_sequences(
        session, make_documents_df(session, [(1, "a text")]), ""
    )
    texts = session.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') text"
    )
    max_batch_bytes = max(
        row.size for row in texts.mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert max_batch_bytes < 5 * 2**20
