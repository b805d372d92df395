"""Queries that run the corpus operators on a directory with one Parquet table per input.

Each query takes (spark, data_dir), runs one operator over a full table with production settings,
and summarises the output as counts and digests for comparing runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.chat import ChatTemplate, format_reply_trees, turns_to_reply_trees
from postmart.llm.decontamination import assess_contamination
from postmart.llm.frames import text_or_empty
from postmart.llm.licences import scan_licences
from postmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from postmart.llm.packing import TokenizerConfig, pack_examples
from postmart.llm.pages import extract_main_text
from postmart.llm.pii import find_personal_data
from postmart.llm.pii.candidates import BASE_KINDS
from postmart.llm.pii.examples import generate_synthetic_examples
from postmart.llm.pii.model import train_pii_model
from postmart.llm.quality import QualityModel, assess_quality, train_quality_model
from postmart.llm.simhash import find_near_duplicate_groups
from postmart.llm.suffixes import remove_repeated_passages


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return train_quality_model(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def word_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the word-level BPE in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerConfig(
        os.path.join(directory, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication counts and a digest of the remaining text per document.

    Passages of at least 50 bytes are removed if they appear in an earlier document.
    """
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, plus all spans as kind:start:end."""
    model = train_pii_model(generate_synthetic_examples(spark))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss text."""
    formatted = format_reply_trees(
        turns_to_reply_trees(conversations), template=template
    )
    parsed = formatted.select(
        F.col("tree_id").alias("conv_id"),
        template.read_turns(F.col("text")).alias("turns"),
        template.read_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    benchmark = table(spark, data_dir, "benchmark")
    return assess_contamination(table(spark, data_dir, "documents"), benchmark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heuristic rule metrics and the classifier's prediction for each document."""
    return assess_quality(
        table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a 2048-token sequence and its token ID checksum."""
    chunks = pack_examples(table(spark, data_dir, "documents"), word_tokenizer_config())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose text or notice appears in each document, comma-separated."""
    return scan_licences(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licences").cast("long").alias("n_licences"),
        F.array_join("licences", ",").alias("licences"),
        "is_licence_text",
    )


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line deduplication counts and a digest of the remaining text per document.

    Lines are dropped if they appear in at least ten documents.
    """
    docs = table(spark, data_dir, "documents")
    newline_count = F.octet_length(text_or_empty()) - F.octet_length(
        F.replace(text_or_empty(), F.lit("\n"))
    )
    docs_with_counts = docs.select(
        "doc_id", "text", (newline_count + 1).cast("long").alias("n_lines")
    )
    return apply_bitmaps(
        docs_with_counts, build_keep_bitmaps(docs), count_as="n_dropped"
    ).select(
        "doc_id",
        "n_lines",
        F.col("n_dropped").cast("long"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
