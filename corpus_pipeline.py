"""A five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output in every stage.

Stages are evaluated lazily when the caller writes the result, so each stage lowers the session's
Arrow batch size limit without restoring it. ``run`` restores the original value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.decontamination import drop_contaminated
from postmart.llm.frames import checkpoint
from postmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from postmart.llm.packing import pack_examples
from postmart.llm.quality import drop_low_quality
from postmart.llm.queries import quality_model, table, word_tokenizer_config
from postmart.llm.simhash import drop_near_duplicates
from postmart.storage.scratch import scratch_scope

# Approximate size of the Arrow batches sent to Python workers. An executor holds several off-heap
# copies of each task's batch, and by default a batch can be an entire partition.
BATCH_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or classifier, including null and empty texts.

    The filter depends only on a row's text, so duplicate rows are all kept or all dropped.
    """
    _limit_arrow_batch_size(spark)
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute n_chars.

    Rows are kept even if all their lines are removed. Null texts and the text of rows without an
    id are unchanged.
    """
    _limit_arrow_batch_size(spark)
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null and blank texts form one group. Rows without an id are always kept.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token.
    """
    _limit_arrow_batch_size(spark)
    return pack_examples(docs, word_tokenizer_config()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read by the
    next stage. A checkpoint is deleted once the next one has been written.
    """
    docs = table(spark, sf_dir, "documents")
    previous_checkpoint = None
    original_batch_limit = spark.conf.get(_BATCH_SETTING)
    try:
        for _, stage in STAGES:
            with scratch_scope() as scratch_folders:
                stage_checkpoint = checkpoint(stage(spark, docs, sf_dir))
                scratch_folders.remove(stage_checkpoint.folder)
            if previous_checkpoint:
                previous_checkpoint.release()
            docs, previous_checkpoint = stage_checkpoint.rows, stage_checkpoint
    finally:
        spark.conf.set(_BATCH_SETTING, original_batch_limit)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(
        _BATCH_SETTING, min(spark._jconf.arrowMaxBytesPerBatch(), BATCH_BYTES)
    )
