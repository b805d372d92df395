"""Detect licences by looking up digests of canonical text, using only built-in Spark functions.

Canonicalization lowercases the text, strips punctuation, whitespace, copyright lines and list
markers, and normalizes equivalent spellings. The digest of the whole document is then joined to
the digests of known texts. Each paragraph and line is looked up in the same way, which detects
notices embedded in longer documents. Matching is exact: a text that differs by a single word
does not match.

Documents with a line that matches the prefix of a known text get a second pass. It hashes every
span of whole lines with the prefix and length of a known text, ignoring paragraph boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmart.llm.frames import checkpoint, text_or_empty, text_variant
from postmart.llm.licences.known import known_licences
from postmart.llm.licences.long_texts import long_licence_digests
from postmart.relational.joins import lookup_join, prefilter_by_keys
from postmart.relational.sizes import repartition_if_small

# Maps interchangeable spellings in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "©": "(c)",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "whilst": "while",
}

# A copyright line needs a year, symbol or placeholder, so "copyright notice" does not match.
# The match stops before "all rights reserved", which is treated as a separate notice.
_COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright\h*(?:\(c\)|[©0-9<{\[])|©|\(c\)\h*[0-9]{4})"
    r".*?(?=all rights reserved|$)"
)
_LIST_MARKER = r"(?m)^[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}|[a-z])[.)]\h"
_RIGHTS_RESERVED = "allrightsreserved"

# Prefixes are shorter than digests, so both can share one join key without colliding.
_PREFIX_BYTES = 30


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return doc_id, licences (the sorted matching IDs) and is_licence_text for each input row.

    is_licence_text is true if the whole document matches a known text. ``known`` has licence_id
    and text columns and defaults to the built-in licences and notices. Null and blank texts on
    either side never match. Duplicate rows and rows with a null doc_id are scanned normally.
    """
    digests = (
        _built_in_digests(docs.sparkSession)
        if known is None
        else licence_digests(known)
    )
    digests = checkpoint(digests).rows
    doc_key = F.struct("doc_id", text_variant().alias("variant")).alias("owner")
    canonical = repartition_if_small(docs).select(
        doc_key, canonicalize_lines(text_or_empty()).alias("lines")
    )
    segments = F.concat(
        F.array("lines"), F.split("lines", "\n\n+"), F.split("lines", "\n")
    )
    exploded = canonical.select(
        "owner", F.posexplode(F.array_distinct(segments)).alias("index", "unit")
    )
    join_keys = F.array(
        _digest(F.col("unit")), _canonical_prefix(_append_newline(F.col("unit")))
    )
    # Using a generator stops Spark from recomputing the digest for the join's null check.
    keyed = exploded.withColumn("key", F.explode(join_keys))
    digest_index = digests.select(F.col("digest").alias("key"), "licence_id").distinct()
    prefix_index = checkpoint(_build_prefix_index(digests)).rows
    lookup = digest_index.unionByName(
        prefix_index.select("key").distinct(), allowMissingColumns=True
    )
    matches = checkpoint(
        lookup_join(keyed, lookup, ["key"], "inner").drop("key", "unit")
    ).rows

    candidate_keys = checkpoint(
        matches.filter(F.col("licence_id").isNull()).select("owner").distinct()
    ).rows
    candidates = prefilter_by_keys(
        repartition_if_small(docs).select(doc_key, "text"), candidate_keys, ["owner"]
    )
    candidates = lookup_join(candidates, candidate_keys, ["owner"], "left_semi")
    candidates = checkpoint(
        candidates.select("owner", canonicalize_lines(text_or_empty()).alias("lines"))
    ).rows
    span_matches = lookup_join(
        _find_candidate_spans(candidates, prefix_index), digest_index, ["key"], "inner"
    )
    findings = (
        matches.unionByName(
            _drop_nested_matches(span_matches), allowMissingColumns=True
        )
        .groupBy("owner")
        .agg(
            F.array_sort(F.collect_set("licence_id")).alias("licences"),
            (F.min("index") == 0).alias("is_licence_text"),
        )
    )
    return (
        docs.select(doc_key)
        .join(findings, "owner", "left")
        .select(
            "owner.doc_id",
            F.coalesce("licences", F.array()).alias("licences"),
            F.coalesce("is_licence_text", F.lit(False)).alias("is_licence_text"),
        )
    )


def licence_digests(known: DataFrame) -> DataFrame:
    """Return licence_id and digest for each distinct, non-blank canonical text in ``known``.

    The opening and length columns hold the canonical text's prefix and its length in bytes.
    """
    lines = F.col("lines")
    texts = known.select(
        "licence_id", canonicalize_lines(text_or_empty()).alias("lines")
    )
    texts = texts.withColumn("lines", F.explode(F.array(lines, _append_newline(lines))))
    digests = texts.select(
        "licence_id",
        _digest(lines).alias("digest"),
        _canonical_prefix(lines).alias("opening"),
        F.length(_canonical_bytes(lines)).alias("length"),
    )
    return digests.dropna().distinct()


def canonicalize_lines(text: Column) -> Column:
    """Normalize ``text`` to the letters and digits used for matching, preserving line breaks."""
    normalized = F.regexp_replace(F.lower(text), f"{_COPYRIGHT}|{_LIST_MARKER}", "")
    symbols = {
        old: new for old, new in EQUIVALENT_SPELLINGS.items() if not old[0].isalpha()
    }
    for old, new in symbols.items():
        normalized = F.replace(normalized, F.lit(old), F.lit(new))
    normalized = F.regexp_replace(
        F.replace(normalized, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", ""
    )
    for old, new in EQUIVALENT_SPELLINGS.items():
        if old not in symbols:
            normalized = F.replace(
                normalized, F.lit(old.replace(" ", "")), F.lit(new.replace(" ", ""))
            )
    return normalized


def _built_in_digests(spark: SparkSession) -> DataFrame:
    return licence_digests(known_licences(spark)).unionByName(
        long_licence_digests(spark)
    )


def _build_prefix_index(digests: DataFrame) -> DataFrame:
    """Index known text lengths by prefixes of every size, so that short first lines also match."""
    size = F.explode(F.sequence(F.lit(1), F.length("opening")))
    exploded = digests.filter(F.col("length") > 0).withColumn("size", size)
    return exploded.select(
        F.substring("opening", 1, F.col("size")).alias("key"), "length"
    ).distinct()


def _find_candidate_spans(texts: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return owner, start, end and key (the digest) for line spans that may match a known text."""
    text = _append_newline(F.col("lines"))
    line = _append_newline(F.col("line"))
    lines = texts.select(
        "owner", F.posexplode(F.split("lines", "\n")).alias("place", "line")
    )
    size = F.length(_canonical_bytes(line)).alias("size")
    lines = lines.select(
        "owner", "place", _canonical_prefix(line).alias("key"), size
    ).filter("size > 0")
    window = Window.partitionBy("owner").orderBy("place")
    lines = lines.distinct().withColumn("end", F.sum("size").over(window).cast("int"))

    start = F.col("end") - F.col("size")
    spans = lookup_join(lines, prefix_index, ["key"], "inner").select(
        "owner", start.alias("start"), (start + F.col("length")).alias("end")
    )
    spans = spans.join(lines.select("owner", "end"), ["owner", "end"], "left_semi")
    spans = spans.groupBy("owner").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def add_digest(span: Column) -> Column:
        span_bytes = F.substring(
            "unbroken", span["start"] + 1, span["end"] - span["start"]
        )
        return span.withField("key", F.unhex(F.sha2(span_bytes, 256)))

    joined = lookup_join(texts, checkpoint(spans).rows, ["owner"], "inner")
    joined = joined.withColumn("unbroken", _canonical_bytes(text))
    return joined.select("owner", F.inline(F.transform("spans", add_digest)))


def _drop_nested_matches(span_matches: DataFrame) -> DataFrame:
    """Return owner and licence_id, excluding nested matches such as the header quoted in the GPL."""
    spans = span_matches.groupBy("owner", "start", "end").agg(
        F.collect_set("licence_id").alias("ids")
    )
    window = Window.partitionBy("owner").orderBy("start", F.desc("end"))
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    outer_spans = spans.withColumn(
        "reached", F.coalesce(prev_max_end, F.lit(0))
    ).filter("end > reached")
    return outer_spans.select("owner", F.explode("ids").alias("licence_id"))


def _append_newline(lines: Column) -> Column:
    return F.concat(lines, F.lit("\n"))


def _canonical_bytes(lines: Column) -> Column:
    """Return the bytes to hash, removing newlines and any "all rights reserved" just before one."""
    return F.replace(
        F.replace(lines, F.lit(f"{_RIGHTS_RESERVED}\n")), F.lit("\n")
    ).cast("binary")


def _canonical_prefix(lines: Column) -> Column:
    return F.substring(_canonical_bytes(lines), 1, _PREFIX_BYTES)


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest, or null if empty. "All rights reserved" alone is still hashed."""
    content = _canonical_bytes(lines).cast("string")
    fallback = F.when(
        F.contains(lines, F.lit(_RIGHTS_RESERVED)), F.lit(_RIGHTS_RESERVED)
    )
    return F.unhex(F.sha2(F.coalesce(F.nullif(content, F.lit("")), fallback), 256))
