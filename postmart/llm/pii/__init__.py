"""PII detection and redaction using only built-in Spark functions.

Four strict patterns produce the base spans, which are always kept. Looser matchers generate
additional, overlapping candidates. Boosted trees score these on format and context, and those
above a calibrated threshold are added. The trees run as a column expression and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.columns import bind, extract_spans, prefix_scan
from postmart.llm.frames import text_or_empty
from postmart.llm.pii.candidates import KINDS, find_base_matches, find_loose_matches
from postmart.llm.pii.model import PiiModel
from postmart.relational.sizes import repartition_if_small


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Detect and redact PII, returning doc_id, spans and redacted for each row.

    ``redacted`` is the text with each span replaced by its ``[KIND]`` placeholder. A span has
    kind, start and end (in code points), is_base and probability. Spans are sorted by start, then
    in ``KINDS`` order. Base spans may overlap; candidates already covered by other spans are
    dropped. A null text is treated as empty, and doc_id is only passed through.
    """
    texts_df = repartition_if_small(docs).select(
        "doc_id", text_or_empty().alias("text")
    )
    text = F.col("text")
    base_spans = F.transform(
        find_base_matches(text),
        lambda match: _build_sortable_span(match, True, F.lit(1.0)),
    )
    scored_spans = F.transform(
        find_loose_matches(text),
        lambda match: _build_sortable_span(match, False, model.probability(match)),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= model.threshold
    )
    spans_df = texts_df.withColumn(
        "chosen",
        bind(F.sort_array(F.concat(base_spans, accepted_spans)), _drop_covered_spans),
    )
    spans = F.col("chosen")
    return spans_df.select(
        "doc_id",
        _sort_spans(spans).alias("spans"),
        _redact(text, spans).alias("redacted"),
    )


def _build_sortable_span(
    candidate: Column, is_base: bool, probability: Column
) -> Column:
    """Build a span struct that sorts by start, then longest, base and most probable first."""
    return F.struct(
        candidate["start"].alias("start"),
        (-candidate["end"]).alias("shorter"),
        F.lit(not is_base).alias("proposed"),
        (-probability).alias("doubt"),
        candidate["kind"].alias("kind"),
        candidate["end"].alias("end"),
        probability.alias("probability"),
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop covered non-base spans and add ``covered_to``, the maximum end of all preceding spans."""

    def add_covered_to(max_ends: Column) -> Column:
        return F.transform(
            spans, lambda span, i: span.withField("covered_to", max_ends[i])
        )

    annotated_spans = bind(
        F.array_prepend(prefix_scan(spans["end"], F.greatest), 0), add_covered_to
    )
    return F.filter(
        annotated_spans,
        lambda span: ~span["proposed"] | (span["end"] > span["covered_to"]),
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        output_span = F.struct(
            *fields,
            (~span["proposed"]).alias("is_base"),
            span["probability"].alias("probability")
        )
        kind_rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            span["start"].alias("start"),
            kind_rank.alias("rank"),
            output_span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _redact(text: Column, spans: Column) -> Column:
    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

    def build_placeholder(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["end"] > span["covered_to"], placeholder)

    preceding_gaps = F.transform(
        spans, lambda span: build_gap(span["covered_to"], span["start"])
    )
    gap_texts = extract_spans(
        text,
        F.array_append(
            preceding_gaps, build_gap(F.array_max(spans["end"]), F.length(text))
        ),
    )
    parts = F.zip_with(
        gap_texts,
        spans,
        lambda gap_text, span: F.concat_ws("", gap_text, build_placeholder(span)),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(parts, ""))
