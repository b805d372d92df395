"""Extract conversations from reply trees and format them for training with a loss mask.

Messages have tree_id, message_id, parent_id, role, text and score. Pointer-doubling self-joins
compute each message's path length and score in about log2(depth) passes. Leaves are ranked, and
the same jump tables reconstruct the selected paths. Text is only added in the final join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.columns import extract_spans
from postmart.llm.frames import checkpoint, text_or_empty
from postmart.relational.grouping import top_per_group
from postmart.relational.joins import lookup_join
from postmart.storage.scratch import ScratchTable

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "leaf_id", "rank", "score"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that serializes each turn as ``start``, role, ``body``, text and ``end``.

    These delimiters and the ``reserved`` strings are escaped in roles and texts by inserting a
    backslash after their first character. Existing backslashes are doubled.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        pattern = "(?s)(?=" + "|".join(map(_quote_regex, self.controls)) + ")."
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), pattern, r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into its original (role, text) turns."""

        def parse_turn(segment: Column) -> Column:
            content = F.substring_index(segment, self.end, 1)
            role, text = (
                F.substring_index(content, self.body, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(formatted, _quote_regex(self.start))
        return F.transform(
            F.filter(segments, lambda segment, index: index > 0), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        return self.unescape(F.array_join(extract_spans(formatted, loss_spans), ""))


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    Returns tree_id, leaf_id, rank, score, n_turns, text and loss_spans, the (start, end) code point
    offsets of the assistant's texts. Paths are ranked by mean message score, with ties broken by
    longest path and then smallest leaf_id.

    Null roles and texts default to empty strings, and null scores to 0. A message with a null or
    missing parent is a root. Messages with a null tree_id or message_id, and those in or descended
    from a cycle, are excluded. Duplicate message keys keep the row that sorts first. Each
    conversation is one row and must fit in task memory, but a whole tree does not have to.
    """
    content = F.struct(
        "parent_id",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    deduped = messages.select(*_MESSAGE_KEY, content.alias("content")).dropna(
        subset=_MESSAGE_KEY
    )
    deduped = deduped.groupBy(*_MESSAGE_KEY).agg(F.min("content").alias("content"))
    checkpointed = checkpoint(deduped.select(*_MESSAGE_KEY, "content.*")).rows

    jumps = _build_jump_tables(checkpointed)
    paths = checkpoint(
        _expand_paths(
            _select_top_leaves(checkpointed, jumps[-1].rows, branches), jumps[:-1]
        )
    ).rows
    for table in jumps:
        table.release()
    turns = lookup_join(
        paths, checkpointed.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY, "inner"
    )
    return _format_conversations(turns, template)


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages that each reply to the previous turn.

    All rows are kept. They are ordered by turn, nulls last, with ties broken by role and text.
    """
    content_cols = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    window = Window.partitionBy("tree_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    row_number = F.row_number().over(window)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), "turn", *content_cols
    ).select(
        "tree_id",
        row_number.alias("message_id"),
        (row_number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _build_jump_tables(messages: DataFrame) -> list[ScratchTable]:
    """Build jump tables: table k has each message's 2**k-th ancestor, or null, and sums up to it."""

    def checkpoint_jumps(jumps: DataFrame) -> ScratchTable:
        return checkpoint(jumps, climbing=F.count("above"))

    parents = messages.select("tree_id", F.col("message_id").alias("parent_id"))
    parents = parents.withColumn("above", F.col("parent_id"))
    edges = messages.select(*_MESSAGE_KEY, "parent_id", F.col("score").alias("total"))
    initial = lookup_join(edges, parents, ["tree_id", "parent_id"], "left")
    one_step = F.lit(1).cast("long").alias("steps")
    tables = [
        checkpoint_jumps(initial.select(*_MESSAGE_KEY, "above", "total", one_step))
    ]
    prev_unresolved = None
    # If no new message reaches its root in a pass, all unresolved messages lead into cycles.
    while tables[-1].measures["climbing"] not in (0, prev_unresolved):
        prev_unresolved = tables[-1].measures["climbing"]
        tables.append(checkpoint_jumps(_double_jumps(tables[-1].rows)))
    return tables


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump that has not reached a root by its target ancestor's jump."""
    next_jump = F.struct("above", "total", "steps").alias("next")
    ancestors = jumps.select("tree_id", F.col("message_id").alias("above"), next_jump)
    joined = lookup_join(
        jumps.filter("above IS NOT NULL"), ancestors, ["tree_id", "above"], "inner"
    )
    extended = joined.select(
        *_MESSAGE_KEY,
        "next.above",
        (F.col("total") + F.col("next.total")).alias("total"),
        (F.col("steps") + F.col("next.steps")).alias("steps"),
    )
    return extended.unionByName(jumps.filter("above IS NULL"))


def _select_top_leaves(
    messages: DataFrame, path_totals: DataFrame, branches: int
) -> DataFrame:
    parents = messages.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = (
        path_totals.filter("above IS NULL")
        .join(parents, _MESSAGE_KEY, "anti")
        .select(
            "tree_id",
            F.col("message_id").alias("leaf_id"),
            (F.col("total") / F.col("steps")).alias("score"),
            "steps",
        )
    )
    order = [F.desc("score"), F.desc("steps"), F.asc("leaf_id")]
    return top_per_group(leaves, ["tree_id"], order, branches, "rank")


def _expand_paths(leaves: DataFrame, jumps: list[ScratchTable]) -> DataFrame:
    """List the messages and positions on each leaf's path, doubling the rows per jump table."""
    paths = leaves.select(
        *_BRANCH_COLUMNS,
        F.col("leaf_id").alias("message_id"),
        F.col("steps").alias("position"),
    )
    for level, table in reversed(list(enumerate(jumps))):
        ancestors = table.rows.filter("above IS NOT NULL").select(
            *_MESSAGE_KEY, "above"
        )
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        pair = F.inline(F.array(F.struct("message_id", "position"), ancestor))
        paths = (
            lookup_join(paths, ancestors, _MESSAGE_KEY, "left")
            .select(*_BRANCH_COLUMNS, pair)
            .filter("position > 0")
        )
    return paths


def _format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.body)
    )
    formatted = turns.select(
        *_BRANCH_COLUMNS,
        "position",
        (F.col("role") == template.loss_role).alias("bears_loss"),
        F.length(header).alias("head_chars"),
        F.concat(header, template.escape(F.col("text")), F.lit(template.end)).alias(
            "turn"
        ),
    )
    window = Window.partitionBy("tree_id", "leaf_id").orderBy("position")
    end = F.sum(F.length("turn")).over(window.rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct(
        (end - F.length("turn") + F.col("head_chars")).alias("start"),
        (end - len(template.end)).alias("end"),
    )
    sorted_turns = F.array_sort(F.collect_list(F.struct("position", "turn")))["turn"]
    return (
        formatted.withColumn("span", F.when(F.col("bears_loss"), span))
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns, "").alias("text"),
            F.array_sort(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
