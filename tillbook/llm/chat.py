r"""Format conversations for training, with a loss mask, using only Spark SQL.

Consecutive turns with the same role are merged into one block, delimited by a separator::

    <|im_start|>user\nHello<|im_sep|>Anyone there?<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n

Every special token starts with ``<|``. In message text, a backslash is inserted after each ``<``
that is followed by ``|`` or a backslash, and roles are URL-encoded. This prevents text from
injecting a turn and lets the original turns be parsed back losslessly.

Each conversation is formatted in parts with a bounded number of turns, so a very long conversation
is distributed across many tasks. Concatenating the parts in order gives the full conversation.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import split_by_key_bitmap
from tillbook.operators.projection import select_with_pushdown_barrier
from tillbook.operators.running import with_preceding_aggregates

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

TURNS_PER_PART = 256

# Rows with a null turn number are assigned to the last range.
LAST_RANGE = 2**63 - 1


def format_parts(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation parts.

    Returns ``conv_id``, ``part`` (the sort key), ``is_whole`` (whether it is the only part),
    ``text`` and ``loss_spans``: the ``start`` and ``end`` offsets, in code points, of each message
    from ``trained_role``.

    Null roles and texts become empty strings, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Ties on turn are broken by role, then text, and duplicate
    rows are kept. Other columns are ignored, and empty input produces no rows.
    """
    string_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = _assign_parts(turns.select("conv_id", "turn", *string_cols), turns_per_part)
    turn_struct = F.when(F.col("role").isNotNull(), F.struct("turn", "role", "text"))
    parts = (
        rows.unionByName(_adjacent_roles(rows), allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            _group_consecutive_turns(F.sort_array(F.collect_list(turn_struct))).alias(
                "blocks"
            ),
            F.max("role_before").alias("role_before"),
            F.max("role_after").alias("role_after"),
        )
    )
    is_whole = F.coalesce("role_before", "role_after").isNull().alias("is_whole")
    segments = select_with_pushdown_barrier(
        parts, "conv_id", "part", is_whole, _part_segments(trained_role).alias("pieces")
    )
    return segments.select(
        "conv_id",
        "part",
        "is_whole",
        F.array_join("pieces.text", "").alias("text"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain the start of a special token."""
    backslashes_escaped = F.replace(text, F.lit("<\\"), F.lit("<\\\\"))
    return F.replace(backslashes_escaped, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(conversation: Column) -> Column:
    """Parse a complete formatted conversation into each original turn's ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        texts = F.split(F.substr(block, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.array_remove(F.split(conversation, re.escape(END)), "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text within a formatted part's loss spans."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``: the row's turn-number range and its chunk index within that range.

    Rows are only numbered in ranges that are oversized due to duplicate or null turn numbers.
    """

    def bucket_index(name: str) -> Column:
        return F.call_function("div", F.col(name).cast("long"), F.lit(turns_per_part))

    key_cols = ["conv_id", "range"]
    turns = turns.withColumn(
        "range", F.coalesce(bucket_index("turn"), F.lit(LAST_RANGE))
    )
    oversized_ranges = (
        turns.groupBy(*key_cols).count().filter(F.col("count") > turns_per_part)
    )
    numbered = turns.withColumn("before", F.lit(0))
    if not oversized_ranges.isEmpty():
        skewed_rows, other_rows = split_by_key_bitmap(
            numbered, oversized_ranges, key_cols
        )
        skewed_rows = skewed_rows.withColumn("copy", F.monotonically_increasing_id())
        order_cols = ["turn", "role", "text", "copy"]
        ranked = with_preceding_aggregates(
            skewed_rows, key_cols, order_cols, sums={"before": F.lit(1)}
        )
        numbered = other_rows.unionByName(ranked.drop("copy"))
    part = F.array("range", bucket_index("before"))
    return numbered.withColumn("part", part).drop("range", "before")


def _adjacent_roles(turns: DataFrame) -> DataFrame:
    """Return the roles immediately before and after each part of a multi-part conversation."""
    boundary_roles = turns.groupBy("conv_id", "part").agg(
        F.min(F.struct("turn", "role"))["role"].alias("first"),
        F.max(F.struct("turn", "role"))["role"].alias("last"),
    )
    window = Window.partitionBy("conv_id").orderBy("part")
    return boundary_roles.select(
        "conv_id",
        "part",
        F.lag("last").over(window).alias("role_before"),
        F.lead("first").over(window).alias("role_after"),
    ).filter("role_before IS NOT NULL OR role_after IS NOT NULL")


def _group_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into consecutive blocks of one ``role``, each with escaped ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        same_role = last_block["role"].eqNullSafe(turn["role"])
        text = F.array(escape(turn["text"]))
        texts = F.when(same_role, F.concat(last_block["texts"], text)).otherwise(text)
        completed_blocks = F.slice(blocks, 1, F.size(blocks) - same_role.cast("int"))
        block = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(completed_blocks, F.array(block))

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, append_turn)


def _part_segments(trained_role: str) -> Column:
    """Build a part's text segments, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def format_block(block: Column, block_index: Column) -> Column:
        role = block["role"]
        continues_previous = (block_index == 0) & role.eqNullSafe(F.col("role_before"))
        continues_in_next = (block_index == F.size("blocks") - 1) & role.eqNullSafe(
            F.col("role_after")
        )
        header = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))

        def format_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(continues_previous | (turn_index > 0), SEPARATOR).otherwise(
                header
            )
            return F.array(
                make_segment(prefix), make_segment(text, role == trained_role)
            )

        suffix = make_segment(F.when(continues_in_next, "").otherwise(END))
        return F.concat(
            F.flatten(F.transform(block["texts"], format_turn)), F.array(suffix)
        )

    return F.flatten(F.transform("blocks", format_block))


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start, spans = acc["chars"], acc["spans"]
        end = start + F.length(segment["text"])
        extended_spans = F.concat(
            spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(segment["trained"], extended_spans).otherwise(spans)
        return F.struct(end.alias("chars"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("chars"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
