"""Format conversations as training text with a loss mask, using only Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged
into a block, and the blocks are concatenated::

    <turn>user<text>Hello<more>Anybody there?</turn>
    <turn>assistant<text>Yes.</turn>

Within roles and texts, a ``<`` that begins a control string is escaped as ``&lt;``, and an ``&``
that would be parsed as an escape sequence is escaped as ``&amp;``. All other characters are
unchanged. This prevents turn injection and lets ``parse_turns`` recover the turns exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    nvl,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from rateloom.functions.binding import bind_once
from rateloom.llm.expressions import indices, null_to_empty
from rateloom.operators.joins import lookup_join
from rateloom.operators.ranking import with_running_totals


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings, all of the form ``<...>``. The ``reserved`` ones are only escaped."""

    block_start: str = "<turn>"
    role_end: str = "<text>"
    next_turn: str = "<more>"
    block_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if len(set(tokens)) < len(tokens) or not all(
            re.fullmatch("<[^<>&]+>", t) for t in tokens
        ):
            raise ValueError("control strings must differ and have the form <name>")

    @property
    def control_strings(self) -> list[str]:
        return [
            self.block_start,
            self.role_end,
            self.next_turn,
            self.block_end,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        suffix_pattern = "|".join(
            re.escape(token[1:]) for token in self.control_strings
        )
        amp_escaped = regexp_replace(text, "&(?=amp;|lt;)", "&amp;")
        return regexp_replace(amp_escaped, f"<(?={suffix_pattern})", "&lt;")

    def unescape(self, text: Column) -> Column:
        return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    segment_turns: int = 2048,
) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss spans.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    The result has ``conv_id``, ``segment``, ``formatted``, ``loss_spans`` and ``n_blocks``.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each
    ``trained_role`` text in ``formatted``. Conversations with more than ``segment_turns`` turns are
    split into multiple rows, numbered by ``segment`` from 0, to bound the turns per row and task.

    Turns are sorted by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form a single
    conversation.
    """
    sortable_turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    segmented_df = _with_segments(
        turns.select("conv_id", sortable_turn.alias("turn")), segment_turns
    )
    grouped_df = segmented_df.groupBy("conv_id", "segment").agg(
        collect_list("turn").alias("turns")
    )
    blocks = bind_once(
        sort_array("turns"),
        lambda sorted_turns: _merge_turns_into_blocks(sorted_turns, template),
    )

    def render_block(block: Column) -> Column:
        body = array_join(block["texts"], template.next_turn)
        return concat(block["opening"], body, lit(template.block_end + "\n"))

    return grouped_df.withColumn("blocks", blocks).select(
        "conv_id",
        "segment",
        array_join(transform("blocks", render_block), "").alias("formatted"),
        _loss_spans(col("blocks"), template, trained_role).alias("loss_spans"),
        size("blocks").alias("n_blocks"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted chat into individual turns with unescaped ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        content = substring_index(block, template.block_end, 1)
        body = substring_index(content, template.role_end, -1)
        return bind_once(
            template.unescape(substring_index(block, template.role_end, 1)),
            lambda role: transform(
                split(body, re.escape(template.next_turn)),
                lambda text: struct(
                    role.alias("role"), template.unescape(text).alias("text")
                ),
            ),
        )

    blocks = F.filter(
        split(formatted, re.escape(template.block_start)), lambda _, i: i > 0
    )
    return flatten(transform(blocks, parse_block))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(formatted.substr(span["start"] + 1, span["length"]))

    return array_join(transform(loss_spans, extract_span), "")


def summarize_formatted(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and compute its counts and SHA-256 digests.

    Consumers can use these to validate an export against its source. ``turns_sha256`` covers the
    role and text of every turn, each followed by a newline, and ``loss_sha256`` covers the text in
    the loss spans. Hashing needs the full input, so all segments of a conversation must fit in a
    single row.
    """
    formatted = col("formatted")
    parsed_df = chats.select(
        "*",
        parse_turns(formatted, template).alias("turns"),
        extract_loss_text(formatted, col("loss_spans"), template).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def hash_segments(text: Column) -> Column:
        segments = sort_array(collect_list(struct("segment", text.alias("piece"))))
        return sha2(array_join(segments["piece"], ""), 256)

    return parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_segments(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_segments(col("loss")).alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
        F.sum("n_blocks").alias("n_blocks"),
    )


def _with_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` column. Only long conversations need distributed row numbering."""
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = df.withColumn("key", struct("conv_id"))
    long_keys = keyed_df.groupBy("key").count().filter(col("count") > segment_turns)
    first_segment = lit(0).cast("long")
    if long_keys.isEmpty():
        return df.withColumn("segment", first_segment)
    short_df = lookup_join(keyed_df, long_keys, "key", "left_anti").withColumn(
        "segment", first_segment
    )
    numbered_df = with_running_totals(
        lookup_join(keyed_df, long_keys, "key", "left_semi"),
        ["key"],
        ["turn"],
        {"turns": lit(1)},
    )
    segmented_df = numbered_df.withColumn(
        "segment", floor(col("turns_before") / segment_turns)
    )
    return short_df.unionByName(segmented_df.select(*short_df.columns))


def _merge_turns_into_blocks(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role turns into blocks with an ``opening`` and escaped ``texts``."""
    block_starts = F.filter(
        indices(size(turns)),
        lambda i: ~get(turns, i - 1).role.eqNullSafe(turns[i].role),
    )

    def merge(start: Column, end: Column) -> Column:
        role = turns[start].role
        run = F.slice(turns, start + 1, nvl(end, size(turns)) - start)
        header_parts = (
            lit(template.block_start),
            template.escape(role),
            lit(template.role_end),
        )
        return struct(
            role.alias("role"),
            concat(*header_parts).alias("opening"),
            transform(run, lambda turn: template.escape(turn.text)).alias("texts"),
        )

    return bind_once(
        block_starts,
        lambda starts: transform(starts, lambda s, i: merge(s, get(starts, i + 1))),
    )


def _loss_spans(blocks: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Compute the spans of ``trained_role`` texts by folding over blocks with a running offset."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_block(block_acc: Column, block: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            span = struct(acc.offset.alias("start"), length(text).alias("length"))
            spans = when(block.role == trained_role, array_append(acc.spans, span))
            next_offset = acc.offset + length(text) + len(template.next_turn)
            return make_state(next_offset, spans.otherwise(acc.spans))

        # The last text is followed by block_end and a newline instead of next_turn.
        end_adjustment = len(template.block_end) + 1 - len(template.next_turn)
        initial_state = make_state(
            block_acc.offset + length(block.opening), block_acc.spans
        )
        return aggregate(
            block.texts,
            initial_state,
            accumulate_text,
            lambda acc: make_state(acc.offset + end_adjustment, acc.spans),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(blocks, make_state(lit(0), empty_spans), accumulate_block).spans
