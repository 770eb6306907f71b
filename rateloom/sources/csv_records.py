"""Splittable CSV parser used for all CSV input. File size affects only the parallelism.

A field that starts with a quote runs to the next quote that is not doubled. Any other quote, such
as the one in ``5" tube``, is literal, and there are no other escapes. A record ends at an unquoted
LF or CRLF, and empty lines are skipped. A bare CR terminates records only if it also terminates the
header.

Spark reads physical lines in input splits. Whether a line ends inside quotes depends only on its
content and its initial quote state. One pass aggregates these transitions per split, and the small
set of summaries gives each task the initial quote state of its split.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from rateloom.session import create_small_dataframe
from rateloom.sources import files
from rateloom.sources.scratch import materialize

_ESCAPED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
_QUOTED_FIELD_PATTERN = rf'\A"({_ESCAPED_TEXT_PATTERN})"'
_FIELD_PATTERN = rf'(?:"{_ESCAPED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:[^"]+|(?<=[^,])"|"{_ESCAPED_TEXT_PATTERN}")*+"{_ESCAPED_TEXT_PATTERN}\z'
)
_COLUMN_NAME_PATTERN = rf'(?:"{_ESCAPED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"[\r\n]*+({_COLUMN_NAME_PATTERN}(?:,{_COLUMN_NAME_PATTERN})*+)(\r\n|\r|\n|\Z)"
)
_STRIP_TRAILING_CR_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
)
# Sentinels, as SQL literals, for the end of a field and for a quote that does not open a field.
_END, _STRAY = r"'\u001F'", r"'\u001E'"

_POSITION_SCHEMA = "part bigint, split bigint, row bigint"
_RECORD_SCHEMA = f"{_POSITION_SCHEMA}, value string, is_header boolean, began_in bigint"
_FIRST_READ_BYTES = 16 << 10


class Header(NamedTuple):
    """A file's raw header record and its line terminator."""

    record: str
    line_end: str

    def names(self) -> list[str]:
        """Parse the header record into column names."""
        fields = (
            re.findall(f"({_FIELD_PATTERN}),", f"{self.record},") if self.record else []
        )
        return [
            re.sub(
                _QUOTED_FIELD_PATTERN, lambda match: match[1].replace('""', '"'), name
            )
            for name in fields
        ]


class _SplitStart(NamedTuple):
    """Parser state at the start of a split.

    ``began_in`` is the earlier split where the open record started, if any. ``header_row`` is the
    row ID of the header, if this split contains it.
    """

    began_in: int | None
    header_row: int | None


def read_header_record(spark: SparkSession, parts: Sequence[files.FileEntry]) -> Header:
    """Read the full header of the first part file, or return an empty one if there are no parts."""
    read_size = _FIRST_READ_BYTES
    while True:
        content = files.read_head(spark, parts[0].path, read_size) if parts else b""
        text = content.decode("utf-8-sig", errors="replace")
        is_eof = len(content) < read_size
        match = _HEADER_PATTERN.match(text)
        if match and (is_eof or match.end() < len(text)):
            return Header(match[1], "\r" if match[2] == "\r" else "\n")
        if is_eof:
            raise ValueError(
                f"a quote in the header of {parts[0].path} is never closed"
            )
        read_size *= 4


def read_records(
    spark: SparkSession, paths: Sequence[str], parts: Sequence[files.FileEntry]
) -> DataFrame:
    """Read the ``parts`` at ``paths`` as raw ``record`` strings with an ``is_header`` flag.

    ``part`` (a hash of the file name), ``split`` and ``row`` give each record's position.
    """
    if not parts:
        return create_small_dataframe(
            spark, [], f"{_POSITION_SCHEMA}, record string, is_header boolean"
        )
    header = read_header_record(spark, parts)
    text_df = spark.read.text(list(map(files.literal, paths)), lineSep=header.line_end)
    lines = text_df.selectExpr(
        "xxhash64(_metadata.file_name) AS part",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value",
    ).withColumn("is_header", expr(_STRIP_TRAILING_CR_EXPR) == header.record)

    quote_state_df = _with_fixed_splits(lines.withColumns(_quote_states()))
    splits = _summarize_splits(quote_state_df)
    split_starts = _resolve_split_starts(splits, paths[0])
    # Usually no merge is needed: each line is a record, and headers are identifiable by their text.
    if any(
        s.has_breaks or not _is_header_only(s, split_starts[s.part, s.split])
        for s in splits
    ):
        lines = _merge_multiline_records(quote_state_df, split_starts, header.line_end)
    records = lines.selectExpr(
        "part", "split", "row", f"{_STRIP_TRAILING_CR_EXPR} AS record", "is_header"
    )
    return records.filter("record != ''")


def parse_fields(record_col: str) -> Column:
    """Parse a column of raw CSV records into arrays of fields."""
    unquote_sql = f"""replace(regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
        || regexp_replace(field, r'{_QUOTED_FIELD_PATTERN}', '')"""
    regex_parse_sql = f"""transform(regexp_extract_all({record_col} || ',', r'({_FIELD_PATTERN}),', 1),
        field -> if(startswith(field, '"'), {unquote_sql}, field))"""
    # Fast path: splitting on quotes gives alternating unquoted and quoted segments, unless a quote
    # is literal. This is much faster than matching each field with a regex.
    segment_sql = f"""CASE WHEN place % 2 = 1 THEN piece WHEN piece = '' THEN if(place = 0, '', '"')
        WHEN endswith(piece, ',') THEN replace(piece, ',', {_END}) ELSE {_STRAY} END"""
    delimited_sql = f"""array_join(transform(split({record_col} || ',', '"'),
        (piece, place) -> {segment_sql}), '')"""
    fast_path_condition = f"""endswith(text, {_END})
        AND NOT (contains(text, {_STRAY}) OR contains({record_col}, {_END}))"""
    quoted_parse_sql = f"""get(transform(array({delimited_sql}),
        text -> if({fast_path_condition}, split(left(text, length(text) - 1), {_END}), {regex_parse_sql})), 0)"""
    return expr(
        f"""if(contains({record_col}, '"'), {quoted_parse_sql}, split({record_col}, ','))"""
    )


def _quote_states() -> dict[str, Column]:
    """Build columns that flag whether a line ends inside quotes.

    ``opens`` assumes the line starts outside quotes, and ``stays_open`` assumes it starts inside.
    """
    line = col("value")
    return {
        "opens": line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
        "stays_open": ~line.contains('"')
        | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
    }


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits, which Spark otherwise recomputes per job from the available cores."""
    spark = df.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(pinned_jdf, spark)


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Collect one quote state summary per split, in order.

    A line *settles* the state if its final quote state is independent of its initial state.
    """
    summary_df = lines.groupBy("part", "split").agg(
        expr(r"min(if(value IN ('', '\r'), NULL, row)) AS first_row"),
        expr("max(if(is_header, row, NULL)) AS last_header_row"),
        expr("bool_or(opens) AS has_breaks"),
        expr("max(if(opens = stays_open, row, NULL)) AS settled_at"),
        expr("max_by(opens, if(opens = stays_open, row, NULL)) AS settled_inside"),
        expr("collect_list(if(opens AND NOT stays_open, row, NULL)) AS flips"),
    )
    trailing_flip_count = expr(
        "size(filter(flips, flip -> flip > nvl(settled_at, -1)))"
    )
    return sorted(summary_df.withColumn("flips", trailing_flip_count).collect())


def _resolve_split_starts(
    splits: list[Row], path: str
) -> dict[tuple[int, int], _SplitStart]:
    split_starts = {}
    for part, part_splits in groupby(splits, attrgetter("part")):
        origin_split, has_header = None, False
        for split in part_splits:
            split_starts[part, split.split] = _SplitStart(
                origin_split, None if has_header else split.first_row
            )
            has_header = has_header or split.first_row is not None
            if split.settled_at is not None or split.flips:
                in_quotes = (
                    origin_split is not None
                    if split.settled_at is None
                    else split.settled_inside
                )
                origin_split = split.split if in_quotes ^ (split.flips % 2) else None
        if origin_split is not None:
            raise ValueError(f"a quote in {path} is never closed")
    return split_starts


def _is_header_only(split: Row, split_start: _SplitStart) -> bool:
    return split.last_header_row == split_start.header_row


def _merge_multiline_records(
    lines: DataFrame, split_starts: dict[tuple[int, int], _SplitStart], line_end: str
) -> DataFrame:
    """Merge lines into records within each task, shuffling only the records that span splits."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, split_batches in groupby(
            chain.from_iterable(map(_slice_batch_by_split, batches)), _get_split_key
        ):
            yield from _assemble_split_records(
                split_batches, split_starts[key], line_end
            )

    merged_df = lines.mapInArrow(merge_partition, _RECORD_SCHEMA)
    if all(split_start.began_in is None for split_start in split_starts.values()):
        return merged_df
    merged_df = materialize(merged_df)
    fragments = sort_array(collect_list(struct("split", "row", "value", "is_header")))
    fragment_groups = merged_df.filter("began_in IS NOT NULL").groupBy(
        "part", "began_in"
    )
    reassembled_df = (
        fragment_groups.agg(fragments.alias("shreds"))
        .withColumn("first", col("shreds")[0])
        .select(
            "part",
            "first.split",
            "first.row",
            array_join("shreds.value", line_end),
            "first.is_header",
            "began_in",
        )
    )
    return merged_df.filter("began_in IS NULL").union(reassembled_df)


def _slice_batch_by_split(lines: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Slice a batch at split boundaries, as a task may read several small splits into one batch."""
    boundaries = np.flatnonzero(np.diff(lines["part"]) | np.diff(lines["split"])) + 1
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def _get_split_key(lines: pa.RecordBatch) -> tuple[int, int]:
    return lines["part"][0].as_py(), lines["split"][0].as_py()


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return the quote state after each line: the last settled state, toggled by each later flip."""
    opens, stays_open = (
        np.append(starts_in_quotes, lines[name]) for name in ("opens", "stays_open")
    )
    settled_at = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    flip_parity = np.logical_xor.accumulate(opens & ~stays_open)
    return (opens[settled_at] ^ flip_parity[settled_at] ^ flip_parity)[1:]


def _assemble_split_records(
    batches: Iterator[pa.RecordBatch], split_start: _SplitStart, line_end: str
) -> Iterator[pa.RecordBatch]:
    """Assemble one split's lines into ``_RECORD_SCHEMA`` batches.

    Fragments of a record that spans splits have ``began_in`` set to the split where it started.
    """

    def build_batch(
        lines: pa.RecordBatch, record_ends: np.ndarray, origin_split: int | None
    ) -> pa.RecordBatch:
        offsets = np.append(0, record_ends)
        positions = {
            name: lines[name].to_numpy()[offsets[:-1]]
            for name in ("part", "split", "row")
        }
        record_lines = pa.ListArray.from_arrays(offsets, lines["value"])
        return pa.record_batch(
            {
                **positions,
                "value": pc.binary_join(
                    record_lines, pa.scalar(line_end, lines["value"].type)
                ),
                "is_header": positions["row"] == split_start.header_row,
                "began_in": pa.concat_arrays(
                    [
                        pa.array([origin_split], pa.int64()),
                        pa.nulls(len(record_ends) - 1, pa.int64()),
                    ]
                ),
            }
        )

    origin_split, in_quotes, pending = (
        split_start.began_in,
        split_start.began_in is not None,
        [],
    )
    for lines in batches:
        states = _ends_inside_quotes(lines, in_quotes)
        record_ends, in_quotes = np.flatnonzero(~states) + 1, states[-1]
        if len(record_ends):
            yield build_batch(
                pa.concat_batches([*pending, lines]),
                record_ends + sum(map(len, pending)),
                origin_split,
            )
            origin_split, pending, lines = None, [], lines[record_ends[-1] :]
        pending.append(lines)
    if in_quotes:
        fragment = pa.concat_batches(pending)
        _, split = _get_split_key(fragment)
        yield build_batch(
            fragment,
            np.array([len(fragment)]),
            split if origin_split is None else origin_split,
        )
