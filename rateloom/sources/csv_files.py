"""Read and write CSV with a header, doubled quotes and multiline fields.

See ``csv_records`` for the grammar. A CSV "file" is either a single file or a Spark-style folder of
part files, each with a header. Fields are read as strings by default, because schema inference
drops the leading zeros of billing codes and tax numbers.
"""

import csv
import io
import logging
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import DecimalType

from rateloom.functions.text import plain_decimal
from rateloom.operators.columns import cast_columns, quoted
from rateloom.operators.joins import lookup_join
from rateloom.schemas import LINE_NO
from rateloom.session import create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_records import parse_fields, read_header_record, read_records
from rateloom.sources.scratch import materialize

_CSV_OPTIONS = {
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable (one task reads each part file), so cap the size of the parts.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 500_000,
}

_ROW_BITS = 33
_SPLIT_BITS = 29

_log = logging.getLogger("rateloom")


def list_csv_files(
    spark: SparkSession,
    folder: str,
    *,
    part_folders: bool = False,
    hidden: bool = False,
) -> list[files.FileEntry]:
    """List the ``*.csv`` files directly under ``folder``.

    ``part_folders`` also includes Spark output folders named ``*.csv``. Spark cannot read files
    whose names start with a dot or an underscore, so these log a warning and are returned only if
    ``hidden`` is set.
    """

    def is_dataset(entry: files.FileEntry) -> bool:
        success_marker = files.join(entry.path, "_SUCCESS")
        return (
            not entry.is_folder or part_folders and files.exists(spark, success_marker)
        )

    entries = [
        e
        for e in files.list_entries(spark, folder)
        if e.name.endswith(".csv") and is_dataset(e)
    ]
    for entry in entries:
        if entry.is_hidden:
            _log.warning(
                "Spark cannot read %s until it is given another name", entry.path
            )
    return [entry for entry in entries if hidden or not entry.is_hidden]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names exactly as written, or an empty list for an empty file."""
    return read_header_record(spark, files.data_files(spark, path)).names()


def read_by_position(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    *,
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV, mapping fields to ``columns`` by position and ignoring the header names.

    Empty fields become null, and a row with the wrong field count fails the job. ``numbered``
    prepends a ``line_no`` column that sorts the rows in file order. Multiple paths are treated as
    parts of one file.
    """
    paths = [path] if isinstance(path, str) else path
    parts = [
        part for input_path in paths for part in files.data_files(spark, input_path)
    ]
    records = read_records(spark, paths, parts).filter("NOT is_header")
    if numbered:
        records = _with_line_numbers(records, parts)
    # Wrap the parser in a generator so it is evaluated once, regardless of downstream filters.
    parsed_df = records.withColumn("fields", explode(array(parse_fields("record"))))
    error_message = format_string(
        f"MALFORMED record, not {len(columns)} fields: %.300s", "record"
    )
    is_valid = size("fields") == len(columns)
    parsed_df = parsed_df.filter(
        when(is_valid, True).otherwise(raise_error(error_message))
    )
    field_exprs = (
        f"if(get(fields, {i}) = '', NULL, get(fields, {i})) AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return parsed_df.selectExpr(*([LINE_NO] if numbered else []), *field_exprs)


def read_by_header(
    spark: SparkSession,
    path: str,
    *,
    numbered: bool = False,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV using its header names. Columns in ``types`` are cast, failing on bad values."""
    header = read_header(spark, path)
    if not header:
        raise ValueError(f"{path} has no header")
    df = read_by_position(spark, path, header, numbered=numbered)
    return cast_columns(df, types) if types else df


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: Sequence[str] | None = None,
    single_file: bool = False,
    compress: bool = False,
) -> None:
    """Overwrite ``path`` with CSV by staging and renaming, so ``df`` may read from ``path``."""
    with files.publishing(df.sparkSession, path) as staging_path:
        write_new_csv(
            df, staging_path, header=header, single_file=single_file, compress=compress
        )


def write_new_csv(
    df: DataFrame,
    path: str,
    *,
    header: Sequence[str] | None = None,
    single_file: bool = False,
    compress: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as CSV to a path that does not exist yet, preserving row order.

    Nulls and empty strings become empty fields, and fields are quoted only when necessary.

    Tasks write part files in parallel. ``single_file`` then concatenates them, also in parallel on
    HDFS and mounted file systems. Other stores do not support that, so the driver streams the parts
    into the output file.

    ``compress`` gzips the part files of a folder. Single-file output is never compressed.
    """
    spark = df.sparkSession
    header = list(header or df.columns)
    output_df = _prepare_csv_fields(df)
    if not single_file:
        writer = _build_csv_writer(output_df, header).options(
            **(_GZIP_OPTIONS if compress else {})
        )
        writer.partitionBy(*partition_by).csv(path, header=True)
        return
    with files.work_folder(spark, files.sibling_path(path, "")) as work_dir:
        files.rename(spark, _write_single_file(output_df, header, work_dir), path)


def _prepare_csv_fields(df: DataFrame) -> DataFrame:
    decimal_columns = {
        field.name: plain_decimal(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale
    }
    df = df.withColumns(decimal_columns)
    return (
        df.select(concat_ws("", quoted(df.columns[0]))) if len(df.columns) == 1 else df
    )


def _build_csv_writer(df: DataFrame, header: list[str]) -> DataFrameWriter:
    # With one column, an unquoted empty field is a blank line, which readers skip. Lines starting
    # with the comment character get quoted, so use a character that needs quoting anyway.
    empty_value = '""' if len(header) == 1 else ""
    return df.toDF(*header).write.options(
        **_CSV_OPTIONS, emptyValue=empty_value, comment='"'
    )


def _write_single_file(df: DataFrame, header: list[str], work_dir: str) -> str:
    spark = df.sparkSession
    header_path, body_path, merged_path = (
        files.join(work_dir, name) for name in ("head", "body", "whole")
    )
    # HDFS concatenates in place. Other stores copy the parts, so gzip them to avoid doubling storage.
    is_hdfs = files.scheme(spark, work_dir) == "hdfs"
    _build_csv_writer(df, header).options(**({} if is_hdfs else _GZIP_OPTIONS)).csv(
        body_path
    )
    header_line = io.StringIO()
    csv.writer(header_line, lineterminator="\n").writerow(header)
    files.write_text(spark, header_path, header_line.getvalue())
    concat_parts = files.concatenate if is_hdfs else files.concatenate_unzipped
    concat_parts(
        spark,
        files.list_entries(spark, header_path) + files.data_files(spark, body_path),
        merged_path,
    )
    return merged_path


def _with_line_numbers(records: DataFrame, parts: list[files.FileEntry]) -> DataFrame:
    """Add ``line_no``, ordered by split offset and then by row position within the task."""
    offset_unit = max(1, sum(part.size for part in parts) >> _SPLIT_BITS)
    if len(parts) > 1:
        offsets = accumulate((part.size + offset_unit for part in parts), initial=0)
        part_offsets = zip((part.url_name for part in parts), offsets, strict=False)
        offsets_df = create_small_dataframe(
            records.sparkSession, part_offsets, "name string, start bigint"
        )
        records = lookup_join(
            records, offsets_df.selectExpr("xxhash64(name) AS part", "start"), "part"
        )
    else:
        records = records.withColumn("start", lit(0))
    split_base_sql = f"shiftleft((start + split) DIV {offset_unit}, {_ROW_BITS})"
    return records.withColumn(
        LINE_NO, expr(f"{split_base_sql} + row % {1 << _ROW_BITS} + 1")
    )
