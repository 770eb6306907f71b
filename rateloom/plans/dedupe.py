"""Remove duplicate rows from the CSV files in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rateloom.functions.values import MISSING_TOKENS_SQL
from rateloom.operators.columns import cast_columns, normalize_missing
from rateloom.operators.counts import total
from rateloom.operators.dedupe import first_occurrences
from rateloom.quality.profiles import safe_types
from rateloom.schemas import LINE_NO
from rateloom.session import log_report, map_concurrently, create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_files import (
    list_csv_files,
    read_by_position,
    read_header,
    write_csv,
)
from rateloom.sources.scratch import materialize, releases_scratch

_REPORT_SCHEMA = (
    "filename string, rows_before bigint, rows_after bigint, duplicates_removed bigint"
)


def dedupe_folder(
    spark: SparkSession,
    folder: str,
    *,
    part_folders: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Deduplicate each CSV file in place, keeping first occurrences, and report the rows removed.

    Rows are compared on all fields: missing values are equal, and other text must match exactly.
    With ``infer_types``, numeric and boolean columns are compared by value. Header and row order
    are preserved, and missing values become empty fields. A file is replaced only if it changes and
    its replacement is fully written. The original is backed up in a ``_replaced-<time>`` subfolder.

    Subfolders are skipped, except for Spark's ``*.csv`` output folders when ``part_folders`` is
    set. Files whose names begin with a dot or an underscore cannot be read, and are reported with
    null counts.
    """
    files.restore_interrupted(spark, folder)

    def dedupe_entry(entry: files.FileEntry) -> tuple:
        if entry.is_hidden:
            return entry.name, None, None, None
        rows_before, rows_after = _dedupe_file(spark, entry, infer_types)
        return entry.name, rows_before, rows_after, rows_before - rows_after

    entries = list_csv_files(spark, folder, part_folders=part_folders, hidden=True)
    return log_report(
        "dedupe",
        create_small_dataframe(
            spark, map_concurrently(spark, dedupe_entry, entries), _REPORT_SCHEMA
        ),
    )


def count_duplicates(deduped_df: DataFrame) -> DataFrame:
    """Aggregate distinct rows and their ``copies`` into ``rows_before`` and ``rows_after``."""
    return deduped_df.agg(
        total("copies").alias("rows_before"), count("*").alias("rows_after")
    )


@releases_scratch
def _dedupe_file(
    spark: SparkSession, entry: files.FileEntry, infer_types: bool
) -> tuple[int, int]:
    header = read_header(spark, entry.path)
    if not header:
        return 0, 0
    # Read fields by position, since the header may have duplicate or missing names.
    fields = [f"field_{index}" for index in range(len(header))]
    raw_df = read_by_position(spark, entry.path, fields, numbered=True)
    column_types = safe_types(raw_df) if infer_types else {}
    deduped_df = materialize(
        first_occurrences(cast_columns(normalize_missing(raw_df), column_types)),
        dense=True,
    )
    rows_before, rows_after = count_duplicates(deduped_df).first()
    has_missing_token = " OR ".join(
        f"{name} IN ({MISSING_TOKENS_SQL})" for name in fields
    )
    if (
        rows_after < rows_before
        or column_types
        or not raw_df.filter(has_missing_token).isEmpty()
    ):
        sorted_df = deduped_df.orderBy(LINE_NO).select(fields)
        write_csv(sorted_df, entry.path, header=header, single_file=not entry.is_folder)
    return rows_before, rows_after
