"""Deduplicate rows by key or across all columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from rateloom.operators.columns import as_list, quoted
from rateloom.operators.sizes import find_hot_key_hashes
from rateloom.schemas import LINE_NO
from rateloom.session import get_min_split_rows

Order = Sequence[Column | str]

# Target rows per task when counting duplicates, as a multiple of the minimum split size.
_TASK_LOAD = 2


def top_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies this limit within each map task before the shuffle, so a hot key sends at most
    ``limit`` rows per map task to the reducer that ranks it.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Order = (LINE_NO,)
) -> DataFrame:
    """Return the first row per key, in file order by default."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the last row per key in file order."""
    return first_per_key(df, key, [desc(LINE_NO)])


def first_occurrences(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the first ``line_no`` and counting occurrences as ``copies``."""
    columns = [quoted(name) for name in df.columns if name != LINE_NO]
    return df.groupBy(*columns).agg(
        F.min(LINE_NO).alias(LINE_NO), count("*").alias("copies")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences as ``copies``.

    Duplicates are rare, so map-side aggregation would hold an entire split in memory. Rows are
    therefore repartitioned first, based on the row count. Hot keys skip the repartition.
    """
    columns = list(map(quoted, df.columns))

    def count_occurrences(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*columns).agg(count("*").alias("copies"))

    num_partitions = 1 + df.count() // (
        _TASK_LOAD * get_min_split_rows(df.sparkSession)
    )
    if num_partitions == 1:
        return count_occurrences(df)
    if not (hot_hashes := find_hot_key_hashes(df, columns)):
        return count_occurrences(df.repartition(num_partitions, *columns))
    is_hot = xxhash64(*columns).isin(hot_hashes)
    non_hot_counts = count_occurrences(
        df.filter(~is_hot).repartition(num_partitions, *columns)
    )
    return non_hot_counts.union(count_occurrences(df.filter(is_hot)))


def mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by lowest value."""
    value_counts = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    return first_per_key(value_counts, key, [desc("count"), value_col]).drop("count")
