"""DataFrame size estimates for choosing join and partitioning strategies."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from rateloom.operators.columns import quoted
from rateloom.session import (
    get_broadcast_threshold,
    get_parallelism,
    get_skew_threshold,
    get_min_split_rows,
)
from rateloom.sources.scratch import materialize

# Approximate decompression ratio. Spark's broadcast threshold is meant for compressed file sizes.
_UNPACKED = 10
_BYTES_PER_FIELD = 8
# Sampling this many rows per partition estimates a group's size to within 10%.
_SAMPLES_PER_PARTITION = 1000
# Number of narrow rows a task can sort or compare without spilling.
_HELD_ROWS = 1_500_000


class SizeStats(NamedTuple):
    """Result of ``measure_size``. Per-key counts are skipped if the data is clearly too large."""

    fits_broadcast: bool
    most_per_key: int | None


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it looks too large to broadcast, as joins inflate the size estimate."""
    exceeds_threshold = estimate_bytes(df) > get_broadcast_threshold(df.sparkSession)
    return materialize(df) if exceeds_threshold else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed data is small enough to broadcast."""
    return measure_size(df).fits_broadcast


def measure_size(df: DataFrame, keys: Sequence[str] = ()) -> SizeStats:
    """Scan ``df`` to verify its size if the estimate suggests it can be broadcast.

    File size alone is unreliable, because repeated rows compress to almost nothing.
    """
    max_bytes = _UNPACKED * get_broadcast_threshold(df.sparkSession)
    if estimate_bytes(df) > max_bytes:
        return SizeStats(fits_broadcast=False, most_per_key=None)
    string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
    row_bytes = f"octet_length(concat_ws('', {string_casts})) + {_BYTES_PER_FIELD * len(df.columns)}"
    key_stats = df.groupBy(*keys).agg(
        expr(f"sum({row_bytes}) AS _bytes"), expr("count(*) AS _rows")
    )
    total_bytes, max_rows_per_key = key_stats.selectExpr(
        "nvl(sum(_bytes), 0)", "nvl(max(_rows), 0)"
    ).first()
    return SizeStats(
        fits_broadcast=total_bytes <= max_bytes, most_per_key=max_rows_per_key
    )


def choose_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a partition count high enough to avoid spills and keep all cores busy."""
    return max(
        2,
        ceil(row_count / _HELD_ROWS),
        min(get_parallelism(spark), ceil(row_count / get_min_split_rows(spark))),
    )


def find_hot_key_hashes(
    df: DataFrame, group_cols: Sequence[str], row_count: int | None = None
) -> list[int]:
    """Return the hashes of keys above the skew threshold. There are fewer such keys than tasks.

    Detection uses a sample, which affects only the execution strategy; results are exact either
    way. Pass ``row_count`` if it is already known to avoid recounting.
    """
    row_count = df.count() if row_count is None else row_count
    skew_threshold = get_skew_threshold(df.sparkSession, row_count)
    if row_count <= skew_threshold:
        return []
    fraction = min(1.0, _SAMPLES_PER_PARTITION / skew_threshold)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*group_cols).alias("group"))
        .count()
    )
    return [
        row.group
        for row in sample_counts.filter(
            col("count") > skew_threshold * fraction
        ).collect()
    ]
