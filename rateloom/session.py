"""Spark session setup and accessors for the settings that the operators use."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Groups and join keys with at most this many rows are never split, regardless of skew.
MIN_SPLIT_ROWS = "spark.rateloom.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = 100_000

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Jobs repeat more stages than fit in Spark's default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    # The JVM does not JIT-compile longer methods, so Spark must not generate them for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's defaults, five times the median and 256 MB, miss hot keys whose rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

_log = logging.getLogger("rateloom")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from the cluster config."""
    builder = SparkSession.builder.appName("rateloom")
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per partition when reading a splittable file."""
    return spark._jconf.filesMaxPartitionBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group or join key is never split across tasks."""
    return int(spark.conf.get(MIN_SPLIT_ROWS, str(_DEFAULT_MIN_SPLIT_ROWS)))


def get_skew_threshold(spark: SparkSession, total_rows: float) -> float:
    """Return the row count above which a group is considered skewed.

    The number of groups exceeding it is always less than the number of shuffle partitions.
    """
    return max(get_min_split_rows(spark), total_rows / get_shuffle_partitions(spark))


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark action on each item concurrently and return results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one row of counts per table."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def log_report(title: str, report: DataFrame) -> DataFrame:
    """Collect a job's small summary report, log each row and return the rows as a DataFrame."""
    summary = report.toArrow()
    for row in summary.to_pylist():
        _log.info(
            "%s: %s", title, ", ".join(f"{name}={value}" for name, value in row.items())
        )
    return report.sparkSession.createDataFrame(summary)
