"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Each application works in a new subfolder of its own, which is removed when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rateloom.sources import files

# The Parquet reader decodes up to 4,096 rows of a row group at once: gigabytes if rows are large.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}
# A table is only read by the job that wrote it, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_lock = threading.Lock()
_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_materialized: WeakSet[DataFrame] = WeakSet()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return files.join(
        _scope.get() or _get_or_create_run_folder(spark),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Streams need this for each micro-batch."""
    with files.work_folder(spark, _get_or_create_run_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def releases_scratch[Job: Callable](job: Job) -> Job:
    """Decorate a job to run in a ``scratch_scope``. Its result must not read scratch tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def keeps_only_result[Query: Callable](query: Query) -> Query:
    """Decorate a query to materialize its result eagerly and delete its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_result(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], *, long_rows: bool = False
) -> DataFrame:
    """Materialize the result of ``build_df()``, then delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path, long_rows)


def materialize(
    rows: DataFrame, *, long_rows: bool = False, dense: bool = False
) -> DataFrame:
    """Write the rows to a scratch table once and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, lets each
    reader prune columns, and gives the optimizer an accurate size for choosing a join strategy.

    Set ``long_rows`` if a row may hold megabytes. ``dense`` uses slower zstd compression, which is
    worthwhile for long ids because the default codec barely compresses them.
    """
    if rows in _materialized:
        return rows
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, "table"), long_rows, dense
    )


def _write_and_reload(
    rows: DataFrame, path: str, long_rows: bool, dense: bool = False
) -> DataFrame:
    writer = rows.write.options(
        **_NO_SUCCESS_MARKER_OPTIONS, **(_SMALL_ROW_GROUP_OPTIONS if long_rows else {})
    )
    writer.parquet(path, compression="zstd" if dense else None)
    reloaded = rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))
    _materialized.add(reloaded)
    return reloaded


def _get_or_create_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if sc not in _run_folders:
            folder = files.join(
                _get_shared_folder(spark), f"rateloom-{uuid.uuid4().hex}"
            )
            fs, path = files.resolve_hadoop_path(spark, folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _run_folders[sc] = folder
        return _run_folders[sc]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
