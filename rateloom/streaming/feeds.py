"""Helpers for reading file streams and running streaming queries on them."""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from rateloom.model.dataset import Dataset
from rateloom.schemas import DOWNLOAD_SCHEMA
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header, read_by_position
from rateloom.sources.document_files import (
    stream_document_files,
    prepare_document_batch,
)
from rateloom.sources.scratch import materialize, scratch_scope
from rateloom.sources.stored import StoredTable

_BYTES_PER_BATCH = 32 << 30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Feed(NamedTuple):
    """A stream and an ``unpack`` function that converts each micro-batch to a job's input rows."""

    stream: DataFrame
    unpack: Callable[[DataFrame], DataFrame] = lambda batch: batch


def is_parquet(file_format: str, *, otherwise: str) -> bool:
    """Return whether the format is Parquet. Raise if it is neither Parquet nor ``otherwise``."""
    if file_format not in ("parquet", otherwise):
        raise ValueError(
            f"the format must be parquet or {otherwise}, not {file_format}"
        )
    return file_format == "parquet"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with an explicit schema.

    Any backlog is processed in micro-batches of bounded size.
    """
    reader = (
        _rate_limited_reader(spark, files_per_batch).schema(schema).format("parquet")
    )
    # Use a glob so the path can also be a single file, which the file source otherwise rejects.
    folder, name = posixpath.split(files.literal(path).rstrip("/"))
    return reader.load(files.join(folder, f"{{{name}}}"))


def read_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file moved into a folder, without reading its content."""
    stream = _rate_limited_reader(spark).load(
        files.literal(folder), "binaryFile", files.BINARY_FILE_SCHEMA
    )
    return stream.select("path")


def read_csv_feed(spark: SparkSession, folder: str, columns: Sequence[str]) -> Feed:
    """Stream CSV files, mapping columns by position. Large files are split across tasks."""

    def read_files(batch: DataFrame) -> DataFrame:
        return read_by_position(
            batch.sparkSession, [path for (path,) in batch.collect()], columns
        )

    return Feed(read_file_names(spark, folder), read_files)


def read_download_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    manifest: str | None = None,
) -> Feed:
    """Stream downloads from Parquet rows, or from raw document files if the format is ``json``.

    Each raw file's URL is looked up in the CSV ``manifest`` when the file arrives.
    """
    if is_parquet(file_format, otherwise="json"):
        return Feed(read_feed(spark, path, DOWNLOAD_SCHEMA))

    def unpack(batch: DataFrame) -> DataFrame:
        manifest_rows = (
            read_by_header(batch.sparkSession, manifest) if manifest else None
        )
        return prepare_document_batch(batch, path, manifest_rows)

    return Feed(stream_document_files(spark, _rate_limited_reader(spark), path), unpack)


def foreach_batch(
    source: DataFrame | Feed, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and the tag for its writes."""
    feed = source if isinstance(source, Feed) else Feed(source)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(feed.unpack(batch), f"batch-{batch_id}")

    return feed.stream.writeStream.foreachBatch(process_batch)


def upsert_into(stream: DataFrame, table: StoredTable, key: str) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation's updated rows into ``table``."""
    table.create(stream.schema)

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        # Even a replayed batch must be evaluated exactly once for its state to be committed.
        updates = materialize(batch)
        table.upsert(updates, updates.select(key), tag)
        table.compact()

    return foreach_batch(stream, upsert_batch).outputMode("update")


def write_quarantine_stream(rows: DataFrame, output: Dataset) -> DataStreamWriter:
    """Return an exactly-once Parquet writer for rejected rows in the output's ``quarantine``."""
    return rows.writeStream.format("parquet").option(
        "path", files.join(output.path, "quarantine")
    )


def run(
    writers: Mapping[str, DataStreamWriter], output: Dataset, every: str | None = None
) -> None:
    """Run queries from their checkpoints in the output folder; if one fails, stop them all.

    By default they process the available data and terminate. With a trigger interval such as
    ``1 minute`` they keep running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for name, writer in writers.items():
            checkpoint = files.join(output.path, "checkpoints", name)
            with _use_rocksdb_state_store(output.spark):
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def run_csv_stream(
    folder: str,
    schema: StructType,
    job: Callable[[DataFrame, Dataset], StoredTable],
    output: Dataset,
    every: str | None = None,
) -> StoredTable:
    """Run a job that needs a streaming DataFrame, such as an aggregation, on incoming CSV files.

    Each micro-batch of files is read with the batch CSV reader and staged as Parquet in the
    output's ``relay`` folder. The job then streams from that folder.
    """
    spark = output.spark
    relay_path = files.join(output.path, "relay")
    files.make_folder(spark, relay_path)
    reader = _rate_limited_reader(spark).schema(schema)
    stream = reader.parquet(files.literal(relay_path), recursiveFileLookup=True)

    def stage_and_process(batch: DataFrame, tag: str) -> None:
        if not files.exists(spark, files.join(relay_path, tag)):
            typed_columns = (batch[field.name].cast(field.dataType) for field in schema)
            with files.publishing(spark, files.join(relay_path, tag)) as staging_path:
                batch.select(*typed_columns).write.parquet(staging_path)
        job(stream, output)

    run(
        {
            "relay": foreach_batch(
                read_csv_feed(spark, folder, schema.names), stage_and_process
            )
        },
        output,
        every,
    )
    return job(stream, output)


def _rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in the block, unless a state store is already configured.

    State holds one row for every key ever seen, and Spark's default store keeps it all on the heap.
    """
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
