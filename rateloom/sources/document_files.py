"""Read a folder of downloaded rate documents, plain or gzipped and of any size, as text chunks."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rateloom.operators.columns import require_columns
from rateloom.operators.dedupe import first_per_key
from rateloom.operators.joins import lookup_join
from rateloom.session import (
    get_parallelism,
    get_shuffle_partitions,
    create_small_dataframe,
)
from rateloom.sources import files
from rateloom.sources.json_pieces import CHUNK_COLUMNS, Chunk, chunk_document

CHUNK_CHARS = 4 << 20

# Spark loads files of up to this many chunks into memory. Tasks stream larger files directly.
_MAX_BUFFERED_CHUNKS = 16
# If tasks cannot access the store directly, Spark loads every file into memory, up to this size.
_MAX_IN_MEMORY_BYTES = 1 << 30
# Gzipped JSON expands about 20x when decompressed.
_BYTES_PER_TASK = 16 << 20
_CHUNKS_PER_BATCH = 256

_SUFFIXES = (".json", ".gz")
_RECORDS = "records"
_GZIP_MAGIC = b"\x1f\x8b"
_SOUND_END = Chunk(0, None, "{}")
_UNREADABLE_END = Chunk(0, None, None)

_BODY_METADATA_TYPE = (
    "struct<bytes: bigint, sha256: string, opening: string, bad_gzip: boolean>"
)
_CHUNK_SCHEMA = f"path string, fetched_at timestamp_ntz, {CHUNK_COLUMNS}, facts {_BODY_METADATA_TYPE}"
_SOURCE_SCHEMA = "doc_id bigint, url string, filename string, items_before int"


def read_document_files(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame | None = None,
    piece_chars: int = CHUNK_CHARS,
    *,
    suffixes: tuple[str, ...] = _SUFFIXES,
    listed_only: bool = False,
) -> DataFrame:
    """Read rows of ``doc_id``, ``url``, ``filename`` and a ``Chunk``, for ``Documents.parse``.

    Large documents are split into chunks of about ``piece_chars``. If a file exceeds one core's
    share of the large files, its chunks are shuffled so they can be parsed in parallel. Each file
    ends with a sentinel chunk whose ``facts`` column holds metadata about the decompressed bytes,
    and whose body is null if the file is corrupt.

    ``manifest`` maps each ``file`` to its source ``url`` and, optionally, its published
    ``filename`` and a ``doc_id``. Files missing from it are identified by path, or dropped if
    ``listed_only`` is set. A file too large to read from the store fails the job up front.
    """
    suffixes = ("",) if listed_only else suffixes
    sizes = _file_sizes(spark, folder, suffixes)
    can_stream = is_arrow_accessible(files.qualify_path(spark, folder))
    if not can_stream and max(sizes.values(), default=0) > _MAX_IN_MEMORY_BYTES:
        raise OSError(
            f"{max(sizes, key=sizes.get)} is too large unless pyarrow reaches {folder}"
        )
    small_sizes = [size for size in sizes.values() if size <= piece_chars]
    chunks = _read_chunks(
        spark.read.load(
            files.literal(folder),
            "binaryFile",
            pathGlobFilter=_build_glob_pattern(suffixes),
        ),
        piece_chars,
        can_stream,
        short_tasks=max(get_parallelism(spark), sum(small_sizes) // _BYTES_PER_TASK),
        long_tasks=len(sizes) - len(small_sizes),
        share_bytes=(sum(sizes.values()) - sum(small_sizes)) // get_parallelism(spark),
    )
    chunks = chunks.unionByName(_build_empty_file_rows(spark, folder, sizes)).drop(
        "fetched_at"
    )
    return _with_source_metadata(chunks, manifest, listed_only)


def stream_document_files(
    spark: SparkSession,
    reader: DataStreamReader,
    folder: str,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Stream the chunks of files as they are moved into a folder; see ``prepare_document_batch``.

    All chunks of a file arrive in one micro-batch, with its modification time as ``fetched_at``.
    """
    reader = reader.option("pathGlobFilter", _build_glob_pattern(_SUFFIXES))
    num_tasks = get_shuffle_partitions(spark)
    files_df = reader.load(
        files.literal(folder), "binaryFile", files.BINARY_FILE_SCHEMA
    )
    return _read_chunks(
        files_df,
        piece_chars,
        is_arrow_accessible(files.qualify_path(spark, folder)),
        num_tasks,
        num_tasks,
    )


def prepare_document_batch(
    batch_df: DataFrame, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Convert a ``stream_document_files`` micro-batch to rows like those of ``read_document_files``.

    An empty file triggers a batch but produces no row, so all empty files are added to every batch.
    """
    spark = batch_df.sparkSession
    empty_files_df = _build_empty_file_rows(
        spark, folder, _file_sizes(spark, folder, _SUFFIXES)
    )
    return _with_source_metadata(
        batch_df.unionByName(empty_files_df), manifest, listed_only=False
    )


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Validate the manifest's columns, deriving a missing ``file`` from the ``path`` basename."""
    if "file" not in manifest.columns and "path" in manifest.columns:
        manifest = manifest.withColumn("file", substring_index("path", "/", -1))
    require_columns(manifest, ["file", "url"], "the manifest")
    return manifest


def compute_body_metadata(body_col: str) -> Column:
    """Compute the same ``facts`` struct for a string column as for a file, or null if it is null."""
    metadata = struct(
        octet_length(body_col),
        sha2(body_col, 256),
        regexp_extract(body_col, r"[^ \t\r\n]", 0),
        lit(False),
    )
    return when(isnotnull(body_col), metadata.cast(_BODY_METADATA_TYPE))


def write_document_lines(chunks: DataFrame, folder: str) -> None:
    """Write chunks of complete items, in the ``read_document_files`` schema, as JSON Lines.

    Each ``body`` must be a single-line JSON object with at least one field. An ``origin`` field
    holding the row's source metadata is added to it.
    """
    source_json = to_json(struct(*StructType.fromDDL(_SOURCE_SCHEMA).names))
    line = concat(lit('{"origin":'), source_json, lit(","), substr("body", lit(2)))
    chunks.select(line).write.text(files.join(folder, _RECORDS))


def has_document_lines(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains completed ``write_document_lines`` output."""
    return files.exists(spark, files.join(folder, _RECORDS, "_SUCCESS"))


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_document_lines``. The files are splittable across tasks."""
    lines = spark.read.text(files.literal(files.join(folder, _RECORDS))).toDF("body")
    source_metadata = from_json(get_json_object("body", "$.origin"), _SOURCE_SCHEMA)
    return lines.select(inline(array(source_metadata)), "body")


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a:", "s3:"))


def is_arrow_accessible(uri: str) -> bool:
    """Return whether PyArrow can directly open the folder at a qualified Hadoop path."""
    try:
        fs, arrow_path = resolve_arrow_path(uri)
        return fs.get_file_info(arrow_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


class _HashingReader(io.RawIOBase):
    """Stream wrapper that tracks the byte count, SHA-256 and first non-whitespace byte."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._size = 0
        self._digest = hashlib.sha256()
        self._opening = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._source.read(len(buffer))
        buffer[: len(data)] = data
        self._size += len(data)
        self._digest.update(data)
        self._opening = self._opening or data.lstrip(b" \t\r\n")[:1]
        return len(data)

    def facts(self, *, bad_gzip: bool = False) -> tuple:
        return (
            self._size,
            self._digest.hexdigest(),
            self._opening.decode("latin-1"),
            bad_gzip,
        )


def _build_glob_pattern(suffixes: tuple[str, ...]) -> str:
    return "{" + ",".join(f"*{suffix}" for suffix in suffixes) + "}"


def _file_sizes(
    spark: SparkSession, folder: str, suffixes: tuple[str, ...]
) -> dict[str, int]:
    # List names first, so a file that arrives between the two listings is not reported as empty.
    names = [
        n
        for n in files.names(spark, folder)
        if n.endswith(suffixes) and n[0] not in "._"
    ]
    non_empty_sizes = {
        entry.name: entry.size for entry in files.data_files(spark, folder)
    }
    return {name: non_empty_sizes.get(name, 0) for name in names}


def _build_empty_file_rows(
    spark: SparkSession, folder: str, sizes: dict[str, int]
) -> DataFrame:
    """Build sentinel rows for zero-byte files (failed downloads), which Spark's reader skips."""
    sentinel_fields = (None, *_UNREADABLE_END, _HashingReader(io.BytesIO()).facts())
    rows = (
        (files.join(folder, name), *sentinel_fields)
        for name, size in sizes.items()
        if not size
    )
    return create_small_dataframe(spark, rows, _CHUNK_SCHEMA)


def _read_chunks(
    files_df: DataFrame,
    piece_chars: int,
    can_stream: bool,
    short_tasks: int,
    long_tasks: int,
    share_bytes: int = 0,
) -> DataFrame:
    length = col("length")
    small_files = files_df.where(length <= piece_chars).repartition(short_tasks, "path")
    if not long_tasks:
        return _chunk_files(small_files, piece_chars)
    fits_in_memory = length <= (
        _MAX_BUFFERED_CHUNKS * piece_chars if can_stream else _MAX_IN_MEMORY_BYTES
    )

    def chunk_large_files(large_files: DataFrame) -> DataFrame:
        # Chunk files in the task that reads them. Range partitioning gives each streamed file its own.
        streamed_files = (
            large_files.where(~fits_in_memory)
            .drop("content")
            .repartitionByRange(long_tasks, "path")
        )
        return _chunk_files(
            large_files.where(fits_in_memory).unionByName(streamed_files, True),
            piece_chars,
        )

    skewed_chunks = chunk_large_files(
        files_df.where(length > max(piece_chars, share_bytes))
    )
    rebalanced_chunks = skewed_chunks.repartition(
        "path", "items_before", "entries_before"
    )
    chunks = _chunk_files(small_files, piece_chars).unionByName(rebalanced_chunks)
    if share_bytes <= piece_chars:
        return chunks
    return chunk_large_files(
        files_df.where((length > piece_chars) & (length <= share_bytes))
    ).unionByName(chunks)


def _chunk_files(files_df: DataFrame, piece_chars: int) -> DataFrame:
    """Split files into chunks. If ``content`` is null, the task streams the file from storage."""
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for file_row in (
            file_row
            for batch in batches
            for file_row in zip(*batch.columns, strict=True)
        ):
            path, fetched_at, content = (value.as_py() for value in file_row)
            for chunk, metadata in _iter_file_chunks(path, content, piece_chars):
                rows.append((path, fetched_at, *chunk, metadata))
                buffered_chars += len(chunk.body or "")
                if buffered_chars >= piece_chars or len(rows) >= _CHUNKS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, buffered_chars = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    modified_utc_sql = (
        "convert_timezone('UTC', cast(modificationTime AS timestamp_ntz))"
    )
    input_df = files_df.selectExpr(
        "path", f"{modified_utc_sql} AS fetched_at", "content"
    )
    return input_df.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _iter_file_chunks(
    path: str, content: bytes | None, piece_chars: int
) -> Iterator[tuple[Chunk, tuple | None]]:
    with _open(path, content) as raw:
        reader = _HashingReader(
            gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == _GZIP_MAGIC else raw
        )
        text_stream = io.TextIOWrapper(
            io.BufferedReader(reader), encoding="utf-8", newline=""
        )
        try:
            try:
                yield from (
                    (chunk, None) for chunk in chunk_document(text_stream, piece_chars)
                )
                yield _SOUND_END, reader.facts()
            except (ValueError, RecursionError):
                while reader.read(piece_chars):
                    pass
                yield _UNREADABLE_END, reader.facts()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield _UNREADABLE_END, reader.facts(bad_gzip=True)


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BufferedReader(io.BytesIO(content))
    fs, arrow_path = resolve_arrow_path(path)
    return io.BufferedReader(fs.open_input_stream(arrow_path, compression=None))


def _with_source_metadata(
    chunks: DataFrame, manifest: DataFrame | None, listed_only: bool
) -> DataFrame:
    passthrough_columns = chunks.drop("path").columns
    chunks = chunks.withColumn("file", substring_index("path", "/", -1))
    source_columns = {
        "doc_id": xxhash64("file"),
        "url": col("path"),
        "filename": col("file"),
    }
    if manifest is not None:
        manifest_columns = [name for name in source_columns if name in manifest.columns]
        entries = first_per_key(
            manifest_entries(manifest).select("file", *manifest_columns),
            "file",
            manifest_columns,
        )
        entries = entries.withColumn("is_stated", lit(True))
        chunks = lookup_join(
            chunks, entries, "file", "inner" if listed_only else "left"
        )
        for name in {"url", "filename"}.intersection(manifest_columns):
            source_columns[name] = when(col("is_stated"), col(name)).otherwise(
                source_columns[name]
            )
        if "doc_id" in manifest_columns:
            source_columns["doc_id"] = coalesce(
                col("doc_id").cast("bigint"), source_columns["doc_id"]
            )
    elif listed_only:
        raise ValueError("only a manifest can list files")
    return chunks.withColumns(source_columns).select(
        *source_columns, *passthrough_columns
    )
