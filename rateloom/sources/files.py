"""File operations using the Hadoop FileSystem API, for local, HDFS and object store paths."""

import gzip
import hashlib
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import is_instance_of
from pyspark.sql import Row, SparkSession

from rateloom.session import get_parallelism, create_small_dataframe

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_FILE_UTIL_CLASS = "org.apache.hadoop.fs.FileUtil"
_IO_UTILS_CLASS = "org.apache.hadoop.io.IOUtils"
_CHECKSUMMED_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"
_CODECS_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_COMPRESSED_SUFFIXES = (".gz", ".bz2")
_REPLACED_PREFIX = "_replaced-"
_STAGED, _EARLIER = "staged", "earlier"
# Listing from Python costs several JVM calls per file, so larger folders are listed by Spark.
_FILE_COUNT_THRESHOLD = 200
_COPY_BUFFER_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """A file or folder. ``url_name`` is its URL-encoded name, as in Spark's file metadata."""

    path: str
    url_name: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return unquote(self.url_name)

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry because of its name."""
        return self.name[0] in "._"

    @property
    def is_replaced(self) -> bool:
        """Whether this is a folder in which ``publishing`` backed up a previous output."""
        return self.url_name.startswith(_REPLACED_PREFIX)


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``."""
    return posixpath.join(folder, *segments)


def sibling_path(path: str, name: str) -> str:
    """Return the path of ``name`` in the parent folder of ``path``."""
    return join(posixpath.dirname(path.rstrip("/")), name)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme of ``path``, such as ``file``, ``hdfs`` or ``s3a``."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def to_java_path_array(spark: SparkSession, hadoop_paths: list):
    """Convert Hadoop ``Path`` objects to the Java array that some file system calls require."""
    path_class = getattr(spark._jvm, _PATH_CLASS)
    array = spark.sparkContext._gateway.new_array(path_class, len(hadoop_paths))
    array[:] = hadoop_paths
    return array


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's direct children, sorted by name. For a file, list only that file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return sorted(
        map(_to_file_entry, fs.listStatus(hadoop_path)), key=lambda entry: entry.name
    )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist.

    Unlike ``list_entries``, this is cheap for large folders.
    """
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    path = fs.makeQualified(path)
    children = getattr(spark._jvm, _FILE_UTIL_CLASS).stat2Paths(fs.listStatus(path))
    # Fetch all paths as one string to avoid a JVM round trip per child.
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(children)
    return sorted(f",{serialized_paths[1:-1]}".split(f",{path.toString()}/")[1:])


def data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the non-empty, non-hidden files that Spark reads at ``path``, sorted by name."""
    if len(names(spark, path)) <= _FILE_COUNT_THRESHOLD:
        entries = list_entries(spark, path)
        if any(e.is_hidden and e.name == posixpath.basename(path) for e in entries):
            raise ValueError(f"Spark cannot read {path} until it is given another name")
        return [e for e in entries if e.size and not (e.is_folder or e.is_hidden)]
    files_df = (
        spark.read.format("binaryFile")
        .load(literal(path))
        .coalesce(get_parallelism(spark))
    )
    metadata_df = files_df.selectExpr(
        "path",
        "_metadata.file_name",
        "false",
        "length",
        "unix_millis(modificationTime)",
    )
    return sorted(
        map(FileEntry._make, metadata_df.collect()), key=lambda entry: entry.name
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the recursive size of ``path`` in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash that changes when a data file at ``paths`` is added, replaced or edited."""
    digest = hashlib.sha256()
    for path in paths:
        for entry in data_files(spark, path):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:16]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if ``target`` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if is_instance_of(spark.sparkContext._gateway, fs, _CHECKSUMMED_CLASS):
        # Skip the checksum sidecar, which would make the file unreadable after an external append.
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def concatenate(spark: SparkSession, parts: list[FileEntry], target: str) -> None:
    """Concatenate ``parts`` into a new file. Each part must be non-empty and may be moved.

    HDFS relinks their blocks, and on a mounted file system tasks copy them in parallel. Other
    stores require a single output stream, which is buffered through the driver.
    """
    if len(parts) == 1:
        rename(spark, parts[0].path, target)
        return
    concat_by_scheme = {"hdfs": _concat_hdfs_parts, "file": _copy_parts}
    concat_by_scheme.get(scheme(spark, target), _stream_parts)(spark, parts, target)


def concatenate_unzipped(
    spark: SparkSession, parts: list[FileEntry], target: str
) -> None:
    """Like ``concatenate``, but decompress ``*.gz`` parts while copying them."""
    concat_parts = _copy_parts if scheme(spark, target) == "file" else _stream_parts
    concat_parts(spark, parts, target, unzip=True)


def read_head(spark: SparkSession, path: str, max_bytes: int = (1 << 31) - 1) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension."""
    with closing(_open(spark, path, unzip=True)) as stream:
        return bytes(stream.readNBytes(max_bytes))


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces ``target`` when the block succeeds.

    ``target`` is unchanged until then, so the block may read it. Its previous contents are never
    deleted: they are backed up to a sibling ``_replaced-<time>`` folder, which Spark's readers skip.
    """
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    work_dir = sibling_path(target, _REPLACED_PREFIX + suffix)
    staging_path = join(work_dir, _STAGED)
    make_folder(spark, work_dir)
    try:
        yield staging_path
    except BaseException:
        _remove_work_folder(spark, work_dir)
        raise
    if not exists(spark, target):
        rename(spark, staging_path, target)
        _remove_work_folder(spark, work_dir)
        return
    backup_path = join(work_dir, _EARLIER, posixpath.basename(target.rstrip("/")))
    make_folder(spark, join(work_dir, _EARLIER))
    rename(spark, target, backup_path)
    try:
        rename(spark, staging_path, target)
    except Exception:
        rename(spark, backup_path, target)
        raise


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder in ``parent``, deleted on exit. Move results out to keep them."""
    work_dir = join(parent, f"_work-{uuid.uuid4().hex}")
    make_folder(spark, work_dir)
    try:
        yield work_dir
    finally:
        _remove_work_folder(spark, work_dir)


def restore_interrupted(spark: SparkSession, folder: str) -> None:
    """Restore the backups left by a run that was killed while publishing."""
    for work_dir in list_entries(spark, folder):
        if not work_dir.is_replaced:
            continue
        if all(
            exists(spark, join(work_dir.path, name)) for name in (_STAGED, _EARLIER)
        ):
            for backup in list_entries(spark, join(work_dir.path, _EARLIER)):
                if not exists(spark, join(folder, backup.name)):
                    rename(spark, backup.path, join(folder, backup.name))


def _concat_hdfs_parts(
    spark: SparkSession, parts: list[FileEntry], target: str
) -> None:
    """Merge parts with HDFS concat, which requires moving them into one folder first."""
    remaining_paths = [
        sibling_path(target, f"_part-{uuid.uuid4().hex}") for _ in parts[1:]
    ]
    for part, path in zip(parts, [target, *remaining_paths], strict=True):
        rename(spark, part.path, path)
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.concat(
        target_path,
        to_java_path_array(
            spark, [resolve_hadoop_path(spark, path)[1] for path in remaining_paths]
        ),
    )
    _require_size(spark, target, sum(part.size for part in parts))


def _copy_parts(
    spark: SparkSession, parts: list[FileEntry], target: str, unzip: bool = False
) -> None:
    write_text(spark, target, "")
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    local_target = fs.makeQualified(hadoop_path).toUri().getPath()

    def open_part(source: str):
        return (gzip.open if unzip and source.endswith(".gz") else open)(source, "rb")

    def get_uncompressed_size(source: str) -> int:
        with open_part(source) as stream:
            return stream.seek(0, os.SEEK_END)

    def copy_part(part: Row) -> None:
        with open_part(part.source) as source, open(local_target, "r+b") as output:
            output.seek(part.offset)
            shutil.copyfileobj(source, output)

    sources = [
        resolve_hadoop_path(spark, part.path)[1].toUri().getPath() for part in parts
    ]
    if unzip:
        sources_rdd = spark.sparkContext.parallelize(
            sources, min(len(sources), get_parallelism(spark))
        )
        sizes = sources_rdd.map(get_uncompressed_size).collect()
    else:
        sizes = [part.size for part in parts]
    part_offsets = zip(sources, accumulate(sizes, initial=0), strict=False)
    create_small_dataframe(spark, part_offsets, "source string, offset bigint").foreach(
        copy_part
    )
    _require_size(spark, target, sum(sizes))


def _stream_parts(
    spark: SparkSession, parts: list[FileEntry], target: str, unzip: bool = False
) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    copy_bytes = getattr(spark._jvm, _IO_UTILS_CLASS).copyBytes
    with closing(fs.create(hadoop_path, False)) as output:
        for part in parts:
            with closing(_open(spark, part.path, unzip)) as source:
                copy_bytes(source, output, _COPY_BUFFER_BYTES)
    if not unzip:
        _require_size(spark, target, sum(part.size for part in parts))


def _require_size(spark: SparkSession, target: str, size: int) -> None:
    if total_bytes(spark, target) != size:
        raise OSError(f"{target} is not on a file system that all executors share")


def _open(spark: SparkSession, path: str, unzip: bool):
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not (unzip and path.endswith(_COMPRESSED_SUFFIXES)):
        return fs.open(hadoop_path)
    codec = getattr(spark._jvm, _CODECS_CLASS)(fs.getConf()).getCodec(hadoop_path)
    return codec.createInputStream(fs.open(hadoop_path))


def _remove_work_folder(spark: SparkSession, work: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, work)
    fs.delete(hadoop_path, True)


def _to_file_entry(status) -> FileEntry:
    path = status.getPath()
    url_name = posixpath.basename(path.toUri().getRawPath())
    return FileEntry(
        path.toString(),
        url_name,
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )
