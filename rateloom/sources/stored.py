"""Persistent Parquet tables that remain readable if a job is interrupted at any point."""

import json
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from rateloom.operators.joins import lookup_join
from rateloom.session import map_concurrently
from rateloom.sources import files
from rateloom.sources.scratch import scratch_path

_WRITE_NO, BUCKET_NO = "write_no", "bucket_no"


class BucketSpec(NamedTuple):
    """Hash partitioning of rows by ``column`` into ``count`` bucket subfolders."""

    column: str
    count: int

    def number(self) -> Column:
        return pmod(F.hash(self.column), lit(self.count)).alias(BUCKET_NO)


class _Commit(NamedTuple):
    """A committed write. It supersedes earlier commits from version ``since`` onward."""

    since: int
    number: int
    kind: str
    tag: str
    marker: str


class _Layout(NamedTuple):
    schema: StructType
    key: list[str]
    buckets: BucketSpec | None


class StoredTable:
    """A table that stores each write in a numbered subfolder and commits it with a marker file.

    Readers see only committed writes, so a failed write has no effect, and no write modifies the
    files of an earlier one. A write may carry a ``tag``, such as a micro-batch id. A second write
    with the same tag is skipped, making reruns idempotent. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Return a new temporary table that does not outlive the application."""
        return cls(spark, scratch_path(spark, prefix))

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self._writes())

    def tags(self) -> list[str]:
        """Return the tags of committed writes, oldest first."""
        return [commit.tag for commit in self._writes() if commit.tag]

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            version = self._take_number()
            self._mark(f"{version:08d}.create", "", _Layout(schema, [], None))

    def replace(
        self, rows: DataFrame, tag: str = "", *, buckets: BucketSpec | None = None
    ) -> None:
        """Overwrite the table with ``rows``. Later appends and upserts use the same ``buckets``.

        Rows that already include the ``buckets.number()`` column are written without a shuffle.
        Otherwise they are shuffled by bucket first.
        """
        self._stage("replace", tag, {"rows": rows}, buckets)()

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows, matching columns by name."""
        self.stage_append(rows, tag)()

    def stage_append(self, rows: DataFrame, tag: str = "") -> Callable[[], None]:
        """Write the data files for an ``append`` and return a function that commits them."""
        rows, buckets = self._conformed(rows)
        return self._stage("append", tag, {"rows": rows}, buckets)

    def upsert(self, rows: DataFrame, keys: DataFrame, tag: str = "") -> None:
        """Replace all stored rows whose key is in ``keys`` with ``rows``.

        Only the delta is written. A key with no new rows is deleted.
        """
        rows, buckets = self._conformed(rows)
        self._stage("upsert", tag, {"rows": rows, "keys": keys}, buckets)()

    def compact(self, max_writes: int = 16) -> None:
        """Compact the latest commits into one if a read would merge more than ``max_writes``.

        An earlier commit is skipped while it is larger than all later ones combined, so small
        changes do not trigger a rewrite of a large table.
        """
        commits = [commit for commit in self._live_writes() if commit.kind != "create"]
        if len(commits) <= max_writes:
            return
        sizes = [
            files.total_bytes(self.spark, self._folder("rows", c.number))
            for c in commits
        ]
        candidates = (
            i for i in range(max_writes - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start_index = next(candidates, max_writes - 1)
        to_compact = commits[start_index:]
        layout = self._layout(commits[-1])
        rows = self._combined(to_compact, layout).to(layout.schema)
        keys = self._keys(to_compact, layout) if start_index else None
        parts = {"rows": rows} | (
            {} if keys is None else {"keys": keys.drop("_latest")}
        )
        kind = "append" if keys is None else "upsert"
        self._stage(kind, "", parts, layout.buckets, since=to_compact[0].number)()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        If ``near`` is given, a bucketed table is pruned to the buckets that those rows hash to.
        """
        commits = self._live_writes()
        layout = self._layout(commits[-1])
        rows = self._combined(commits, layout)
        if near is not None and layout.buckets:
            bucket_rows = near.select(layout.buckets.number()).distinct().collect()
            rows = rows.filter(
                col(BUCKET_NO).isin([bucket_no for (bucket_no,) in bucket_rows])
            )
        return rows.to(layout.schema)

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        (commit,) = (commit for commit in self._writes() if commit.tag == tag)
        layout = self._layout(commit)
        return self._combined([commit], layout).to(layout.schema)

    def unread_folders(self) -> list[str]:
        """List the unreferenced folders left by failed or superseded writes."""
        if not self.exists():
            return []
        live_folders = {
            f"{_WRITE_NO}={commit.number}" for commit in self._live_writes()
        }
        return [
            files.join(self.path, part, name)
            for part in ("rows", "keys")
            for name in files.names(self.spark, files.join(self.path, part))
            if name not in live_folders
        ]

    def _combined(self, commits: list[_Commit], layout: _Layout) -> DataFrame:
        rows = self._scan("rows", commits, layout.schema, layout.buckets)
        data_commits = [commit for commit in commits if commit.kind != "create"]
        if not data_commits:
            # An explicitly empty relation lets the optimizer eliminate joins with the table.
            return rows.limit(0)
        upserted_keys = self._keys(data_commits[1:], layout)
        if upserted_keys is None:
            return rows
        rows = lookup_join(
            rows, upserted_keys, upserted_keys.drop("_latest").columns, "left"
        )
        return rows.filter(f"_latest IS NULL OR _latest <= {_WRITE_NO}")

    def _keys(self, commits: list[_Commit], layout: _Layout) -> DataFrame | None:
        """Return each upserted key with its ``_latest`` version, or None without any upserts."""
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        if not upserts:
            return None
        key = self._layout(upserts[-1]).key
        keys = self._scan(
            "keys", upserts, StructType([layout.schema[name] for name in key]), None
        )
        return keys.groupBy(key).agg(F.max(_WRITE_NO).alias("_latest"))

    def _stage(
        self,
        kind: str,
        tag: str,
        parts: dict[str, DataFrame],
        buckets: BucketSpec | None,
        since: int | None = None,
    ) -> Callable[[], None]:
        if tag and tag in self.tags():
            return lambda: None
        version = self._take_number()

        def write_part(part: str) -> None:
            writer = parts[part].write
            if buckets and part == "rows":
                bucketed = parts[part]
                if BUCKET_NO not in bucketed.columns:
                    bucketed = bucketed.select("*", buckets.number()).hint(
                        "rebalance", BUCKET_NO
                    )
                writer = bucketed.write.partitionBy(BUCKET_NO)
            writer.mode("append").parquet(
                self._folder(part, version), compression="zstd"
            )

        map_concurrently(self.spark, write_part, parts)
        key = parts["keys"].columns if "keys" in parts else []
        version_range = (
            f"{version:08d}" if since is None else f"{version:08d}-since-{since}"
        )
        data = parts["rows"].drop(BUCKET_NO) if buckets else parts["rows"]
        layout = _Layout(data.schema, key, buckets)
        return partial(self._mark, f"{version_range}.{kind}", tag, layout)

    def _mark(self, name: str, tag: str, layout: _Layout) -> None:
        temp_path = files.join(self.path, "markers", f"_{uuid.uuid4().hex}")
        metadata = layout._asdict() | {"schema": layout.schema.toNullable().jsonValue()}
        files.write_text(self.spark, temp_path, json.dumps(metadata))
        marker_path = files.sibling_path(
            temp_path, f"{name}.{quote(tag, safe='')}.json"
        )
        files.rename(self.spark, temp_path, marker_path)

    def _conformed(self, rows: DataFrame) -> tuple[DataFrame, BucketSpec | None]:
        commits = self._writes()
        if not commits:
            return rows, None
        schema, _, buckets = self._layout(commits[-1])
        if mismatched := sorted(set(rows.columns) ^ set(schema.names)):
            raise ValueError(
                f"columns differ from those of {self.path}: {', '.join(mismatched)}"
            )
        return rows.to(schema), buckets

    def _writes(self) -> list[_Commit]:
        folder = files.join(self.path, "markers")
        commits = []
        for name in files.names(self.spark, folder):
            if not name.startswith("_"):
                version_range, kind, tag = name.removesuffix(".json").split(".", 2)
                version, _, since = version_range.partition("-since-")
                since = 0 if kind == "replace" else int(since or version)
                marker_path = files.join(folder, name)
                commits.append(
                    _Commit(since, int(version), kind, unquote(tag), marker_path)
                )
        return commits

    def _live_writes(self) -> list[_Commit]:
        live_commits = []
        for commit in self._writes():
            while live_commits and live_commits[-1].number >= commit.since:
                live_commits.pop()
            live_commits.append(commit)
        if not live_commits:
            raise FileNotFoundError(f"no stored table at {self.path}")
        return live_commits

    def _take_number(self) -> int:
        """Reserve the next version by creating its folder, so it is not reused after a failure."""
        existing = files.names(self.spark, files.join(self.path, "rows"))
        version = max((int(name.partition("=")[2]) for name in existing), default=0) + 1
        files.make_folder(self.spark, self._folder("rows", version))
        return version

    def _folder(self, part: str, version: int) -> str:
        return files.join(self.path, part, f"{_WRITE_NO}={version}")

    def _layout(self, commit: _Commit) -> _Layout:
        metadata = json.loads(files.read_head(self.spark, commit.marker))
        buckets = BucketSpec(*metadata["buckets"]) if metadata.get("buckets") else None
        return _Layout(
            StructType.fromJson(metadata["schema"]), metadata["key"], buckets
        )

    def _scan(
        self,
        part: str,
        commits: list[_Commit],
        schema: StructType,
        buckets: BucketSpec | None,
    ) -> DataFrame:
        schema = StructType(list(schema)).add(_WRITE_NO, "integer")
        reader = self.spark.read.schema(
            schema.add(BUCKET_NO, "integer") if buckets else schema
        )
        folders = (
            files.literal(self._folder(part, commit.number)) for commit in commits
        )
        return reader.option("basePath", files.join(self.path, part)).parquet(*folders)
