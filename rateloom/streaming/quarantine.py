"""Maintain a quarantine table of bad downloads from streams of files and their manifests.

A file and its manifest row can arrive in either order, with any delay. Both are therefore tracked,
and each micro-batch recomputes the entries for only the URLs it affects.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from rateloom.model.dataset import Dataset
from rateloom.model.documents import parse_body
from rateloom.model.inputs import parse_manifest
from rateloom.operators.columns import union_all
from rateloom.operators.joins import lookup_join
from rateloom.operators.ranking import with_running_totals
from rateloom.session import create_small_dataframe
from rateloom.sources.csv_files import read_by_position, read_header
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable
from rateloom.streaming.feeds import (
    foreach_batch,
    read_download_feed,
    read_file_names,
    run,
)

_QUARANTINE_SCHEMA = (
    "doc_id bigint, url string, fault string, attempt_no bigint, resolved_by bigint"
)
_MANIFEST_SCHEMA = "file string, doc_id bigint, url string, fetched_at timestamp_ntz"
_FILE_STATE_SCHEMA = "file string, state string"


def quarantine_downloads(
    spark: SparkSession,
    document_folder: str,
    manifest_folder: str,
    output: Dataset,
    every: str | None = None,
) -> StoredTable:
    """Maintain one quarantine entry for each download whose file is ``empty`` or ``unreadable``.

    Downloads of a URL are ordered by ``fetched_at``, then ``doc_id``. ``attempt_no`` is the
    entry's position in that order, and ``resolved_by`` is the next readable download, if any.
    """
    quarantine, manifest, file_states = map(
        output.table, ("bad_downloads", "manifest", "checked_files")
    )
    for table, schema in (
        (quarantine, _QUARANTINE_SCHEMA),
        (manifest, _MANIFEST_SCHEMA),
        (file_states, _FILE_STATE_SCHEMA),
    ):
        table.create(schema)
    downloads = read_download_feed(spark, document_folder, "json")
    manifest_paths = read_file_names(spark, manifest_folder).toDF("manifest")

    def update_quarantine(batch: DataFrame, tag: str) -> None:
        # Discard the body's content, keeping only whether it can be parsed.
        batch = materialize(
            batch.withColumn("body", when(isnotnull(parse_body("body")), ""))
        )
        chunks = downloads.unpack(batch.filter("manifest IS NULL").drop("manifest"))
        file_states.append(
            _classify_files(chunks).join(file_states.read(), "file", "left_anti"), tag
        )
        manifest.append(_read_manifests(batch.select("manifest").dropna()), tag)

        manifest_rows = manifest.read()
        matched = lookup_join(
            manifest_rows, file_states.read_tagged(tag), "file", "left_semi"
        )
        urls = materialize(
            matched.unionByName(manifest.read_tagged(tag)).select("url").distinct()
        )
        attempts = lookup_join(manifest_rows, urls, "url", "left_semi").distinct()
        quarantine.upsert(
            _build_quarantine_entries(
                lookup_join(attempts, file_states.read(), "file", "left")
            ),
            urls,
            tag,
        )
        for table in (quarantine, manifest, file_states):
            table.compact()

    combined_stream = downloads.stream.unionByName(
        manifest_paths, allowMissingColumns=True
    )
    run(
        {"bad_downloads": foreach_batch(combined_stream, update_quarantine)},
        output,
        every,
    )
    return quarantine


def _classify_files(chunks: DataFrame) -> DataFrame:
    state = """CASE WHEN bool_and(body IS NOT NULL) THEN 'readable'
        WHEN bool_or(facts.bytes = 0 AND NOT facts.bad_gzip) THEN 'empty' ELSE 'unreadable' END"""
    return chunks.groupBy(col("filename").alias("file")).agg(expr(state).alias("state"))


def _read_manifests(manifest_paths: DataFrame) -> DataFrame:
    """Read the manifest files listed in a batch. Files with the same header are read together."""
    spark = manifest_paths.sparkSession
    by_header = defaultdict(list)
    for (path,) in manifest_paths.collect():
        by_header[tuple(read_header(spark, path))].append(path)
    empty_df = create_small_dataframe(spark, [], _MANIFEST_SCHEMA)
    dfs = (
        read_by_position(spark, paths, header)
        for header, paths in by_header.items()
        if header
    )
    return union_all(
        [empty_df, *(parse_manifest(df).select(empty_df.columns) for df in dfs)]
    )


def _build_quarantine_entries(attempts: DataFrame) -> DataFrame:
    """Match each failed attempt to the next success by joining on URL and prior success count."""
    is_readable = expr("state <=> 'readable'")
    increments = {"attempts": lit(1), "successes": is_readable.cast("int")}
    ranked = with_running_totals(
        attempts, ["url"], ["fetched_at", "doc_id"], increments
    )
    join_key = ["url", "successes_before"]
    successes = ranked.filter(is_readable).select(
        *join_key, col("doc_id").alias("resolved_by")
    )
    return lookup_join(
        ranked.filter("state != 'readable'"), successes, join_key, "left"
    ).selectExpr(
        "doc_id",
        "url",
        "state AS fault",
        "attempts_through AS attempt_no",
        "resolved_by",
    )
