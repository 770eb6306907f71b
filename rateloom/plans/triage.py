"""Validate a folder of downloads against its manifest and select the file to ingest per URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when, xxhash64

from rateloom.model.documents import Documents
from rateloom.model.inputs import Inputs, parse_manifest
from rateloom.operators.joins import lookup_join
from rateloom.quality.publications import (
    summarize_documents,
    find_failed_urls,
    build_inventory,
    publication_gaps,
)
from rateloom.session import map_concurrently, create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header, write_new_csv
from rateloom.sources.document_files import read_document_files
from rateloom.sources.scratch import materialize, materialize_result

_TRIAGE_COLUMNS = (
    "doc_id",
    "url",
    "status",
    "facts.bytes AS body_bytes",
    "facts.sha256 AS body_sha256",
)


def triage_download_folder(
    spark: SparkSession,
    document_folder: str,
    manifest: str,
    output: str,
    *,
    bundle_folder: str | None = None,
) -> DataFrame:
    """Return the ``status``, uncompressed size and SHA-256 of each download in a manifest.

    The manifest is a CSV of ``path``, ``doc_id``, ``url`` and ``fetched_at``. The status is
    ``absent``, ``empty``, ``unreadable``, ``superseded`` (the URL has a later readable download)
    or otherwise ``chosen``. These CSV files are written to the output folder:

    - ``downloads``: the returned rows, plus the file name and a corrupt gzip flag.
    - ``chosen``: a manifest to ingest with ``listed_only``.
    - ``unlisted``: files missing from the manifest.
    - ``document_inventory``, ``urls_to_refetch`` and ``publication_gaps``: quality reports.
      ``publication_gaps`` also takes the publications in ``bundle_folder`` into account.
    """
    raw_manifest_df = read_by_header(spark, manifest)
    manifest_df = materialize(parse_manifest(raw_manifest_df))

    def read_summaries() -> DataFrame:
        chunks = read_document_files(spark, document_folder, suffixes=("",))
        return summarize_documents(Documents.parse(chunks)).withColumnRenamed(
            "doc_id", "file_key"
        )

    summaries = materialize_result(spark, read_summaries)
    attempts = manifest_df.select(
        "doc_id", "url", "fetched_at", "file", struct("*").alias("line")
    )
    attempts = attempts.withColumn("file_key", xxhash64("file"))
    downloads = lookup_join(attempts, summaries, "file_key", "left").fillna(
        {"readable": False}
    )
    triaged_df = materialize(_with_status(downloads))

    filenames = (
        name for name in files.names(spark, document_folder) if name[0] not in "._"
    )
    bundle_file_dfs = (
        [Inputs(spark, bundle_folder).bundle().files()] if bundle_folder else []
    )
    chosen_df = triaged_df.filter("status = 'chosen'").select("line.*")
    reports = {
        "downloads": triaged_df.selectExpr(*_TRIAGE_COLUMNS, "file", "facts.bad_gzip"),
        "chosen": chosen_df.withColumn("fetched_at", col("fetched_at").cast("string")),
        "unlisted": create_small_dataframe(spark, zip(filenames), "file string").join(
            manifest_df, "file", "left_anti"
        ),
        "document_inventory": build_inventory(triaged_df),
        "urls_to_refetch": find_failed_urls(triaged_df),
        "publication_gaps": publication_gaps(triaged_df, *bundle_file_dfs),
    }
    with files.publishing(spark, output) as staging_dir:
        map_concurrently(
            spark,
            lambda name: write_new_csv(reports[name], f"{staging_dir}/{name}.csv"),
            reports,
        )
    return triaged_df.selectExpr(*_TRIAGE_COLUMNS)


def _with_status(downloads: DataFrame) -> DataFrame:
    sort_key = struct("fetched_at", "doc_id", "file")
    latest_per_url = (
        downloads.filter("readable").groupBy("url").agg(F.max(sort_key).alias("latest"))
    )
    status = (
        when(isnull("facts"), "absent")
        .when(expr("facts.bytes = 0 AND NOT facts.bad_gzip"), "empty")
        .when(~col("readable"), "unreadable")
        .when(sort_key < col("latest"), "superseded")
        .otherwise("chosen")
    )
    return lookup_join(downloads, latest_per_url, "url", "left").withColumn(
        "status", status
    )
