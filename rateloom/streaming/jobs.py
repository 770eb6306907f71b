"""Entry points for the streaming jobs, each taking an input folder and an output folder.

Each job resumes from the checkpoint in its output folder. Without ``every`` it processes the
available data and returns its table's row count; with a trigger interval it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.operators.counts import row_counts
from rateloom.schemas import RATES, REGISTRY_SCHEMA, TIN_RATE_FILE
from rateloom.sources.stored import StoredTable
from rateloom.streaming import documents, facilities, quarantine, rates
from rateloom.streaming.feeds import (
    is_parquet,
    read_csv_feed,
    read_download_feed,
    read_feed,
    run_csv_stream,
)


def stream_document_ingest(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    file_format: str = "parquet",
    manifest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each plan's prices from its latest document as downloads arrive.

    Downloads are rows in Parquet files or, with the ``json`` format, plain or gzipped files
    whose URLs are listed in the CSV ``manifest``.
    """
    downloads = read_download_feed(spark, feed, file_format, manifest)
    return _size(documents.ingest_documents(downloads, Dataset(spark, output), every))


def stream_download_quarantine(
    spark: SparkSession,
    feed: str,
    manifest_folder: str,
    output: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Quarantine bad downloads by URL and mark them resolved when a retry succeeds.

    CSV files with ``path``, ``doc_id``, ``url`` and ``fetched_at`` columns may arrive in the
    manifest folder before or after the files they describe.
    """
    dataset = Dataset(spark, output)
    return _size(
        quarantine.quarantine_downloads(spark, feed, manifest_folder, dataset, every)
    )


def stream_daily_intake(
    spark: SparkSession, feed: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Count incoming downloads, unreadable bodies and repeats per host and day."""
    downloads = read_download_feed(spark, feed)
    return _size(documents.count_daily_intake(downloads, Dataset(spark, output), every))


def stream_rate_alerts(
    spark: SparkSession,
    feed: str,
    bundle_folder: str,
    output: str,
    *,
    file_format: str = "parquet",
    manifest: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag incoming documents whose amounts are outliers relative to a bundle's current prices.

    Downloads are rows in Parquet files or, with the ``json`` format, plain or gzipped files
    whose URLs are listed in the CSV ``manifest``.
    """
    downloads = read_download_feed(spark, feed, file_format, manifest)
    bundle = Inputs(spark, bundle_folder).bundle()
    return _size(
        documents.raise_rate_alerts(downloads, bundle, Dataset(spark, output), every)
    )


def stream_rate_load(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    file_format: str = "parquet",
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming rate file chunks by rate id, keeping the first row by line number."""
    dataset = Dataset(spark, output)
    return _run_streaming_job(
        rates.load_rates, feed, RATES.raw_schema, file_format, dataset, every
    )


def stream_combine_rates(
    spark: SparkSession,
    feed: str,
    bundle_folder: str,
    output: str,
    *,
    file_format: str = "parquet",
    every: str | None = None,
) -> DataFrame:
    """Join incoming link files to a bundle's other tables and append each distinct price once."""
    if is_parquet(file_format, otherwise="csv"):
        links = read_feed(spark, feed, TIN_RATE_FILE.raw_schema)
    else:
        links = read_csv_feed(spark, feed, TIN_RATE_FILE.fields)
    bundle = Inputs(spark, bundle_folder).bundle()
    return _size(rates.combine_links(links, bundle, Dataset(spark, output), every))


def stream_facility_upsert(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    file_format: str = "parquet",
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each provider as registry files arrive."""
    dataset = Dataset(spark, output)
    return _run_streaming_job(
        facilities.upsert_directory, feed, REGISTRY_SCHEMA, file_format, dataset, every
    )


def _run_streaming_job(
    job: Callable[..., StoredTable],
    feed: str,
    schema: StructType,
    file_format: str,
    output: Dataset,
    every: str | None,
) -> DataFrame:
    if is_parquet(file_format, otherwise="csv"):
        return _size(job(read_feed(output.spark, feed, schema), output, every))
    return _size(run_csv_stream(feed, schema, job, output, every))


def _size(table: StoredTable) -> DataFrame:
    return row_counts({table.path: table.read()})
