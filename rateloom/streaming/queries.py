"""Streaming jobs that run to completion on a folder of Parquet tables and write to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.streaming import documents, facilities, rates
from rateloom.streaming.feeds import read_feed


def stream_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest rate documents and return each plan's price ranges from its latest publication."""
    downloads = _read_input_stream(spark, folder, "rate_documents")
    return documents.ingest_documents(downloads, Dataset.in_scratch(spark)).read()


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Count downloads, unreadable bodies and duplicate downloads per host and day."""
    downloads = _read_input_stream(spark, folder, "rate_documents")
    return documents.count_daily_intake(downloads, Dataset.in_scratch(spark)).read()


def stream_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document's amounts against the prices already loaded and return the results."""
    downloads = _read_input_stream(spark, folder, "rate_documents")
    bundle = Inputs(spark, folder).bundle()
    return documents.raise_rate_alerts(
        downloads, bundle, Dataset.in_scratch(spark)
    ).read()


def stream_rate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and deduplicate rates, keeping the first row for each rate id."""
    return rates.load_rates(
        _read_input_stream(spark, folder, "rates"), Dataset.in_scratch(spark)
    ).read()


def stream_combine_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Append distinct prices as their links arrive and return the combined table."""
    links = _read_input_stream(spark, folder, "tin_rate_file")
    bundle = Inputs(spark, folder).bundle()
    return rates.combine_links(links, bundle, Dataset.in_scratch(spark)).read()


def stream_facility_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert facilities and return one current, cleaned record per provider."""
    registry = _read_input_stream(spark, folder, "facilities")
    return facilities.upsert_directory(registry, Dataset.in_scratch(spark)).read()


def _read_input_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return read_feed(spark, inputs.parquet_path(name), inputs.table(name).schema)
