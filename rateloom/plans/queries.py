"""Batch jobs and audits that read a folder of input tables and write to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.plans import (
    current_rates,
    export,
    extend,
    history,
    publish,
    replay,
    subsets,
)
from rateloom.schemas import BUNDLE_TABLES
from rateloom.sources import files
from rateloom.sources.csv_records import read_records
from rateloom.sources.scratch import scratch_path, scratch_scope
from rateloom.sources.stored import StoredTable


def final_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build the application's final price table directly from the inputs."""
    return Inputs(spark, folder).final_prices().rows()


def export_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bundle's items as JSON documents."""
    return export.export_rate_documents(spark, folder, scratch_path(spark, "documents"))


def filter_bundle_by_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the bundle by the code and NPI lists, and return input and output row counts."""
    inputs = Inputs(spark, folder)
    filter_lists = inputs.table("code_list"), inputs.table("npi_list")
    return subsets.write_filtered_bundle(
        inputs.raw_bundle(), *filter_lists, scratch_path(spark, "bundle")
    )


def select_facility_npis(spark: SparkSession, folder: str) -> DataFrame:
    """Select the providers whose current record has a market and a facility taxonomy code."""
    inputs = Inputs(spark, folder)
    return subsets.write_facility_selection(
        inputs.facilities(), scratch_path(spark, "selection")
    )


def export_plan_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the final table as one dataset per plan and month, and return the manifest."""
    return publish.export_plan_datasets(spark, folder, scratch_path(spark, "plans"))


def provider_price_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one nested document per provider, with its procedures and price ranges."""
    inputs = Inputs(spark, folder)
    documents = publish.build_provider_documents(
        inputs.bundle(), inputs.facilities(), inputs.lookup()
    )
    return publish.write_json_lines(documents, scratch_path(spark, "providers"))


def upsert_current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every month's publications and return the current rates."""
    dataset = Dataset.in_scratch(spark)
    current_rates.upsert_current_rates(spark, folder, dataset.path)
    return dataset.table(current_rates.CURRENT_RATES).read()


def monthly_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rate that a plan added, removed, raised or lowered."""
    return history.rate_changes(Inputs(spark, folder).bundle())


def expired_rate_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rates that were unchanged, raised, lowered or withdrawn after expiration."""
    return history.expired_rate_outcomes(Inputs(spark, folder).bundle())
