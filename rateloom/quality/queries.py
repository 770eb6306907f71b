"""Entry points that run each data quality report on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.model.inputs import Inputs
from rateloom.quality import codes, coverage, keys, providers, publications, rates
from rateloom.sources.scratch import scratch_path


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bundle row that a strict load would reject, with the invalid field."""
    return keys.quarantine_rejected_rows(
        spark, folder, scratch_path(spark, "quarantine")
    )


def conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs whose rows have conflicting values."""
    return keys.conflicting_ids(Inputs(spark, folder).raw_bundle())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, orphaned references and unreferenced target rows for the six foreign keys."""
    return keys.orphan_references(Inputs(spark, folder).bundle())


def npi_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each NPI parses, has ten digits and has a valid check digit."""
    inputs = Inputs(spark, folder)
    return providers.npi_validation(inputs.tables("npi_tin", "facilities", "npi_list"))


def unmatched_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return priced providers with missing or duplicate registry records."""
    inputs = Inputs(spark, folder)
    return providers.unmatched_providers(inputs.bundle(), inputs.facilities())


def tin_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Rank TINs by the number of price rows they produce."""
    return providers.tin_fanout(Inputs(spark, folder).bundle())


def tin_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return TIN IDs that share a tax number."""
    return providers.tin_aliases(Inputs(spark, folder).bundle())


def listed_provider_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each listed provider reaches the final table, and if not, why."""
    inputs = Inputs(spark, folder)
    return coverage.listed_provider_coverage(
        inputs.bundle(), inputs.facilities(), inputs.lookup(), inputs.table("npi_list")
    )


def listed_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each listed billing code reaches the final table, and if not, why."""
    inputs = Inputs(spark, folder)
    code_list = inputs.table("code_list")
    return coverage.listed_code_coverage(inputs.bundle(), inputs.lookup(), code_list)


def unnamed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing codes whose prices are dropped because they have no procedure name."""
    inputs = Inputs(spark, folder)
    return codes.unnamed_codes(inputs.bundle(), inputs.lookup())


def code_system_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing codes that are priced in multiple code systems."""
    inputs = Inputs(spark, folder)
    return codes.code_system_collisions(inputs.bundle(), inputs.lookup())


def document_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report which downloads are readable, what they contain and which are duplicates."""
    return publications.document_inventory(
        Inputs(spark, folder).table("rate_documents")
    )


def urls_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return URLs with no readable download."""
    return publications.urls_to_refetch(Inputs(spark, folder).table("rate_documents"))


def file_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each published file is usable."""
    return publications.file_scorecard(Inputs(spark, folder).bundle())


def publication_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month ranges in which a plan has no publication."""
    inputs = Inputs(spark, folder)
    return publications.publication_gaps(
        inputs.bundle().files(), inputs.documents().readable()
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of each file's offers for manual checks against the source."""
    return publications.audit_sample(Inputs(spark, folder).bundle())


def conflicting_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases where one file has multiple rates for the same provider and service."""
    return rates.conflicting_rates(Inputs(spark, folder).bundle())


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates that are far from the median for their service."""
    return rates.rate_outliers(Inputs(spark, folder).bundle())


def off_specialty_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report priced procedures that a provider probably never performs."""
    inputs = Inputs(spark, folder)
    return rates.off_specialty_rates(inputs.bundle(), inputs.facilities())


def frequent_rate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's most frequent rates, such as placeholders and flat defaults."""
    return rates.frequent_rate_values(Inputs(spark, folder).bundle())
