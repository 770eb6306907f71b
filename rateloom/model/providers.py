"""Provider registry lookups: name, location and specialty by NPI."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, substring

from rateloom.functions.values import to_day, to_npi
from rateloom.model.bundle import Bundle
from rateloom.operators.columns import normalize_missing, require_columns
from rateloom.operators.dedupe import first_per_key, mode_per_key
from rateloom.operators.joins import lookup_join
from rateloom.schemas import LINE_NO, MARKET_KEY, TAXONOMY_COLUMNS
from rateloom.sources.scratch import materialize

SPECIALTY_LENGTH = 3


def with_npi(df: DataFrame) -> DataFrame:
    """Cast ``npi`` to an integer, dropping rows where it is not a whole number."""
    require_columns(df, ["npi"], "the table")
    return df.withColumn("npi", to_npi("string(npi)")).filter("npi IS NOT NULL")


def registry_records(facilities: DataFrame) -> DataFrame:
    """Return registry rows that have an NPI, with missing values normalized to null."""
    return normalize_missing(with_npi(facilities))


def current_records(facilities: DataFrame) -> DataFrame:
    """Return the latest record per NPI by ``last_update_date``, then by highest line number."""
    latest_first = [to_day("last_update_date").desc_nulls_last(), desc(LINE_NO)]
    return first_per_key(registry_records(facilities), "npi", latest_first)


def provider_directory(facilities: DataFrame) -> DataFrame:
    """Return the current name, market and ``specialty`` for each NPI."""
    specialty = substring(TAXONOMY_COLUMNS[0], 1, SPECIALTY_LENGTH).alias("specialty")
    return current_records(facilities).select(
        "npi", "facility_name", *MARKET_KEY, specialty
    )


def located_providers(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Join TIN-NPI pairs to the provider directory, keeping only NPIs that have a market."""
    providers_with_market = provider_directory(facilities).dropna(subset=MARKET_KEY)
    return lookup_join(bundle.tin_npis(), providers_with_market, "npi")


def tin_specialties(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Return the most common specialty among each TIN's NPIs, breaking ties by lowest value."""
    providers = lookup_join(bundle.tin_npis(), provider_directory(facilities), "npi")
    return materialize(mode_per_key(providers, "tin_id", "specialty"))


def listed_npis(npi_list: DataFrame) -> DataFrame:
    """Return the distinct NPIs in a provider list."""
    return with_npi(npi_list).select("npi").distinct()


def keep_listed_npis(df: DataFrame, npi_list: DataFrame) -> DataFrame:
    """Keep rows whose integer ``npi`` is in ``npi_list``."""
    return lookup_join(df, listed_npis(npi_list), "npi", "left_semi")
