"""Entry points that run the price and network reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.analytics import (
    affiliations,
    distributions,
    estimates,
    indices,
    jobs,
    markets,
    networks,
    schedules,
)
from rateloom.model.inputs import Inputs
from rateloom.sources.scratch import keeps_only_result, scratch_path


def service_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each service's rate distribution by payer and month."""
    return distributions.service_rate_stats(Inputs(spark, folder).bundle())


def place_of_service_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each service's rates across places of service."""
    return distributions.place_of_service_rates(Inputs(spark, folder).bundle())


def modifier_rate_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median ratio of modified rate to base rate for each payer and modifier."""
    return distributions.modifier_rate_ratios(Inputs(spark, folder).bundle())


def taxonomy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each service's rates across provider taxonomy codes."""
    inputs = Inputs(spark, folder)
    return distributions.taxonomy_rates(inputs.bundle(), inputs.facilities())


def price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the final table's prices per procedure by city, by state and overall."""
    inputs = Inputs(spark, folder)
    return distributions.price_rollup(
        inputs.prices(), inputs.facilities(), inputs.lookup()
    )


def cheapest_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five cheapest providers for each plan, city and named procedure."""
    inputs = Inputs(spark, folder)
    return markets.cheapest_facilities(
        inputs.bundle(), inputs.facilities(), inputs.lookup()
    )


def provider_rate_position(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each provider's rate against other providers in the same city."""
    inputs = Inputs(spark, folder)
    return markets.provider_rate_position(inputs.bundle(), inputs.facilities())


def median_contracted_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median price per payer, service and city, using a wider area if data is sparse."""
    inputs = Inputs(spark, folder)
    return markets.median_contracted_rate(inputs.bundle(), inputs.facilities())


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated providers are among TINs, by city and specialty."""
    inputs = Inputs(spark, folder)
    return markets.market_concentration(inputs.bundle(), inputs.facilities())


def provider_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each TIN's price index, adjusted for service and payer mix."""
    return indices.provider_price_index(Inputs(spark, folder).bundle())


def payer_pair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rates for each pair of payers, matched on TIN and service."""
    return indices.payer_pair_comparison(Inputs(spark, folder).bundle())


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payer's chained index of like-for-like, month-over-month price changes."""
    return indices.chained_price_index(Inputs(spark, folder).bundle())


def network_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the providers shared by each pair of plans."""
    return networks.network_overlap(Inputs(spark, folder).bundle())


def network_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the listed procedures that have no price, for each plan and city it serves."""
    inputs = Inputs(spark, folder)
    return networks.network_gaps(
        inputs.bundle(), inputs.facilities(), inputs.table("code_list")
    )


def network_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the providers that join, leave and return to each plan between publications."""
    return networks.network_churn(Inputs(spark, folder).bundle())


def shared_fee_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Group each payer's TINs by identical fee schedule."""
    return schedules.shared_fee_schedules(Inputs(spark, folder).bundle())


@keeps_only_result
def similar_fee_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of TINs with near-duplicate fee schedules for the same payer."""
    return schedules.similar_fee_schedules(Inputs(spark, folder).bundle())


@keeps_only_result
def health_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Group TINs into health systems based on shared providers."""
    return affiliations.health_systems(Inputs(spark, folder).bundle())


@keeps_only_result
def expand_npi_list(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the NPI list to include all directly or transitively affiliated providers."""
    inputs = Inputs(spark, folder)
    return affiliations.expand_npi_list(inputs.bundle(), inputs.table("npi_list"))


@keeps_only_result
def facility_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster NPIs that represent the same facility."""
    return affiliations.facility_clusters(Inputs(spark, folder).facilities())


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each service's rate quantiles from mergeable monthly sketches."""
    return jobs.summarize_rates(spark, folder, scratch_path(spark, "rate_summaries"))


def approx_network_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of priced providers for each code, per payer and overall."""
    return jobs.summarize_networks(
        spark, folder, scratch_path(spark, "network_summaries")
    )


def estimate_combined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the row count of each payer's combined price table without building it."""
    return estimates.estimate_combined_rows(Inputs(spark, folder).bundle())
