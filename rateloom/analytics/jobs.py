"""Jobs that build and store mergeable sketches from input tables and return estimates from them."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.analytics import estimates
from rateloom.model.inputs import Inputs
from rateloom.sources.stored import StoredTable


def summarize_rates(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Store a sketch of each service's prices per month, and return approximate quantiles."""
    bundle = Inputs(spark, folder).bundle()
    return estimates.approx_rate_quantiles(bundle, StoredTable(spark, table))


def summarize_networks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Store a sketch of the priced providers per payer and code, and return approximate counts."""
    bundle = Inputs(spark, folder).bundle()
    return estimates.approx_network_sizes(bundle, StoredTable(spark, table))
