"""Reports on conflicting or anomalous published rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    sort_array,
    when,
)

from rateloom.model.bundle import Bundle
from rateloom.model.providers import tin_specialties
from rateloom.model.rates import outlier_direction, service_medians
from rateloom.operators.counts import total
from rateloom.operators.dedupe import first_per_key
from rateloom.operators.joins import lookup_join
from rateloom.schemas import CODE_KEY, SERVICE_KEY
from rateloom.sources.scratch import materialize


def conflicting_rates(bundle: Bundle) -> DataFrame:
    """Find cases where a file has multiple rates for one TIN, service and set of service codes."""
    grouped_offers = bundle.base_offers(repeats=True).groupBy(
        "file_id", "tin_id", *SERVICE_KEY, "service_code"
    )
    rate_stats = grouped_offers.agg(
        count_distinct("rate").alias("rate_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    spread = expr("double(max_rate) / double(min_rate)")
    return rate_stats.filter("rate_count > 1").withColumn("spread", spread)


def rate_outliers(bundle: Bundle, factor: int = 10) -> DataFrame:
    """Return rates that are more than ``factor`` times above or below their service's median."""
    group_keys = ("payer", "tin_id", *SERVICE_KEY, "rate")
    observations = materialize(
        bundle.base_offers().groupBy(*group_keys).agg(count("*").alias("offer_count"))
    )
    rates_with_median = lookup_join(
        observations, service_medians(observations), SERVICE_KEY
    )
    flagged_df = rates_with_median.withColumn("direction", outlier_direction(factor))
    return flagged_df.filter("direction IS NOT NULL").select(
        *group_keys, "median_rate", "direction", "offer_count"
    )


def off_specialty_rates(
    bundle: Bundle, facilities: DataFrame, factor: int = 5
) -> DataFrame:
    """Return each TIN's priced codes that are rare for its specialty.

    A code is off-specialty if it is more than ``factor`` times as prevalent in another specialty.
    """
    codes = bundle.offer_counts(*CODE_KEY, base_only=True)
    codes = materialize(
        lookup_join(codes, tin_specialties(bundle, facilities), "tin_id")
    )
    specialty_sizes = codes.groupBy("specialty").agg(
        count_distinct("tin_id").alias("tins")
    )
    code_tin_counts = codes.groupBy("specialty", *CODE_KEY).agg(
        count("*").alias("holders")
    )
    prevalence = lookup_join(code_tin_counts, specialty_sizes, "specialty")
    # 25 decimal places distinguish any two ratios when there are fewer than 10^12 TINs.
    prevalence_desc = expr("cast(holders AS decimal(38, 25)) / tins").desc()
    max_prevalence = first_per_key(prevalence, CODE_KEY, [prevalence_desc]).selectExpr(
        *CODE_KEY, "holders AS top_holders", "tins AS top_tins"
    )
    off_specialty_flags = lookup_join(prevalence, max_prevalence, CODE_KEY).selectExpr(
        "specialty",
        *CODE_KEY,
        f"{factor} * holders * top_tins < top_holders * tins AS is_off",
    )
    off_specialty_code = when(col("is_off"), concat_ws("|", *CODE_KEY))
    flagged_df = lookup_join(
        codes, materialize(off_specialty_flags), ["specialty", *CODE_KEY]
    )
    return flagged_df.groupBy("tin_id", "specialty").agg(
        count("*").alias("code_count"),
        sort_array(collect_list(off_specialty_code)).alias("off_codes"),
        total(when(col("is_off"), col("offer_count"))).alias("off_offer_count"),
    )


def frequent_rate_values(bundle: Bundle, one_in_n: int = 500) -> DataFrame:
    """Return rates that make up at least ``1 / one_in_n`` of a payer's offers, counted exactly."""
    offers = bundle.offers().selectExpr("payer", "negotiated_rate AS rate").dropna()
    rate_counts = materialize(
        offers.groupBy("payer", "rate").agg(count("*").alias("count_estimate"))
    )
    payer_totals = rate_counts.groupBy("payer").agg(
        F.sum("count_estimate").alias("offer_count")
    )
    is_frequent = f"count_estimate * {one_in_n} >= offer_count"
    frequent_rates = lookup_join(
        rate_counts, materialize(payer_totals), "payer"
    ).filter(is_frequent)
    return frequent_rates.select("payer", "rate", "offer_count", "count_estimate")
