"""Service rate distributions by month, place of service, modifier, taxonomy and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from rateloom.functions.text import from_json_list
from rateloom.model.bundle import Bundle, is_comparable, is_dollar_amount
from rateloom.model.prices import Prices, keep_named_unmodified
from rateloom.model.procedures import with_procedure_name
from rateloom.model.providers import current_records, registry_records, with_npi
from rateloom.model.rates import lowest_rates, provider_rates
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import median, quantile, sorted_groups
from rateloom.schemas import MARKET_KEY, SERVICE_KEY, TAXONOMY_COLUMNS
from rateloom.sources.scratch import materialize


def service_rate_stats(bundle: Bundle) -> DataFrame:
    """Compute min, max, mean and quartile rates by month, payer and service.

    Rates are deduplicated per TIN.
    """
    group_key = ("month", "payer", *SERVICE_KEY)
    per_tin = bundle.base_offers(repeats=True).groupBy("tin_id", *group_key)
    rate_sets = per_tin.agg(collect_set("rate").alias("rates"))
    # Count each TIN at its first rate. A distinct count would buffer every aggregate per TIN.
    rates = rate_sets.select(*group_key, posexplode("rates").alias("place", "rate"))
    return sorted_groups(rates, group_key, "rate").agg(
        count("*").alias("value_count"),
        expr("count_if(place = 0) AS tin_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        expr("avg(double(rate)) AS mean_rate"),
        quantile("rate", 0.25).alias("p25"),
        median("rate").alias("median_rate"),
        quantile("rate", 0.75).alias("p75"),
    )


def place_of_service_rates(bundle: Bundle) -> DataFrame:
    """Aggregate current rates by service and by each place of service in ``service_code``.

    Null or empty lists map to ``unspecified``, and unparseable values map to ``unreadable``.
    """
    places = coalesce(from_json_list("service_code"), lit(["unreadable"]))
    metadata = bundle.rate_metadata.withColumn(
        "places", when(isnotnull("service_code"), places)
    )
    offers = (
        bundle.with_tables(rate_metadata=metadata).current().base_offers(repeats=True)
    )
    place = explode_outer("places").alias("place")
    exploded_offers = offers.select(*SERVICE_KEY, "payer", "tin_id", "rate", place)
    rates = (
        exploded_offers.fillna({"place": "unspecified"})
        .distinct()
        .drop("payer", "tin_id")
    )
    return sorted_groups(rates, [*SERVICE_KEY, "place"], "rate").agg(
        *_rate_aggregates()
    )


def modifier_rate_ratios(bundle: Bundle) -> DataFrame:
    """Compute the median ratio of modified rate to base rate for each payer and modifier.

    Each ratio compares the lowest modified and base rates for the same file, TIN and service.
    """
    group_key = ("payer", "billing_code_modifier")
    join_key = ("file_id", "tin_id", *SERVICE_KEY)
    offers = bundle.offers(repeats=True).filter(is_comparable())
    offers = offers.withColumn("rate", col("negotiated_rate").cast("double"))
    min_rates = materialize(lowest_rates(offers, *group_key, "file_id", "tin_id"))
    base_rates = min_rates.filter("billing_code_modifier IS NULL").selectExpr(
        *join_key, "rate AS base_rate"
    )
    pairs = lookup_join(
        min_rates.filter("billing_code_modifier IS NOT NULL"),
        base_rates,
        join_key,
        "left",
    )
    ratios = pairs.groupBy(*group_key, expr("rate / base_rate AS ratio")).agg(
        count("base_rate").alias("paired"),
        count_if(isnull("base_rate")).alias("unpaired"),
    )
    return sorted_groups(ratios, group_key, "ratio", weight="paired").agg(
        F.sum("paired").alias("pair_count"),
        F.sum("unpaired").alias("unpaired_count"),
        median("ratio").alias("median_ratio"),
    )


def taxonomy_rates(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Aggregate current rates by service and taxonomy. Providers count under all their codes."""
    prices = provider_rates(
        bundle.current().base_offers(repeats=True), bundle.tin_npis(), "payer"
    )
    codes = array_distinct(array_compact(array(*TAXONOMY_COLUMNS)))
    taxonomies = current_records(facilities).select("npi", codes.alias("codes"))
    enriched_prices = lookup_join(prices, taxonomies, "npi")
    rates = enriched_prices.select(
        explode("codes").alias("taxonomy_code"), *SERVICE_KEY, "npi", "rate"
    )
    return sorted_groups(rates, ["taxonomy_code", *SERVICE_KEY], "rate").agg(
        count_distinct("npi").alias("provider_count"), *_rate_aggregates()
    )


def price_rollup(prices: Prices, facilities: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up the final table's dollar prices per billing code by city, by state and overall.

    Prices, providers and the registry are pre-aggregated, so the joins never build the final table.
    """
    procedure_key = ("billing_code", "procedure_name")
    filtered_lines = keep_named_unmodified(with_procedure_name(prices.lines, lookup))
    cohort_stats = (
        filtered_lines.filter(is_dollar_amount())
        .groupBy("cohort", *procedure_key)
        .agg(
            count("*").alias("lines"),
            F.min("negotiated_rate").alias("low"),
            F.max("negotiated_rate").alias("high"),
            F.sum("negotiated_rate").cast("double").alias("amount"),
        )
    )
    providers = with_npi(prices.providers).select("cohort", "npi")
    npi_stats = (
        fanout_join(cohort_stats, providers, "cohort")
        .groupBy("npi", *procedure_key)
        .agg(
            F.sum("lines").alias("lines"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("amount").alias("amount"),
        )
    )
    npi_area_stats = fanout_join(
        npi_stats, _provider_areas(providers, facilities), "npi"
    )
    return npi_area_stats.groupBy(
        "billing_code", "area_level", *MARKET_KEY, "procedure_name"
    ).agg(
        expr("sum(lines * records) AS row_count"),
        count("*").alias("provider_count"),
        F.min("low").alias("min_rate"),
        F.max("high").alias("max_rate"),
        expr("sum(amount * records) / sum(lines * records) AS mean_rate"),
    )


def _provider_areas(providers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count each NPI's registry ``records`` by city, by state and overall.

    An NPI missing from the registry counts as one record with a null state and city.
    """
    location_counts = registry_records(facilities).groupBy("npi", *MARKET_KEY).count()
    location_counts = (
        providers.select("npi").distinct().join(location_counts, "npi", "left")
    )
    grouping_sets = [["npi", *MARKET_KEY], ["npi", "state"], ["npi"]]
    return location_counts.groupingSets(grouping_sets, "npi", *MARKET_KEY).agg(
        expr(
            "elt(1 + grouping(city) + grouping(state), 'city', 'state', 'all') AS area_level"
        ),
        expr("sum(nvl(count, 1)) AS records"),
    )


def _rate_aggregates() -> list[Column]:
    return [
        count("*").alias("value_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        median("rate").alias("median_rate"),
    ]
