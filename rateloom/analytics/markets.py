"""Reports on current prices and providers by market (state and city)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from rateloom.model.bundle import Bundle
from rateloom.model.procedures import keep_named, with_procedure_name
from rateloom.model.providers import located_providers, provider_directory
from rateloom.model.rates import provider_rates, tin_prices
from rateloom.operators.dedupe import top_per_key
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import median, sorted_groups, with_running_totals
from rateloom.schemas import MARKET_KEY, PLAN_KEY, SERVICE_KEY
from rateloom.sources.scratch import materialize

_PAYER_SERVICE_KEY = ("payer", *SERVICE_KEY)


def cheapest_facilities(
    bundle: Bundle, facilities: DataFrame, lookup: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` cheapest providers for each plan, market and named procedure."""
    offers = keep_named(bundle.current().base_offers(repeats=True), lookup)
    rates = provider_rates(offers, bundle.tin_npis(), *PLAN_KEY)
    directory = materialize(provider_directory(facilities).dropna(subset=MARKET_KEY))
    rates = materialize(lookup_join(rates, directory.select("npi", *MARKET_KEY), "npi"))
    group_key = (*PLAN_KEY, *MARKET_KEY, *SERVICE_KEY)
    provider_counts = rates.groupBy(*group_key).agg(count("*").alias("provider_count"))
    cheapest = top_per_key(rates, group_key, ["rate", "npi"], top_n, "price_rank")
    cheapest = with_procedure_name(
        cheapest.join(provider_counts, list(group_key)), lookup
    )
    return lookup_join(
        cheapest, directory.select("npi", "facility_name"), "npi"
    ).select(
        *group_key,
        "price_rank",
        "procedure_name",
        "npi",
        "facility_name",
        "rate",
        "provider_count",
    )


def provider_rate_position(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Rank each provider's rate in its market and compare it to the median, by payer and service."""
    rates = provider_rates(
        bundle.current().base_offers(repeats=True), bundle.tin_npis(), "payer"
    )
    markets = provider_directory(facilities).select("npi", *MARKET_KEY).dropna()
    rates = materialize(lookup_join(rates, markets, "npi"))
    peer_key = (*_PAYER_SERVICE_KEY, *MARKET_KEY)
    rate_counts = rates.groupBy(*peer_key, "rate").count()
    rate_counts = with_running_totals(
        rate_counts, peer_key, ["rate"], {"values": col("count")}
    )
    medians = rate_counts.groupBy(*peer_key).agg(median("rate").alias("market_median"))
    return lookup_join(
        lookup_join(rates, rate_counts, [*peer_key, "rate"]), medians, peer_key
    ).selectExpr(
        "npi",
        *peer_key,
        "rate",
        "values_total AS peer_count",
        "values_before AS cheaper_count",
        "market_median",
        "double(rate) / market_median AS ratio",
    )


def median_contracted_rate(
    bundle: Bundle, facilities: DataFrame, min_tins: int = 3
) -> DataFrame:
    """Compute the median price per payer, service and market.

    If fewer than ``min_tins`` TINs have a price, fall back to the state median, and then to the
    median across all priced TINs.
    """
    prices = materialize(tin_prices(bundle))
    areas = located_providers(bundle, facilities).selectExpr(
        "tin_id", "state", "explode(array(city, NULL)) AS city"
    )
    area_prices = fanout_join(prices, areas.distinct(), "tin_id")
    all_prices = area_prices.unionByName(prices, allowMissingColumns=True).drop(
        "tin_id"
    )
    area_stats = struct(
        expr("nvl2(city, 'city', nvl2(state, 'state', 'all')) AS area_level"),
        count("*").alias("tin_count"),
        median("price").alias("median_rate"),
    )
    by_area = sorted_groups(all_prices, [*_PAYER_SERVICE_KEY, *MARKET_KEY], "price")
    medians = materialize(by_area.agg(area_stats.alias("near")))

    state_medians = medians.filter("near.area_level = 'state'").selectExpr(
        *_PAYER_SERVICE_KEY, "state", "near AS wider"
    )
    overall_medians = medians.filter("near.area_level = 'all'").selectExpr(
        *_PAYER_SERVICE_KEY, "near AS widest"
    )
    city_medians = lookup_join(
        medians.filter("city IS NOT NULL"),
        state_medians,
        [*_PAYER_SERVICE_KEY, "state"],
    )
    selected_stats = expr(f"""CASE WHEN near.tin_count >= {min_tins} THEN near
                 WHEN wider.tin_count >= {min_tins} THEN wider ELSE widest END""")
    city_medians = lookup_join(
        city_medians, overall_medians, _PAYER_SERVICE_KEY
    ).withColumn("chosen", selected_stats)
    return city_medians.select(*_PAYER_SERVICE_KEY, *MARKET_KEY, "chosen.*")


def market_concentration(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Compute the largest TIN share and the Herfindahl-Hirschman index by market and specialty.

    Shares are based on priced providers, each split equally among its TINs with a current offer.
    """
    priced_tins = bundle.current().priced_tins()
    providers = located_providers(bundle, facilities).filter("specialty IS NOT NULL")
    providers = materialize(
        lookup_join(providers, priced_tins, "tin_id").drop("facility_name")
    )
    segment_key = (*MARKET_KEY, "specialty")
    tin_counts = providers.groupBy("npi").agg(
        count("*").alias("tins"), F.min("tin_id").alias("counted_under")
    )
    weights = (
        lookup_join(providers, tin_counts, "npi")
        .groupBy(*segment_key, "tin_id")
        .agg(
            expr("sum(1 / tins) AS weight"),
            expr("count_if(tin_id = counted_under) AS providers"),
        )
    )
    return weights.groupBy(*segment_key).agg(
        expr("sum(providers) AS provider_count"),
        expr("count(*) AS tin_count"),
        expr("max(weight) / sum(providers) AS top_share"),
        expr("10000 * sum(weight * weight) / pow(sum(providers), 2) AS hhi"),
    )
