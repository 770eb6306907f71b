"""Network overlap, coverage gaps and churn. A plan's network is the providers it has offers for."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    size,
    sort_array,
    struct,
)

from rateloom.functions.digests import set_digest
from rateloom.model.bundle import Bundle, with_adjacent_months
from rateloom.model.procedures import keep_listed_codes, listed_codes
from rateloom.model.providers import located_providers
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.schemas import CODE_KEY, MARKET_KEY, PLAN_KEY
from rateloom.session import map_concurrently
from rateloom.sources.scratch import materialize


def network_overlap(bundle: Bundle) -> DataFrame:
    """Compute the shared provider count and Jaccard similarity for each pair of current networks.

    Providers in exactly the same plans are grouped first, so the self-join produces plan pairs
    once per distinct set of plans instead of once per provider.
    """
    members = materialize(_network_npis(bundle.current(), *PLAN_KEY))
    plan_sets = (
        members.groupBy("npi")
        .agg(set_digest(*PLAN_KEY).alias("plans"))
        .groupBy("plans")
        .agg(F.min("npi").alias("npi"), count("*").alias("providers"))
    )
    network_sizes = members.groupBy(*PLAN_KEY).agg(count("*").alias("size"))
    representatives = lookup_join(
        lookup_join(members, plan_sets, "npi"), network_sizes, PLAN_KEY
    )
    plan = struct(*PLAN_KEY, "size").alias("a")
    representatives = materialize(representatives.select("npi", "providers", plan))
    pairs = fanout_join(
        representatives, representatives.selectExpr("npi", "a AS b"), "npi"
    ).filter("a < b")
    return (
        pairs.groupBy("a", "b")
        .agg(F.sum("providers").alias("shared_count"))
        .selectExpr(
            "a.payer AS payer_a",
            "a.plan_id AS plan_id_a",
            "b.payer AS payer_b",
            "b.plan_id AS plan_id_b",
            "a.size AS size_a",
            "b.size AS size_b",
            "shared_count",
            "shared_count / (a.size + b.size - shared_count) AS jaccard",
        )
    )


def network_gaps(
    bundle: Bundle, facilities: DataFrame, code_list: DataFrame
) -> DataFrame:
    """Find the codes in ``code_list`` that have no price, for each plan and market it serves."""
    offers = bundle.current().priced_tins(*PLAN_KEY, *CODE_KEY, base_only=True)
    providers = located_providers(bundle, facilities).select(
        "tin_id", "npi", *MARKET_KEY
    )
    offers, providers = map_concurrently(
        offers.sparkSession, materialize, [offers, providers]
    )
    group_key = [*PLAN_KEY, *MARKET_KEY]
    served_markets = (
        fanout_join(offers.drop(*CODE_KEY).distinct(), providers, "tin_id")
        .groupBy(group_key)
        .agg(count_distinct("npi").alias("provider_count"))
    )
    listed_offers = keep_listed_codes(offers, code_list)
    # Both collected arrays are bounded by the size of the code list.
    coverage = (
        fanout_join(listed_offers, providers.drop("npi").distinct(), "tin_id")
        .groupBy(group_key)
        .agg(collect_set("billing_code").alias("codes"))
    )
    required_codes = (
        listed_codes(code_list).agg(sort_array(collect_list("billing_code"))).scalar()
    )
    covered_codes = coalesce("codes", array())
    return served_markets.join(coverage, group_key, "left").select(
        *group_key,
        "provider_count",
        size(covered_codes).cast("bigint").alias("covered_count"),
        array_except(required_codes, covered_codes).alias("missing_codes"),
    )


def network_churn(bundle: Bundle) -> DataFrame:
    """Count the providers that joined, returned to and left each plan in each published month."""
    last_seen = lag("month").over(Window.partitionBy(*PLAN_KEY, "npi").orderBy("month"))
    members = _network_npis(bundle.of_plans(), *PLAN_KEY, "month").withColumn(
        "last_seen", last_seen
    )
    member_counts = members.groupBy(*PLAN_KEY, "month", "last_seen").agg(
        count("*").alias("n")
    )
    published_months = with_adjacent_months(bundle.published_months())
    member_counts = published_months.join(
        member_counts, [*PLAN_KEY, "month"], "left"
    ).fillna(0, "n")
    monthly_counts = member_counts.groupBy(*PLAN_KEY, "month").agg(
        expr("sum(n) AS provider_count"),
        expr("sum(if(last_seen = previous_month, 0, n)) AS joined_count"),
        expr("sum(if(last_seen < previous_month, n, 0)) AS returned_count"),
    )
    previous_count = lag("provider_count", default=0).over(
        Window.partitionBy(*PLAN_KEY).orderBy("month")
    )
    return monthly_counts.withColumn(
        "left_count", previous_count + expr("joined_count - provider_count")
    )


def _network_npis(bundle: Bundle, *group_key: str) -> DataFrame:
    """Return the distinct NPIs of the TINs that have an offer in each group."""
    members = fanout_join(bundle.priced_tins(*group_key), bundle.tin_npis(), "tin_id")
    return members.drop("tin_id").distinct()
