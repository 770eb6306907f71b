"""Approximate aggregates using bounded-size sketches that merge without rescanning offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    to_json,
    xxhash64,
)

from rateloom.model.bundle import Bundle
from rateloom.model.prices import provider_cohorts
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.schemas import PRICE_SOURCE_COLUMNS, PRICE_TERMS_COLUMNS, SERVICE_KEY
from rateloom.sources.stored import StoredTable

# These sketch sizes give about 0.3% rank error (KLL) and 0.8% distinct count error (HLL).
_KLL_K = 1024
_HLL_LOG_K = 14


def approx_rate_quantiles(bundle: Bundle, sketch_table: StoredTable) -> DataFrame:
    """Store a KLL sketch of the base rates per service and month, and return their quantiles."""
    period = date_format("month", "yyyy-MM").alias("period")
    sketches = (
        bundle.base_offers()
        .groupBy(*SERVICE_KEY, "month")
        .agg(
            count("*").alias("offer_count"),
            kll_sketch_agg_double(col("rate").cast("double"), _KLL_K).alias("sketch"),
        )
    )
    sketch_table.replace(sketches.select(*SERVICE_KEY, period, "offer_count", "sketch"))
    return quantiles_from_sketches(sketch_table.read())


def quantiles_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 per service, by month and merged across months (period ``all``)."""
    merged_sketches = monthly_sketches.groupBy(
        *SERVICE_KEY, lit("all").alias("period")
    ).agg(
        F.sum("offer_count").alias("offer_count"),
        kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
    )
    quantiles = (
        kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (10, 50, 90)
    )
    return monthly_sketches.unionByName(merged_sketches).select(
        *SERVICE_KEY, "period", "offer_count", *quantiles
    )


def approx_network_sizes(bundle: Bundle, sketch_table: StoredTable) -> DataFrame:
    """Store a HyperLogLog sketch of the priced NPIs per payer and code, and estimate their counts.

    Each TIN's NPIs are sketched once, which avoids fanning out offers to one row per provider.
    """
    priced_tins = bundle.priced_tins("payer", "billing_code").dropna()
    tin_sketches = (
        bundle.tin_npis()
        .groupBy("tin_id")
        .agg(hll_sketch_agg("npi", _HLL_LOG_K).alias("sketch"))
    )
    grouped_sketches = lookup_join(priced_tins, tin_sketches, "tin_id").groupBy(
        "payer", "billing_code"
    )
    sketch_table.replace(grouped_sketches.agg(hll_union_agg("sketch").alias("sketch")))
    return network_sizes_from_sketches(sketch_table.read())


def network_sizes_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct providers per (payer, code), per code and per payer."""
    grouping_sets = [["payer", "billing_code"], ["billing_code"], ["payer"]]
    sizes = sketches.groupingSets(grouping_sets, "payer", "billing_code").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("provider_estimate")
    )
    grain_expr = (
        "nvl2(payer, nvl2(billing_code, 'payer_code', 'payer'), 'code') AS grain"
    )
    return sizes.selectExpr(grain_expr, "payer", "billing_code", "provider_estimate")


def estimate_combined_rows(bundle: Bundle) -> DataFrame:
    """Return the seven-table join's exact row count and estimated distinct price count per payer.

    Each distinct price in a cohort represents one row per provider in that cohort. One sketch per
    cohort size is therefore enough, which avoids fanning out offers to one row per provider.
    """
    cohort_sizes = (
        provider_cohorts(bundle)
        .groupBy("tin_id", "cohort")
        .agg(count("*").alias("size"))
    )
    files = bundle.plan_files.withColumn(
        "source", xxhash64(to_json(struct(*PRICE_SOURCE_COLUMNS)))
    )
    metadata = bundle.rate_metadata.withColumn(
        "terms", xxhash64(to_json(struct(*PRICE_TERMS_COLUMNS)))
    )
    offers = bundle.with_tables(plan_files=files, rate_metadata=metadata).offers()
    line_hash = xxhash64("source", "billing_code", "terms", "negotiated_rate").alias(
        "line"
    )
    lines = fanout_join(
        offers.select("payer", "tin_id", line_hash), cohort_sizes, "tin_id"
    )
    sketch = hll_sketch_agg(xxhash64("cohort", "line"), _HLL_LOG_K)
    counts_by_size = lines.groupBy("payer", "size").agg(
        count("*").alias("offers"),
        hll_sketch_estimate(sketch).alias("lines"),
    )
    return counts_by_size.groupBy("payer").agg(
        expr("sum(size * offers) AS joined_rows"),
        expr("sum(size * least(lines, offers)) AS price_estimate"),
    )
