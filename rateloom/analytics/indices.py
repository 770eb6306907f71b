"""Like-for-like price indices and comparisons across providers, payers and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    lag,
    unix_date,
)

from rateloom.model.bundle import Bundle
from rateloom.model.rates import lowest_rates, monthly_values, tin_prices
from rateloom.operators.counts import total
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import median, sorted_groups
from rateloom.schemas import SERIES_KEY, SERVICE_KEY
from rateloom.sources.scratch import materialize


def provider_price_index(bundle: Bundle, min_tins: int = 3) -> DataFrame:
    """Compute each TIN's geometric mean price-to-median ratio across payers and services."""
    benchmark_key = ("payer", *SERVICE_KEY)
    prices = materialize(tin_prices(bundle))
    benchmarks = sorted_groups(prices, benchmark_key, "price").agg(
        count("*").alias("tins"), median("price").alias("benchmark")
    )
    benchmarks = materialize(benchmarks.filter(col("tins") >= min_tins))
    return (
        lookup_join(prices, benchmarks, benchmark_key)
        .groupBy("tin_id")
        .agg(
            expr("count(*) AS cell_count"),
            expr("exp(avg(ln(price / benchmark))) AS price_index"),
            expr("max(price / benchmark) AS max_ratio"),
        )
    )


def payer_pair_comparison(bundle: Bundle) -> DataFrame:
    """Compare rates for each pair of payers, matched on TIN and service.

    Offers are pre-aggregated to one price per payer, TIN and service, so each price joins to at
    most one price from every other payer, regardless of how many offers the TIN or service has.
    """
    join_key = ("tin_id", *SERVICE_KEY)
    offers = bundle.current().base_offers(repeats=True)
    prices = materialize(lowest_rates(offers, "payer", "tin_id"))
    prices_a, prices_b = (
        prices.selectExpr(*join_key, f"payer AS payer_{side}", f"rate AS {side}")
        for side in "ab"
    )
    matches = (
        fanout_join(prices_a, prices_b, join_key)
        .filter("payer_a < payer_b")
        .selectExpr(
            "payer_a",
            "payer_b",
            "tin_id",
            "a < b AS a_lower",
            "b < a AS b_lower",
            "double(a) / double(b) AS ratio",
        )
    )
    return sorted_groups(matches, ["payer_a", "payer_b"], "ratio").agg(
        count("*").alias("match_count"),
        count_distinct("tin_id").alias("tin_count"),
        count_if("a_lower").alias("a_cheaper"),
        count_if("b_lower").alias("b_cheaper"),
        expr("count_if(NOT (a_lower OR b_lower)) AS equal_count"),
        median("ratio").alias("median_ratio"),
    )


def chained_price_index(bundle: Bundle) -> DataFrame:
    """Compute each payer's monthly chained price index (base 100).

    Each link uses only the series priced in both that month and the payer's previous month.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    lag_columns = {
        f"last_{name}": lag(name).over(series_window) for name in ("month", "rate")
    }
    changes = (
        monthly_values(bundle)
        .withColumns(lag_columns)
        .groupBy("payer", "month", "last_month")
        .agg(
            count("*").alias("series"),
            expr("sum(ln(double(rate) / double(last_rate))) AS growth"),
        )
    )
    # After this aggregation, each payer has at most one row per pair of months.
    payer_window = Window.partitionBy("payer").orderBy(unix_date("month"))
    previous_month = F.max("month").over(
        payer_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    changes = changes.withColumn("matched", col("last_month") == previous_month)
    links = changes.groupBy("payer", "month").agg(
        total(expr("if(matched, series, 0)")).alias("matched_count"),
        expr("sum(if(matched, growth, 0)) AS growth"),
    )
    log_ratio = expr("growth / greatest(matched_count, 1)")
    return links.select(
        "payer",
        "month",
        "matched_count",
        exp(log_ratio).alias("link_ratio"),
        (100 * exp(F.sum(log_ratio).over(payer_window))).alias("price_index"),
    )
