"""Rate aggregations over base offers, shared by the reports and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from rateloom.model.bundle import Bundle, is_base, with_adjacent_months
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import quantile_bounds, median, sorted_groups
from rateloom.schemas import PLAN_KEY, SERIES_KEY, SERVICE_KEY
from rateloom.sources.scratch import materialize

# Every rate fits this type, which leaves room to add and multiply without losing decimal places.
_NARROW_RATE_SQL = "cast(rate AS decimal(28, 10))"
# Maximum number of monthly minimums to pivot into a single aggregated row.
_MONTHS_PER_ROW = 36


def schedule_lines(bundle: Bundle) -> DataFrame:
    """Return the distinct current combinations of payer, TIN, service and ``rate``."""
    offers = bundle.current().base_offers(repeats=True)
    return offers.select("payer", "tin_id", *SERVICE_KEY, "rate").distinct()


def tin_prices(bundle: Bundle) -> DataFrame:
    """Compute ``price`` as the median of the distinct current rates per payer, TIN and service."""
    groups = sorted_groups(
        schedule_lines(bundle), ["payer", "tin_id", *SERVICE_KEY], "rate"
    )
    return groups.agg(median("rate").alias("price"))


def service_medians(observations: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute ``median_rate`` for each service with at least ``min_count`` observations.

    ``twice_median`` is the sum of the middle two rates, which allows exact comparisons.
    """
    lower, upper = quantile_bounds(_NARROW_RATE_SQL, 0.5)
    medians = sorted_groups(observations, SERVICE_KEY, "rate").agg(
        count("*").alias("observations"),
        median("rate").alias("median_rate"),
        (lower + upper).alias("twice_median"),
    )
    return materialize(
        medians.filter(col("observations") >= min_count).drop("observations")
    )


def outlier_direction(factor: int) -> Column:
    """Label rates ``high`` if above median * factor, ``low`` if below median / factor, or null."""
    return expr(
        f"""CASE WHEN 2 * {_NARROW_RATE_SQL} > {factor} * twice_median THEN 'high'
                 WHEN {2 * factor} * {_NARROW_RATE_SQL} < twice_median THEN 'low' END"""
    )


def lowest_rates(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum ``rate`` per group and service."""
    return df.groupBy(*group_cols, *SERVICE_KEY).agg(F.min("rate").alias("rate"))


def provider_rates(
    offers: DataFrame, providers: DataFrame, *group_cols: str
) -> DataFrame:
    """Return each provider's minimum ``rate`` per group and service, across all its TINs.

    ``providers`` maps ``tin_id`` to ``npi`` and any NPI attributes. Offers are pre-aggregated
    per TIN, so only one row per service fans out to its providers.
    """
    provider_cols = [name for name in providers.columns if name != "tin_id"]
    joined = fanout_join(
        lowest_rates(offers, "tin_id", *group_cols), providers, "tin_id"
    )
    return lowest_rates(joined, *provider_cols, *group_cols)


def monthly_values(bundle: Bundle) -> DataFrame:
    """Return the minimum base ``rate`` per plan, TIN, service and ``month``.

    For up to ``_MONTHS_PER_ROW`` months, offers are grouped by series only, so a downstream
    window over each series needs no extra shuffle.
    """
    offers = (
        bundle.of_plans()
        .offers_per(*PLAN_KEY, "last_updated_on", "month")
        .filter(is_base())
    )
    offers = offers.withColumnRenamed("negotiated_rate", "rate")
    months = (
        bundle.of_plans().files().select("month").distinct().take(_MONTHS_PER_ROW + 1)
    )
    if not 0 < len(months) <= _MONTHS_PER_ROW:
        return lowest_rates(offers, *PLAN_KEY, "tin_id", "month").select(
            *SERIES_KEY, "month", "rate"
        )

    def get_monthly_min(month: Column) -> Column:
        min_rate = F.min(when(col("month") == month, col("rate")))
        return struct(month.alias("month"), min_rate.alias("rate"))

    monthly_rates = array(*(get_monthly_min(lit(row.month)) for row in months))
    by_series = offers.groupBy(*SERIES_KEY).agg(monthly_rates.alias("values"))
    return by_series.select(*SERIES_KEY, inline("values")).filter("rate IS NOT NULL")


def with_adjacent_rates(monthly_rates: DataFrame, months: DataFrame) -> DataFrame:
    """Add each plan's previous and next published ``months`` to the ``monthly_values`` output.

    ``previous_rate`` and ``next_rate`` hold the series' rates in those months, or null if absent.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")

    def get_adjacent_rate(month_col: str, offset_fn) -> Column:
        return when(
            offset_fn("month").over(window) == col(month_col),
            offset_fn("rate").over(window),
        )

    return lookup_join(
        monthly_rates, with_adjacent_months(months), [*PLAN_KEY, "month"]
    ).withColumns(
        {
            "previous_rate": get_adjacent_rate("previous_month", lag),
            "next_rate": get_adjacent_rate("next_month", lead),
        }
    )
