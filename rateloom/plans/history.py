"""Rate history by plan, TIN and service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    every,
    expr,
    lit,
    some,
    struct,
)

from rateloom.functions.digests import set_digest
from rateloom.model.bundle import Bundle
from rateloom.model.inputs import Inputs, read_side_file
from rateloom.model.rates import lowest_rates, monthly_values, with_adjacent_rates
from rateloom.operators.columns import (
    cast_columns,
    normalize_missing,
    quoted,
    require_columns,
)
from rateloom.operators.counts import row_counts
from rateloom.operators.joins import lookup_join
from rateloom.schemas import PLAN_KEY, SERIES_KEY
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.csv_files import write_csv
from rateloom.sources.scratch import materialize, releases_scratch
from rateloom.sources.stored import StoredTable

_PERIOD_COLUMNS = (*SERIES_KEY, "valid_from", "valid_to", "rate")


@releases_scratch
def rate_history(
    spark: SparkSession, folder: str, table: str, *, rebuild: bool = False
) -> DataFrame:
    """Build a stored table of validity periods, or merge a bundle's publications into it.

    The result matches a full load of all bundles so far. With ``rebuild``, only this one is used.
    """
    history_table = StoredTable(spark, table)
    update_history(Inputs(spark, folder).bundle(), history_table, rebuild=rebuild)
    return log_report("history", row_counts({"periods": history_table.read()}))


@releases_scratch
def look_up_rates(
    spark: SparkSession, table: str, request_file: str, output: str
) -> DataFrame:
    """Look up the as-of rate for each plan, TIN, service and ``day`` in a CSV file.

    ``table`` is a stored history table. Requests with no match are kept with a null rate.
    """
    requests = normalize_missing(read_side_file(spark, request_file, numbered=False))
    require_columns(requests, (*SERIES_KEY, "day"), request_file)
    periods = StoredTable(spark, table).read()
    results = materialize(
        with_rate_as_of(cast_columns(requests, {"day": "date"}), periods, "day")
    )
    write_csv(results, output)
    return log_report(
        "look-up", results.selectExpr("count(*) AS requests", "count(rate) AS found")
    )


def update_history(
    bundle: Bundle, table: StoredTable, *, rebuild: bool = False
) -> None:
    """Incrementally merge a bundle's publications into the table. Months may arrive in any order.

    A monthly rate is a minimum, so it can be recomputed from the stored periods and the new offers.
    A state table tracks the digest of each merged plan and month. Each plan is reprocessed from
    its earliest month with a new digest, and only changed periods are written.
    """
    state_table = StoredTable(table.spark, files.join(table.path, "merged_months"))
    monthly_rates = materialize(monthly_values(bundle))
    digests = monthly_rates.groupBy(*PLAN_KEY, "month").agg(
        set_digest(*SERIES_KEY, "rate").alias("digest")
    )
    incoming_months = bundle.published_months().join(
        digests, [*PLAN_KEY, "month"], "left"
    )
    incoming_months = materialize(incoming_months.select(*PLAN_KEY, "month", "digest"))
    # Write the state table last so that the next run recovers from an interrupted one.
    if rebuild or not state_table.exists():
        table.replace(_collapse_to_periods(monthly_rates, incoming_months))
        state_table.replace(incoming_months)
        return
    merged_months = state_table.read()
    new_months = materialize(incoming_months.subtract(merged_months))
    if new_months.isEmpty():
        return

    start_months = new_months.groupBy(*PLAN_KEY).agg(F.min("month").alias("since"))
    affected = lookup_join(table.read(), start_months, PLAN_KEY).filter(
        "nvl(valid_to >= since, true)"
    )
    affected = materialize(affected.select(*_PERIOD_COLUMNS))
    new_rates = lookup_join(
        monthly_rates, new_months, [*PLAN_KEY, "month"], "left_semi"
    )
    # A series has at most two rows per month. The minimum and the period windows share one shuffle.
    combined = (
        _expand_to_months(affected, merged_months)
        .unionByName(new_rates)
        .repartition(*SERIES_KEY)
    )
    min_rates = lowest_rates(combined, *PLAN_KEY, "tin_id", "month")
    changes = materialize(
        _diff_periods(
            affected,
            _collapse_to_periods(min_rates, merged_months.unionByName(new_months)),
        )
    )
    stale_keys = changes.filter("NOT is_new").select(*SERIES_KEY, "valid_from")
    table.upsert(changes.filter("is_new").drop("is_new"), stale_keys)
    state_table.append(new_months)
    table.compact()
    state_table.compact()


def build_validity_periods(bundle: Bundle) -> DataFrame:
    """Collapse a plan's consecutive published months with the same rate into periods, per series.

    ``valid_to`` is the first published month after the period, or null if the rate is current.
    """
    return _collapse_to_periods(monthly_values(bundle), bundle.published_months())


def with_rate_as_of(df: DataFrame, periods: DataFrame, date_column: str) -> DataFrame:
    """Add the ``rate`` of each row's series as of ``date_column``, or null if there is none."""
    joined = lookup_join(df, _collect_periods_by_series(periods), SERIES_KEY, "left")
    return joined.select(
        *map(quoted, df.columns), _rate_as_of(date_column).alias("rate")
    )


def expired_rate_outcomes(bundle: Bundle) -> DataFrame:
    """Count the outcomes of expired rates by payer and ``expiration_date``.

    Each series' rate at expiration is compared with its rate in the plan's next published month.
    Terms that expired before publication, or have no later published month yet, are excluded.
    """
    offers = bundle.of_plans().base_offers(repeats=True)
    expiring = offers.filter("expiration_date >= last_updated_on")
    expirations = expiring.select(*SERIES_KEY, "expiration_date").distinct()
    months = (
        bundle.published_months()
        .groupBy(*PLAN_KEY)
        .agg(collect_list("month").alias("months"))
    )
    next_month = expr("array_min(filter(months, month -> month > expiration_date))")
    candidates = (
        lookup_join(expirations, months, PLAN_KEY)
        .withColumn("following", next_month)
        .drop("months")
    )
    series_periods = _collect_periods_by_series(build_validity_periods(bundle))
    rates = lookup_join(
        candidates.filter("following IS NOT NULL"), series_periods, SERIES_KEY
    ).withColumns(
        {"old": _rate_as_of("expiration_date"), "new": _rate_as_of("following")}
    )
    return (
        rates.filter("old IS NOT NULL")
        .groupBy("payer", "expiration_date")
        .agg(
            expr("count(*) AS series_count"),
            expr("count_if(new = old) AS unchanged_count"),
            expr("count_if(new > old) AS raised_count"),
            expr("count_if(new < old) AS lowered_count"),
            expr("count_if(new IS NULL) AS withdrawn_count"),
        )
    )


def rate_changes(bundle: Bundle) -> DataFrame:
    """Return the rates added, removed, raised or lowered since each plan's previous publication."""
    changes = with_adjacent_rates(
        monthly_values(bundle), bundle.published_months()
    ).selectExpr(
        *SERIES_KEY,
        """stack(2,
            month, previous_month, previous_rate, rate,
            if(next_rate IS NULL, next_month, NULL), month, rate, next_rate
        ) AS (month, previous_month, old_rate, new_rate)""",
    )
    return changes.filter(
        "month > previous_month AND NOT old_rate <=> new_rate"
    ).selectExpr(
        *SERIES_KEY,
        "month",
        "previous_month",
        """CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
                WHEN new_rate > old_rate THEN 'raised' ELSE 'lowered' END AS change_type""",
        "old_rate",
        "new_rate",
    )


def _collapse_to_periods(monthly_rates: DataFrame, months: DataFrame) -> DataFrame:
    period_start = expr("if(rate <=> previous_rate, NULL, month)")
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    rates = with_adjacent_rates(monthly_rates, months).withColumn(
        "valid_from", F.max(period_start).over(window)
    )
    period_ends = rates.filter("NOT rate <=> next_rate").withColumnRenamed(
        "next_month", "valid_to"
    )
    return period_ends.select(*_PERIOD_COLUMNS)


def _diff_periods(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``is_new`` marking the periods from ``new``."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    flagged = combined.groupBy(*_PERIOD_COLUMNS).agg(
        every("is_new").alias("is_new"), some("is_new").alias("in_new")
    )
    return flagged.filter("is_new = in_new").drop("in_new")


def _expand_to_months(periods: DataFrame, months: DataFrame) -> DataFrame:
    """Explode each period into one row per published month that it covers."""
    plan_months = months.groupBy(*PLAN_KEY).agg(collect_set("month").alias("months"))
    covered_months = (
        "filter(months, month -> valid_from <= month AND nvl(month < valid_to, true))"
    )
    joined = lookup_join(periods, plan_months, PLAN_KEY)
    return joined.selectExpr(*SERIES_KEY, f"explode({covered_months}) AS month", "rate")


def _collect_periods_by_series(periods: DataFrame) -> DataFrame:
    """Collect periods (at most one per month) into one row per series to avoid join fan-out."""
    period = struct("valid_from", "valid_to", "rate")
    return periods.groupBy(*SERIES_KEY).agg(collect_list(period).alias("_periods"))


def _rate_as_of(date_column: str) -> Column:
    in_period = f"period.valid_from <= {date_column} AND nvl({date_column} < period.valid_to, true)"
    return expr(f"get(filter(_periods, period -> {in_period}), 0).rate")
