"""Maintain a stored table of the rates currently in effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, unhex

from rateloom.functions.digests import content_id
from rateloom.model.bundle import Bundle
from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.operators.joins import lookup_join
from rateloom.schemas import PLAN_KEY
from rateloom.session import (
    log_report,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from rateloom.sources.scratch import materialize, releases_scratch

CURRENT_RATES = "current_rates"
CURRENT_PLANS = "current_plans"

_PUBLICATION_KEY = (*PLAN_KEY, "last_updated_on")
_MERGE_KEY = (*PLAN_KEY, "tin_id", "rate_id")
_VALUE_COLUMNS = ("billing_code", "negotiated_rate", "last_updated_on")
_REPORT_SCHEMA = "month date, inserted bigint, updated bigint, deleted bigint"


@releases_scratch
def upsert_current_rates(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Merge a bundle's publications into the dataset's ``current_rates``, one month at a time.

    A file replaces its plan's older rows, even if it contains no offers. It is merged with rows
    of the same date, and is ignored if the plan has a later file. Merges are therefore idempotent
    and order-independent. Returns the inserted, updated and deleted row counts per month.
    """
    return merge_by_month(Inputs(spark, folder).bundle(), Dataset(spark, dataset))


def merge_by_month(bundle: Bundle, dataset: Dataset) -> DataFrame:
    """Merge each month of a bundle in chronological order; see ``upsert_current_rates``."""
    plan_bundle = bundle.of_plans()
    publications = plan_bundle.files().select(*_PUBLICATION_KEY, "month").distinct()
    offers = plan_bundle.offers_per(*_PUBLICATION_KEY, "month").select(
        *_MERGE_KEY, *_VALUE_COLUMNS, "month"
    )
    # Sort by month so that each merge can skip the row groups of other months.
    publications, offers = map_concurrently(
        dataset.spark, materialize, [publications, offers.sortWithinPartitions("month")]
    )
    dataset.table(CURRENT_PLANS).create(publications.drop("month").schema)
    dataset.table(CURRENT_RATES).create(offers.drop("month").schema)
    counts = []
    for (month,) in sorted(publications.select("month").distinct().collect()):
        in_month = col("month") == month
        monthly_inputs = (
            df.filter(in_month).drop("month") for df in (publications, offers)
        )
        counts.append((month, *_merge_publications(*monthly_inputs, dataset)))
    dataset.table(CURRENT_RATES).compact()
    return log_report(
        "merge", create_small_dataframe(dataset.spark, counts, _REPORT_SCHEMA)
    )


def _merge_publications(
    publications: DataFrame, offers: DataFrame, dataset: Dataset
) -> tuple[int, int, int]:
    """Rewrite only the plans for which these publications are the latest.

    Plan dates are written before rates. If the job fails between the two writes, the previous
    rates remain intact, and a rerun accepts the same dates and completes the merge.
    """
    plans_table = dataset.table(CURRENT_PLANS)
    rates_table = dataset.table(CURRENT_RATES)
    all_publications = plans_table.read().unionByName(publications)
    latest = all_publications.groupBy(*PLAN_KEY).agg(
        F.max("last_updated_on").alias("last_updated_on")
    )
    accepted = latest.join(publications, list(_PUBLICATION_KEY), "left_semi")
    stored_rates = rates_table.read()
    stored_publications = (
        stored_rates.select(*_PUBLICATION_KEY)
        .distinct()
        .withColumn("is_held", lit(True))
    )
    flagged = accepted.join(stored_publications, list(_PUBLICATION_KEY), "left")
    _, accepted = run_concurrently(
        dataset.spark, lambda: plans_table.replace(latest), lambda: materialize(flagged)
    )

    # A publication with a new date replaces all of its plan's rows, so it can skip the full join.
    new_publications = accepted.filter("is_held IS NULL")
    upserts = lookup_join(offers, new_publications, _PUBLICATION_KEY, "left_semi")
    changes = _classify_changes(
        lookup_join(stored_rates, new_publications, PLAN_KEY, "left_semi"), upserts
    )
    amended_publications = accepted.filter("is_held").drop("is_held")
    if not amended_publications.isEmpty():
        merged = materialize(
            _join_old_and_new(stored_rates, offers, amended_publications)
        )
        upserts = upserts.unionByName(
            merged.filter("new IS NOT NULL").select(*_MERGE_KEY, "new.*")
        )
        changes = changes.union(
            merged.selectExpr("old IS NULL", "old != new", "new IS NULL")
        )
    totals = changes.select(*map(count_if, changes.columns))
    _, counts = run_concurrently(
        dataset.spark,
        lambda: rates_table.upsert(upserts, accepted.select(*PLAN_KEY)),
        totals.first,
    )
    return tuple(counts)


def _classify_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Flag each key as inserted, updated or deleted when a newer publication replaces old rows."""
    key = unhex(content_id(*_MERGE_KEY)).alias("key")
    tagged_keys = old_df.select(key, lit(False).alias("is_new")).union(
        new_df.select(key, lit(True))
    )
    changes = tagged_keys.groupBy("key").agg(
        expr("every(is_new) AS inserted"),
        expr("any(is_new) AND NOT every(is_new) AS updated"),
        expr("NOT any(is_new) AS deleted"),
    )
    return changes.drop("key")


def _join_old_and_new(
    stored_rates: DataFrame, offers: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return ``old`` and ``new`` values for each key of the accepted plans; either may be null."""

    def select_accepted_values(
        df: DataFrame, join_keys: tuple[str, ...], alias: str
    ) -> DataFrame:
        matched = lookup_join(df, accepted, join_keys, "left_semi")
        return matched.select(*_MERGE_KEY, struct(*_VALUE_COLUMNS).alias(alias))

    joined = select_accepted_values(stored_rates, PLAN_KEY, "old").join(
        select_accepted_values(offers, _PUBLICATION_KEY, "new"),
        list(_MERGE_KEY),
        "full",
    )
    old_if_same_date = "if(old.last_updated_on = last_updated_on, old, NULL)"
    with_publication_date = lookup_join(joined, accepted, PLAN_KEY)
    return with_publication_date.selectExpr(
        *_MERGE_KEY, "old", f"coalesce(new, {old_if_same_date}) AS new"
    )
