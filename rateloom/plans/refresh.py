"""Keep stored enriched prices in sync with the provider registry."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rateloom.model.inputs import Inputs, read_side_file
from rateloom.model.prices import Prices, with_facilities
from rateloom.model.providers import listed_npis
from rateloom.operators.counts import row_counts
from rateloom.operators.joins import lookup_join
from rateloom.schemas import LINE_NO, PRICE_COLUMNS
from rateloom.session import log_report
from rateloom.sources.scratch import materialize, releases_scratch
from rateloom.sources.stored import BUCKET_NO, BucketSpec, StoredTable

# Identifies a stored row's source registry row, so a refresh can recover each price exactly once.
RECORD_NO = "record_no"

_NUM_BUCKETS = 64


@releases_scratch
def store_enriched_prices(
    spark: SparkSession, folder: str, table: str, *, buckets: int = _NUM_BUCKETS
) -> DataFrame:
    """Store a bundle's enriched prices in a table that supports incremental registry updates.

    Rows are split into ``buckets`` by NPI, so an update reads only the buckets of its NPIs.
    """
    inputs = Inputs(spark, folder)
    target_table = StoredTable(spark, table)
    store_enriched(
        Prices.from_bundle(inputs.bundle()), inputs.facilities(), target_table, buckets
    )
    return log_report("store", row_counts({"enriched_prices": target_table.read()}))


def refresh_facility_details(
    spark: SparkSession, table: str, update_file: str
) -> DataFrame:
    """Apply a CSV file of registry rows to stored enriched prices; summarize changes per NPI."""
    return apply_update(StoredTable(spark, table), read_side_file(spark, update_file))


def store_enriched(
    prices: Prices,
    facilities: DataFrame,
    table: StoredTable,
    buckets: int = _NUM_BUCKETS,
) -> None:
    """Overwrite the table with the prices and their facility columns, bucketed by NPI."""
    enriched = prices.enriched(_with_record_number(facilities))
    bucket_spec = BucketSpec("npi", buckets)
    bucketed = replace(
        enriched, providers=enriched.providers.select("*", bucket_spec.number())
    )
    table.replace(bucketed.rows(together=[BUCKET_NO]), buckets=bucket_spec)


def apply_update(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert facility details, replacing all earlier registry rows of each NPI in ``updates``.

    Prices are read from the table itself, and only the rows of the updated NPIs are written.
    Returns the row count and minimum facility name of each stored NPI, before and after.
    """
    existing = table.read()
    updates = materialize(updates)
    npis = listed_npis(updates)
    affected = materialize(lookup_join(table.read(near=npis), npis, "npi", "left_semi"))
    first_records = affected.groupBy("npi").agg(F.min(RECORD_NO).alias("first_record"))
    prices = lookup_join(affected, first_records, "npi").filter(
        f"{RECORD_NO} <=> first_record"
    )
    tag = uuid.uuid4().hex
    table.upsert(
        with_facilities(prices.select(*PRICE_COLUMNS), _with_record_number(updates)),
        npis,
        tag,
    )
    table.compact()

    upsert_summary = _summarize_by_npi(table.read_tagged(tag), "written")
    return (
        _summarize_by_npi(existing, "before")
        .join(upsert_summary, "npi", "left")
        .selectExpr(
            "npi",
            "rows_written IS NOT NULL AS updated",
            "rows_before",
            "nvl(rows_written, rows_before) AS rows_after",
            "name_before",
            "nvl2(rows_written, name_written, name_before) AS name_after",
        )
    )


def _with_record_number(facilities: DataFrame) -> DataFrame:
    return facilities.withColumn(RECORD_NO, col(LINE_NO))


def _summarize_by_npi(enriched: DataFrame, suffix: str) -> DataFrame:
    return (
        enriched.groupBy("npi", "facility_name")
        .count()
        .groupBy("npi")
        .agg(
            F.sum("count").alias(f"rows_{suffix}"),
            F.min("facility_name").alias(f"name_{suffix}"),
        )
    )
