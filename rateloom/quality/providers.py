"""Reports on NPI and TIN errors, unmatched providers and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    regexp_replace,
    when,
)

from rateloom.functions.npi import has_ten_digits, has_valid_check_digit
from rateloom.functions.text import ascii_upper
from rateloom.functions.values import null_if_missing, to_npi, to_number
from rateloom.model.bundle import Bundle
from rateloom.model.providers import registry_records
from rateloom.operators.columns import union_all
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import with_running_totals
from rateloom.schemas import TIN_FIELDS


def npi_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw ``npi`` per table, with its parsed value and first failed check."""
    raw_npi = coalesce(null_if_missing("npi"), lit("")).alias("raw_npi")
    raw_values = union_all(
        df.select(lit(name).alias("table_name"), raw_npi) for name, df in tables.items()
    )
    value_counts = raw_values.groupBy("table_name", "raw_npi").agg(
        count("*").alias("row_count")
    )
    status = (
        when(col("raw_npi") == "", "missing")
        .when(isnull(to_number("raw_npi")), "not_a_number")
        .when(isnull("npi"), "not_whole")
        .when(~has_ten_digits("npi"), "wrong_length")
        .when(~has_valid_check_digit("npi"), "bad_check_digit")
        .otherwise("valid")
    )
    return value_counts.withColumn("npi", to_npi("raw_npi")).select(
        "table_name", "raw_npi", "npi", status.alias("status"), "row_count"
    )


def unmatched_providers(bundle: Bundle, facilities: DataFrame) -> DataFrame:
    """Count TINs, offers and payers for priced NPIs with zero or multiple registry records."""
    registry_counts = (
        registry_records(facilities)
        .groupBy("npi")
        .agg(
            count("*").alias("record_count"),
            count_distinct("facility_name").alias("name_count"),
        )
    )
    providers = lookup_join(bundle.tin_npis(), registry_counts, "npi", "left")
    unmatched_df = providers.fillna(0, ["record_count", "name_count"]).filter(
        "record_count != 1"
    )
    offer_counts = fanout_join(bundle.offer_counts("payer"), unmatched_df, "tin_id")
    return offer_counts.groupBy(registry_counts.columns).agg(
        count_distinct("tin_id").alias("tin_count"),
        F.sum("offer_count").alias("offer_count"),
        count_distinct("payer").alias("payer_count"),
    )


def tin_fanout(bundle: Bundle) -> DataFrame:
    """Rank TINs by fan-out (offers times NPIs), with their cumulative share of the total."""
    npi_counts = bundle.tin_npis().groupBy("tin_id").agg(count("*").alias("npi_count"))
    fanout_df = (
        bundle.offer_counts().join(npi_counts, "tin_id", "left").fillna(0, "npi_count")
    )
    fanout_df = fanout_df.withColumn(
        "pair_count", col("offer_count") * col("npi_count")
    )
    measures = {"tins": lit(1), "pairs": col("pair_count")}
    ranked_df = with_running_totals(
        fanout_df, [], [desc("pair_count"), "tin_id"], measures
    )
    return ranked_df.selectExpr(
        *fanout_df.columns,
        "tins_through AS size_rank",
        "try_divide(pairs_through, pairs_total) AS cumulative_share",
    )


def tin_aliases(bundle: Bundle) -> DataFrame:
    """Return TIN IDs that share a tax number, with the lowest ID in each group.

    Reports grouped by ``tin_id`` count these organisations more than once. If ``spelling_count``
    is above 1, the price table also keeps their identical prices as separate rows. Numbers are
    compared by digits only and types case-insensitively; all-zero placeholders are ignored.
    """
    join_keys = ("number_type", "tax_number")
    tins = bundle.tins.select(
        col("id").alias("tin_id"),
        ascii_upper("tin_type").alias("number_type"),
        regexp_replace("tin_value", "[^0-9]", "").alias("tax_number"),
        *TIN_FIELDS,
    ).filter("number_type IS NOT NULL AND tax_number RLIKE '[1-9]'")
    alias_stats = tins.groupBy(*join_keys).agg(
        F.min("tin_id").alias("first_tin_id"),
        count("*").alias("id_count"),
        count_distinct(*TIN_FIELDS).alias("spelling_count"),
    )
    return lookup_join(tins, alias_stats.filter("id_count > 1"), join_keys).select(
        "tin_id", *alias_stats.columns
    )
