"""Reports on billing codes that the final table would drop or mislabel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, expr, lit, size

from rateloom.functions.text import ascii_upper
from rateloom.model.bundle import Bundle
from rateloom.model.procedures import lookup_entries, with_procedure_name
from rateloom.operators.dedupe import first_per_key
from rateloom.operators.joins import lookup_join
from rateloom.schemas import TIN_RATE_FILE
from rateloom.sources.scratch import materialize


def unnamed_codes(bundle: Bundle, lookup: DataFrame) -> DataFrame:
    """Return codes that have offers but no procedure name, with the likely lookup match."""
    entries = lookup_entries(lookup)
    codes = bundle.billing_codes.filter("billing_code IS NOT NULL")
    codes = lookup_join(
        codes, entries.withColumn("listed", lit(True)), "billing_code", "left"
    )
    offers = _get_offers_for_codes(
        codes.filter("procedure_name IS NULL"), bundle, "listed"
    )
    unnamed_df = offers.groupBy("billing_code").agg(
        count("*").alias("offer_count"),
        count_distinct("tin_id").alias("tin_count"),
        expr("if(any(listed), 'blank_name', 'not_listed') AS reason"),
    )
    candidates = entries.dropna().toDF("suggested_code", "suggested_name")
    candidates = candidates.withColumn("look", _normalize_code("suggested_code"))
    suggestions = first_per_key(candidates, "look", ["suggested_code"])
    unnamed_df = unnamed_df.withColumn("look", _normalize_code("billing_code"))
    return lookup_join(unnamed_df, suggestions, "look", "left").drop("look")


def code_system_collisions(bundle: Bundle, lookup: DataFrame) -> DataFrame:
    """Return billing codes that are priced in multiple code systems but can have only one name."""
    code_window = Window.partitionBy("billing_code")
    codes = (
        bundle.billing_codes.filter(
            "billing_code IS NOT NULL AND billing_code_type IS NOT NULL"
        )
        .withColumn("code_system", ascii_upper("billing_code_type"))
        .withColumn("systems", size(collect_set("code_system").over(code_window)))
    )
    offers = _get_offers_for_codes(
        codes.filter("systems > 1"), bundle, "code_system", "negotiated_rate"
    )
    rate_stats = offers.groupBy("billing_code", "code_system").agg(
        count("*").alias("offer_count"),
        F.min("negotiated_rate").alias("min_rate"),
        F.max("negotiated_rate").alias("max_rate"),
    )
    code_stats = rate_stats.withColumn("system_count", count("*").over(code_window))
    return with_procedure_name(code_stats.filter("system_count > 1"), lookup)


def _get_offers_for_codes(codes: DataFrame, bundle: Bundle, *columns: str) -> DataFrame:
    """Return the offers for a small subset of codes, deduplicating links after filtering."""
    offers = bundle.with_tables(billing_codes=materialize(codes)).offers(repeats=True)
    return offers.select(*TIN_RATE_FILE.fields, "billing_code", *columns).distinct()


def _normalize_code(column: str) -> Column:
    """Normalize what spreadsheets tend to alter: surrounding spaces, leading zeros and case."""
    return ascii_upper(expr(f"trim(LEADING '0' FROM trim({column}))"))
