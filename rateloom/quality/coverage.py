"""Reports on whether listed providers and procedures reach the final table, and if not, why."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rateloom.model.bundle import Bundle, join_by_id
from rateloom.model.procedures import (
    keep_listed_codes,
    listed_codes,
    with_procedure_name,
)
from rateloom.model.providers import keep_listed_npis, listed_npis, with_npi
from rateloom.operators.joins import lookup_join
from rateloom.sources.scratch import materialize


def listed_provider_coverage(
    bundle: Bundle, facilities: DataFrame, lookup: DataFrame, npi_list: DataFrame
) -> DataFrame:
    """Count each listed NPI's loaded TINs, their offers, and the offers in the final table.

    ``status`` is the first failed check: ``no_tin``, ``no_offer``, ``no_named_offer``,
    ``only_modified`` or ``no_record``. It is ``shown`` if all checks pass. A provider without a
    registry record still reaches the final table, but with no name or location.
    """
    tin_counts = (
        _with_filter_flags(bundle, lookup)
        .offer_counts("is_named", "is_plain")
        .groupBy("tin_id")
    )
    tin_counts = tin_counts.agg(
        _count_offers_where("true").alias("offer_count"),
        _count_offers_where("is_named").alias("named_count"),
        _count_offers_where("is_named AND is_plain").alias("shown_count"),
    )
    listed_tin_npis = join_by_id(
        keep_listed_npis(bundle.tin_npis(), npi_list), bundle.tins, "tin_id"
    )
    npi_counts = (
        lookup_join(listed_tin_npis, tin_counts, "tin_id", "left")
        .groupBy("npi")
        .agg(
            count("*").alias("tin_count"),
            *(F.sum(name).alias(name) for name in tin_counts.drop("tin_id").columns),
        )
    )
    registry_counts = (
        with_npi(facilities).groupBy("npi").agg(count("*").alias("record_count"))
    )
    coverage_df = (
        listed_npis(npi_list)
        .join(npi_counts, "npi", "left")
        .join(registry_counts, "npi", "left")
    )
    status = _coverage_status(
        tin_count="no_tin",
        offer_count="no_offer",
        named_count="no_named_offer",
        shown_count="only_modified",
        record_count="no_record",
    )
    return coverage_df.fillna(0).withColumn("status", status)


def listed_code_coverage(
    bundle: Bundle, lookup: DataFrame, code_list: DataFrame
) -> DataFrame:
    """Count each listed billing code's offers, and how many reach the final table.

    ``status`` is the first failed check: ``no_offer``, ``no_name``, ``only_modified`` or
    ``no_provider`` (no TIN with a qualifying offer has an NPI). It is ``shown`` if all checks pass.
    """
    filtered_bundle = bundle.with_tables(
        billing_codes=keep_listed_codes(bundle.billing_codes, code_list)
    )
    tin_counts = _with_filter_flags(filtered_bundle, lookup).offer_counts(
        "billing_code", "is_named", "is_plain"
    )
    tins_with_npi = bundle.tin_npis().selectExpr("tin_id", "true AS has_npi").distinct()
    code_counts = (
        lookup_join(tin_counts, tins_with_npi, "tin_id", "left")
        .groupBy("billing_code")
        .agg(
            _count_offers_where("true").alias("offer_count"),
            _count_offers_where("is_named").alias("named_count"),
            _count_offers_where("is_named AND is_plain").alias("unmodified_count"),
            _count_offers_where("is_named AND is_plain AND has_npi").alias(
                "shown_count"
            ),
        )
    )
    coverage_df = (
        listed_codes(code_list)
        .select("billing_code")
        .join(code_counts, "billing_code", "left")
    )
    status = _coverage_status(
        offer_count="no_offer",
        named_count="no_name",
        unmodified_count="only_modified",
        shown_count="no_provider",
    )
    return coverage_df.fillna(0).withColumn("status", status)


def _with_filter_flags(bundle: Bundle, lookup: DataFrame) -> Bundle:
    """Add a flag for each of the final table's two filters: ``is_named`` and ``is_plain``."""
    codes = with_procedure_name(bundle.billing_codes, lookup)
    rate_metadata = bundle.rate_metadata
    return bundle.with_tables(
        billing_codes=materialize(
            codes.withColumn("is_named", isnotnull("procedure_name"))
        ),
        rate_metadata=rate_metadata.withColumn(
            "is_plain", isnull("billing_code_modifier")
        ),
    )


def _count_offers_where(condition: str) -> Column:
    return F.sum(when(expr(condition), col("offer_count")))


def _coverage_status(**status_by_column: str) -> Column:
    failure_statuses = (
        when(col(column) == 0, status) for column, status in status_by_column.items()
    )
    return coalesce(*failure_statuses, lit("shown"))
