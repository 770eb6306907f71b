"""Filter a bundle by code and NPI lists, or the provider registry by specialty."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    get,
    lit,
    transform,
)

from rateloom.functions.text import folder_name
from rateloom.model.bundle import Bundle
from rateloom.model.dataset import count_bundle_files, write_bundle_files
from rateloom.model.inputs import Inputs, read_side_file
from rateloom.model.procedures import keep_listed_codes
from rateloom.model.providers import current_records, keep_listed_npis
from rateloom.operators.counts import row_counts
from rateloom.operators.joins import lookup_join
from rateloom.plans.ingest import read_lists
from rateloom.schemas import LINE_NO, MARKET_KEY, TAXONOMY_COLUMNS, TIN_RATE_FILE
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.csv_files import write_new_csv
from rateloom.sources.scratch import materialize, releases_scratch

# Taxonomy code prefixes for hospitals and the two other facility types the application lists.
FACILITY_SPECIALTIES = ("900", "910", "920")


@releases_scratch
def filter_bundle_by_lists(
    spark: SparkSession, bundle_folder: str, output: str, code_file: str, npi_file: str
) -> DataFrame:
    """Filter a bundle to the listed codes and providers, and write it to a new folder."""
    raw_tables = Inputs(spark, bundle_folder).raw_bundle()
    return write_filtered_bundle(
        raw_tables, *read_lists(spark, code_file, npi_file), output
    )


@releases_scratch
def select_facility_npis(
    spark: SparkSession,
    facility_file: str,
    output: str,
    *,
    specialties: Sequence[str] = FACILITY_SPECIALTIES,
) -> DataFrame:
    """Write an NPI list and a facility file per state for the given specialties."""
    selected = write_facility_selection(
        read_side_file(spark, facility_file), output, specialties
    )
    return log_report("selection", row_counts({"facilities": selected}))


def filter_bundle(bundle: Bundle, code_list: DataFrame, npi_list: DataFrame) -> Bundle:
    """Keep offers for listed codes and TINs with a listed NPI; drop orphaned and unused rows."""

    def filter_referenced(
        child_df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        return parent_df.join(
            child_df.select(col(foreign_key).alias("id")).distinct(), "id", "left_semi"
        )

    providers = materialize(keep_listed_npis(bundle.tin_npis(), npi_list))
    filtered = replace(
        bundle,
        billing_codes=materialize(keep_listed_codes(bundle.billing_codes, code_list)),
        tins=filter_referenced(providers, "tin_id", bundle.tins),
    )
    id_columns = (*TIN_RATE_FILE.fields, "code_id", "rate_metadata_id")
    offers = filtered.offers(repeats=True).select(*id_columns)
    offers = materialize(offers.distinct())
    providers = lookup_join(
        providers, offers.select("tin_id").distinct(), "tin_id", "left_semi"
    )
    return Bundle(
        billing_codes=filter_referenced(offers, "code_id", filtered.billing_codes),
        tins=filter_referenced(offers, "tin_id", bundle.tins),
        rates=filter_referenced(offers, "rate_id", bundle.rates),
        rate_metadata=filter_referenced(
            offers, "rate_metadata_id", bundle.rate_metadata
        ),
        plan_files=filter_referenced(offers, "file_id", bundle.plan_files),
        npi_tin=providers.selectExpr("string(npi) AS npi", "tin_id"),
        tin_rate_file=offers.select(*TIN_RATE_FILE.fields),
    )


def write_filtered_bundle(
    raw_tables: Mapping[str, DataFrame],
    code_list: DataFrame,
    npi_list: DataFrame,
    output: str,
) -> DataFrame:
    """Write the ``filter_bundle`` output as CSV; report ``rows_read`` and ``rows_kept``."""
    spark = code_list.sparkSession
    with files.publishing(spark, output) as staging_dir:
        write_bundle_files(
            filter_bundle(Bundle.from_raw(raw_tables), code_list, npi_list), staging_dir
        )
        input_counts = row_counts(raw_tables).withColumnRenamed(
            "row_count", "rows_read"
        )
        output_counts = count_bundle_files(spark, staging_dir).withColumnRenamed(
            "row_count", "rows_kept"
        )
        return log_report("filter", input_counts.join(output_counts, "table_name"))


def filter_facilities_by_specialty(
    facilities: DataFrame, specialties: Sequence[str]
) -> DataFrame:
    """Return the current records with a market and a taxonomy code matching a specialty prefix.

    ``matched_code`` is the first match, and ``matched_position`` its 1-based taxonomy column index.
    """
    codes = array(*TAXONOMY_COLUMNS)
    prefixes = lit(list(specialties))
    matches = transform(
        codes, lambda code: exists(prefixes, lambda prefix: code.startswith(prefix))
    )
    with_market = current_records(facilities).filter(
        "state IS NOT NULL AND city IS NOT NULL"
    )
    return (
        with_market.withColumn(
            "matched_position", array_position(matches, True).cast("int")
        )
        .filter("matched_position > 0")
        .withColumn("matched_code", get(codes, col("matched_position") - 1))
    )


def write_facility_selection(
    facilities: DataFrame,
    output: str,
    specialties: Sequence[str] = FACILITY_SPECIALTIES,
) -> DataFrame:
    """Write ``npi_lists`` and ``facilities`` as CSV partitioned by state; return selected NPIs."""
    selected = filter_facilities_by_specialty(facilities, specialties).withColumn(
        "in_state", folder_name("state")
    )
    selected = materialize(selected.hint("rebalance", "in_state"))
    records = selected.drop(LINE_NO, "matched_code", "matched_position")
    with files.publishing(facilities.sparkSession, output) as staging_dir:
        outputs = {
            "npi_lists": selected.select("npi", "in_state"),
            "facilities": records,
        }
        for name, df in outputs.items():
            write_new_csv(df, files.join(staging_dir, name), partition_by=["in_state"])
    return selected.select(
        "npi", *MARKET_KEY, "facility_name", "matched_code", "matched_position"
    )
