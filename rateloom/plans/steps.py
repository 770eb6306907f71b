"""Run individual pipeline steps on a folder of input tables to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rateloom.functions.text import concat_non_null
from rateloom.functions.values import to_npi
from rateloom.model.bundle import validate_rows, select_loadable_rows
from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs
from rateloom.model.prices import keep_unmodified, with_facilities
from rateloom.model.procedures import keep_listed_codes, keep_named, with_procedure_name
from rateloom.model.providers import keep_listed_npis, registry_records, with_npi
from rateloom.operators import columns, counts
from rateloom.operators.dedupe import count_copies, last_per_key
from rateloom.plans import audits
from rateloom.plans.combine import export_table, query_dataset
from rateloom.plans.dedupe import count_duplicates
from rateloom.plans.ingest import whole_bundle
from rateloom.plans.load import load_delivery
from rateloom.schemas import (
    BUNDLE_TABLES,
    BundleTable,
    CODE_KEY,
    CODE_FIELDS,
    FILE_FIELDS,
    LINE_NO,
    OMITTED_IDENTIFIER_COLUMNS,
    PRICE_COLUMNS,
    RATES,
    RATE_METADATA,
    TAXONOMY_COLUMNS,
    TERMS_FIELDS,
    TIN_FIELDS,
    TIN_RATE_FILE,
)
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header, write_csv
from rateloom.sources.scratch import scratch_path
from rateloom.sources.stored import StoredTable

_LINK_COLUMNS = TIN_RATE_FILE.fields
_OFFER_COLUMNS = (
    *FILE_FIELDS,
    *TIN_FIELDS,
    *CODE_FIELDS,
    *TERMS_FIELDS,
    "negotiated_rate",
)


def facilities_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize all missing-value markers in the registry to null."""
    return columns.normalize_missing(Inputs(spark, folder).facilities())


def npis_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the NPI of each ``npi_tin`` row as an integer, or null if it is invalid."""
    return Inputs(spark, folder).table("npi_tin").withColumn("npi_value", to_npi("npi"))


def typed_rates_and_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Cast rates and expiration dates, adding a rejection reason to invalid rows."""
    inputs = Inputs(spark, folder)
    rates, terms = (
        validate_rows(inputs.table(table.name), table).withColumn(
            "table_name", lit(table.name)
        )
        for table in (RATES, RATE_METADATA)
    )
    validated = rates.drop("given").unionByName(
        terms.drop("given"), allowMissingColumns=True
    )
    return validated.select(
        "table_name", LINE_NO, "negotiated_rate", "expiration_date", "reason"
    )


def combined_taxonomy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each registry record's taxonomy codes into one string."""
    combined = concat_non_null(*TAXONOMY_COLUMNS).alias("combined_taxonomy_codes")
    return registry_records(Inputs(spark, folder).facilities()).select(
        LINE_NO, "npi", combined
    )


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the links, treating nulls as equal."""
    return Inputs(spark, folder).bundle().tin_rate_file.distinct()


def first_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid row for each rate id."""
    return select_loadable_rows(Inputs(spark, folder).table("rates"), RATES)


def last_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last registry row per NPI, using the procedure lookup's deduplication rule."""
    records = registry_records(Inputs(spark, folder).facilities())
    return last_per_key(records.select("npi", LINE_NO, "facility_name"), "npi")


def repeated_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate rows in each bundle file, excluding first occurrences."""
    inputs = Inputs(spark, folder)

    def count_table_duplicates(table: BundleTable) -> DataFrame:
        df = columns.normalize_missing(inputs.table(table.name))
        return count_duplicates(count_copies(df.select(*table.fields))).selectExpr(
            f"'{table.filename}' AS filename",
            "rows_before - rows_after AS duplicates_removed",
        )

    return columns.union_all(map(count_table_duplicates, BUNDLE_TABLES))


def input_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each input table."""
    inputs = Inputs(spark, folder)
    tables = inputs.raw_bundle() | inputs.tables("facilities", "procedure_lookup")
    return columns.union_all(
        counts.shape(df.drop(LINE_NO), "input").select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def joined_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Join the seven tables, pairing each offer with each distinct ``npi_tin`` row of its TIN."""
    offers = Inputs(spark, folder).bundle().provider_offers()
    return offers.select(
        *_LINK_COLUMNS, "code_id", "rate_metadata_id", *_OFFER_COLUMNS, "npi"
    )


def joined_price_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 18 price columns from the seven-table join, before deduplication."""
    return joined_offers(spark, folder).select(*PRICE_COLUMNS)


def distinct_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combined prices."""
    return Inputs(spark, folder).prices().rows()


def distinct_price_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct combined prices."""
    return audits.price_count(Inputs(spark, folder).prices())


def providers_with_npi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``npi_tin`` rows that have an NPI."""
    return with_npi(Inputs(spark, folder).bundle().npi_tin)


def providers_with_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Join all registry columns onto ``npi_tin``, keeping the NPI columns from both sides."""
    inputs = Inputs(spark, folder)
    return with_facilities(inputs.bundle().npi_tin, inputs.facilities())


def enriched_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join the combined prices to the registry on NPI."""
    inputs = Inputs(spark, folder)
    return inputs.prices().enriched(inputs.facilities()).rows()


def facility_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the price and registry rows that have an NPI, and the rows their join produces."""
    inputs = Inputs(spark, folder)
    audit = audits.enrich_counts(
        inputs.prices().weighted_providers(), inputs.facilities()
    )
    return audit.select("price_rows", "facility_rows", "output_rows")


def facilities_without_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the registry identifier columns that the final table omits."""
    return columns.drop_if_present(
        Inputs(spark, folder).facilities(), OMITTED_IDENTIFIER_COLUMNS
    )


def facilities_without_taxonomies(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the registry's 15 taxonomy columns, all of which must be present."""
    inputs = Inputs(spark, folder)
    return columns.drop_required(inputs.facilities(), TAXONOMY_COLUMNS, "the registry")


def offer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each offer's procedure name by billing code, or null if there is no match."""
    inputs = Inputs(spark, folder)
    offers = with_procedure_name(inputs.bundle().offers(), inputs.lookup())
    return offers.select(*_LINK_COLUMNS, "billing_code", "procedure_name")


def offer_names_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer with its procedure name as the first column."""
    offers = offer_names(spark, folder)
    return columns.insert_column(offers, 0, "procedure_name", col("procedure_name"))


def named_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers whose code has a procedure name."""
    inputs = Inputs(spark, folder)
    return keep_named(inputs.bundle().offers(), inputs.lookup()).select(
        *_LINK_COLUMNS, "procedure_name"
    )


def unmodified_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers without a modifier."""
    inputs = Inputs(spark, folder)
    return keep_unmodified(inputs.bundle().offers()).select(
        *_LINK_COLUMNS, "negotiated_rate"
    )


def filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the enriched prices removed by the name filter and then by the modifier filter."""
    inputs = Inputs(spark, folder)
    return audits.filter_funnel(inputs.prices(), inputs.facilities(), inputs.lookup())


def document_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the documents into the seven tables and join them into offers."""
    offers = whole_bundle(Inputs(spark, folder).documents()).offers(repeats=True)
    return offers.select(*_OFFER_COLUMNS)


def listed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document items whose code is in the code list."""
    inputs = Inputs(spark, folder)
    items = keep_listed_codes(inputs.documents().items(), inputs.table("code_list"))
    return items.select("doc_id", "item_no", *CODE_KEY)


def listed_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TIN-NPI pairs whose NPI is in the NPI list."""
    inputs = Inputs(spark, folder)
    return keep_listed_npis(inputs.bundle().tin_npis(), inputs.table("npi_list"))


def new_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inputs into a new dataset and return the row counts of its seven typed tables."""
    dataset = Dataset.in_scratch(spark)
    load_delivery(Inputs(spark, folder).raw_bundle(), dataset)
    return counts.row_counts(dataset.bundle().tables())


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the registry rows that have an NPI to a stored table and read them back."""
    table = StoredTable.in_scratch(spark, "records")
    table.replace(registry_records(Inputs(spark, folder).facilities()))
    return table.read()


def stored_current_links(spark: SparkSession, folder: str) -> DataFrame:
    """Store all links, then overwrite the table with a query that filters it to current files."""
    bundle = Inputs(spark, folder).bundle()
    dataset = Dataset.in_scratch(spark)
    dataset.table("links").replace(bundle.tin_rate_file)
    dataset.table("current_files").replace(bundle.current().plan_files)
    query = "SELECT * FROM links WHERE file_id IN (SELECT id FROM current_files)"
    return query_dataset(spark, dataset.path, query, into="links")


def stored_npi_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the ``npi`` column of three tables to one stored table, keeping duplicates."""
    table = StoredTable.in_scratch(spark, "mentions")
    for name, df in (
        Inputs(spark, folder).tables("npi_tin", "facilities", "npi_list").items()
    ):
        table.append(df.select(lit(name).alias("table_name"), "npi"))
    return table.read()


def written_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loaded rates as CSV and read them back."""
    path = scratch_path(spark, "rates")
    write_csv(first_rates(spark, folder), path)
    return read_by_header(spark, path, types={"negotiated_rate": "number"})


def exported_tins(spark: SparkSession, folder: str) -> DataFrame:
    """Store the loaded TINs as a table, export it to ``tins.csv`` and read it back."""
    dataset = Dataset.in_scratch(spark)
    export_dir = scratch_path(spark, "export")
    dataset.table("tins").replace(Inputs(spark, folder).bundle().tins)
    export_table(spark, dataset.path, "tins", export_dir)
    return read_by_header(spark, files.join(export_dir, "tins.csv"))
