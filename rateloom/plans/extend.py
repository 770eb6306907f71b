"""Append downloaded documents to a stored bundle whose ids were generated by another tool."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from rateloom.functions.digests import content_id
from rateloom.functions.text import from_json_list, to_json_list
from rateloom.model.bundle import Bundle, join_by_id
from rateloom.model.dataset import Dataset
from rateloom.model.documents import Documents
from rateloom.model.inputs import read_documents
from rateloom.operators.counts import count_tables
from rateloom.operators.joins import lookup_join
from rateloom.plans.ingest import to_bundle
from rateloom.schemas import (
    BUNDLE_TABLES,
    CODE_FIELDS,
    FILE_FIELDS,
    KEYED_TABLES,
    RATE_FIELDS,
    TERMS_FIELDS,
    TIN_FIELDS,
    BundleTable,
)
from rateloom.session import log_report, map_concurrently, create_small_dataframe
from rateloom.sources.scratch import materialize, releases_scratch

_LIST_COLUMNS = ("service_code", "billing_code_modifier")
_ID_COLUMN_BY_TABLE = {
    "plan_files": "file_id",
    "tins": "tin_id",
    "billing_codes": "code_id",
    "rate_metadata": "rate_metadata_id",
    "rates": "rate_id",
}


@releases_scratch
def extend_bundle_from_documents(
    spark: SparkSession,
    document_folder: str,
    dataset: str,
    *,
    manifest: str | None = None,
    listed_only: bool = False,
) -> DataFrame:
    """Append quotes from JSON files to a loaded dataset, reusing its ids for matching content.

    This keeps provider, code and rate ids stable across months. Returns the number of rows
    matched and added for each table.
    """
    documents = read_documents(
        spark, document_folder, manifest, listed_only=listed_only
    )
    return extend_dataset(Dataset(spark, dataset), documents)


def extend_dataset(dataset: Dataset, documents: Documents) -> DataFrame:
    """Append each quote whose group has an NPI, without modifying or duplicating stored rows.

    A file, code, TIN, set of terms or rate reuses the lowest stored id with the same content, or
    gets a new id. A TIN without a tax number never matches a stored TIN, and is identified by its
    type and NPIs. An interrupted run is safe to retry.
    """
    spark = dataset.spark
    dataset.create()
    delivery = dataset.next_delivery()
    member_npis = when(isnull("tin_value"), sort_array("npis"))
    groups = (
        documents.groups().filter("size(npis) > 0").withColumn("members", member_npis)
    )
    incoming = to_bundle(documents, documents.items(), groups, (*TIN_FIELDS, "members"))
    stored = dataset.bundle()
    tables = _remap_to_stored_ids(
        incoming, stored, _get_or_create_id_salt(dataset)
    ).tables()
    stored_tin_npis = stored.tin_npis().withColumn("npi", col("npi").cast("string"))

    def append_new_rows(table: BundleTable) -> dict[str, DataFrame]:
        df = incoming_df = materialize(tables[table.name], dense=True)
        if table.name == "npi_tin":
            df = df.join(stored_tin_npis, list(table.fields), "left_anti")
        key_cols = ["id"] if table.keyed else table.fields
        if table.name == "tin_rate_file":
            df = _find_new_links(df, stored.tin_rate_file)
            key_cols = []
        dataset.stage_absent(table, df, key_cols, delivery, "")()
        added_df = dataset.table(table.name).read().filter(col("delivery") == delivery)
        return {table.name: incoming_df, f"{table.name} added": added_df}

    results = map_concurrently(spark, append_new_rows, BUNDLE_TABLES)
    dataset.quarantine_documents(documents.unreadable())
    counts = count_tables(
        {label: df for result in results for label, df in result.items()}
    )
    report = create_small_dataframe(
        spark,
        (
            (name, counts[name] - counts[f"{name} added"], counts[f"{name} added"])
            for name in tables
        ),
        "table_name string, rows_matched bigint, rows_added bigint",
    )
    dataset.record_load(delivery, report)
    return log_report(f"delivery {delivery}", report)


def get_added_links(dataset: Dataset, delivery: int) -> DataFrame:
    """Return details of a delivery's links. Each of the five ids is null unless it pre-existed."""
    bundle = dataset.bundle()

    def with_earlier_id(table_name: str) -> DataFrame:
        earlier_id = when(col("delivery") < delivery, col("id"))
        return (
            dataset.table(table_name)
            .read()
            .withColumn(f"earlier_{table_name}", earlier_id)
            .drop("delivery")
        )

    links = dataset.table("tin_rate_file").read().filter(col("delivery") == delivery)
    annotated_tables = {
        table.name: with_earlier_id(table.name) for table in KEYED_TABLES
    }
    offers = bundle.with_tables(tin_rate_file=links, **annotated_tables).offers(
        repeats=True
    )
    npi_counts = bundle.tin_npis().groupBy("tin_id").agg(count("*").alias("npi_count"))
    return lookup_join(offers, npi_counts, "tin_id").selectExpr(
        "url",
        "billing_code",
        "tin_value",
        "negotiated_rate",
        "npi_count",
        *(
            f"earlier_{table_name} AS {id_col}"
            for table_name, id_col in _ID_COLUMN_BY_TABLE.items()
        ),
    )


def _find_new_links(links: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Return the links that are not yet stored. Only stored links for the same files are shuffled."""
    incoming_file_ids, stored_file_ids = (
        df.select("file_id").distinct() for df in (links, stored_links)
    )
    candidate_links = lookup_join(
        stored_links,
        materialize(incoming_file_ids.join(stored_file_ids, "file_id")),
        "file_id",
        "left_semi",
    )
    return links.join(candidate_links, links.columns, "left_anti")


def _get_or_create_id_salt(dataset: Dataset) -> Column:
    """Return the per-dataset salt that keeps new ids stable and distinct from other tools' ids."""
    table = dataset.table("id_salt")
    if not table.exists():
        table.replace(
            create_small_dataframe(dataset.spark, [(uuid.uuid4().hex,)], "salt string")
        )
    return lit(table.read().first().salt).alias("salt")


def _remap_to_stored_ids(incoming: Bundle, stored: Bundle, salt: Column) -> Bundle:
    def resolve_ids(
        incoming_df: DataFrame, stored_df: DataFrame, fields: Sequence[str]
    ) -> DataFrame:
        """Add ``stored_id``: the lowest stored id with the same content, or a new salted id."""
        content_hash = content_id(*fields).alias("content")
        min_ids = stored_df.groupBy(content_hash).agg(F.min("id").alias("lowest"))
        # Content hashes are nearly unique, so a plain join can reuse the aggregation's shuffle.
        joined = incoming_df.select("*", content_hash).join(min_ids, "content", "left")
        stored_id = coalesce("lowest", content_id(salt, "id")).alias("stored_id")
        return materialize(joined.select("id", stored_id, *fields), dense=True)

    def remap_foreign_keys(df: DataFrame, **id_mappings: DataFrame) -> DataFrame:
        for foreign_key, id_mapping in id_mappings.items():
            df = join_by_id(df, id_mapping.select("id", "stored_id"), foreign_key)
            df = df.drop(foreign_key).withColumnRenamed("stored_id", foreign_key)
        return df

    codes, terms, tins, plans = map_concurrently(
        stored.rates.sparkSession,
        lambda args: resolve_ids(*args),
        [
            (incoming.billing_codes, stored.billing_codes, CODE_FIELDS),
            (
                incoming.rate_metadata,
                _normalize_list_columns(stored.rate_metadata),
                TERMS_FIELDS,
            ),
            (incoming.tins, stored.tins.filter("tin_value IS NOT NULL"), TIN_FIELDS),
            (incoming.plan_files, stored.plan_files, FILE_FIELDS),
        ],
    )
    rates = remap_foreign_keys(incoming.rates, code_id=codes, rate_metadata_id=terms)
    rates = resolve_ids(rates, stored.rates, RATE_FIELDS)
    keyed_tables = (codes, tins, rates, terms, plans)
    return Bundle(
        *(df.drop("id").withColumnRenamed("stored_id", "id") for df in keyed_tables),
        npi_tin=remap_foreign_keys(incoming.npi_tin, tin_id=tins),
        tin_rate_file=remap_foreign_keys(
            incoming.tin_rate_file, file_id=plans, tin_id=tins, rate_id=rates
        ),
    )


def _normalize_list_columns(terms: DataFrame) -> DataFrame:
    """Normalize list columns to the documents' JSON format, dropping rows that fail to parse."""
    for name in _LIST_COLUMNS:
        terms = terms.withColumn("elements", from_json_list(name))
        terms = terms.filter(isnull(name) | isnotnull("elements"))
        terms = terms.withColumn(name, to_json_list("elements"))
    return terms.drop("elements")
