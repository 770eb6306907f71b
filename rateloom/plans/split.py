"""Convert rate documents to splittable JSON Lines, with one self-contained item per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
    struct,
    to_json,
)

from rateloom.model.documents import Documents, explode_entries, explode_group_ids
from rateloom.model.inputs import read_documents
from rateloom.operators.counts import total
from rateloom.operators.joins import fanout_join
from rateloom.schemas import CODE_KEY, CODE_FIELDS, HEADER_FIELDS
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.csv_files import write_new_csv
from rateloom.sources.document_files import write_document_lines
from rateloom.sources.scratch import materialize, releases_scratch

_ITEM_COLUMNS = ("doc_id", "item_no", *CODE_FIELDS)


@releases_scratch
def split_rate_documents(
    spark: SparkSession,
    document_folder: str,
    output: str,
    *,
    manifest: str | None = None,
) -> DataFrame:
    """Split JSON files of any size into one single-line document per item.

    Lines are written to ``records`` in the output folder, and unreadable documents are listed in
    ``quarantine/documents.csv``. The output folder is valid input for any job that reads a folder
    of documents. Returns the record and quote counts.
    """
    records = write_item_records(
        read_documents(spark, document_folder, manifest), output
    )
    counts = records.agg(
        count("*").alias("records"), total("quote_count").alias("quotes")
    )
    return log_report("split", counts)


def write_item_records(documents: Documents, output: str) -> DataFrame:
    """Write the ``build_item_records`` output and the quarantine, and return the records."""
    records = materialize(build_item_records(documents), long_rows=True)
    with files.publishing(records.sparkSession, output) as staging_dir:
        parts = records.selectExpr("*", "item_no - 1 AS items_before", "record AS body")
        write_document_lines(parts, staging_dir)
        write_new_csv(
            documents.unreadable(),
            files.join(staging_dir, "quarantine", "documents.csv"),
        )
    return records.drop("url", "filename")


def build_item_records(documents: Documents) -> DataFrame:
    """Build one row per item with its code, ``quote_count`` and JSON ``record``.

    The record keeps the source structure and holds the header and one item, with provider groups
    inlined. Aggregations collect only one item's content, regardless of document size.
    """
    entries = explode_entries(documents.items())
    group_refs = explode_group_ids(
        entries.select(*_ITEM_COLUMNS, "entry_no", "provider_references")
    )
    referenced_groups = fanout_join(
        group_refs, documents.definitions(), ["doc_id", "group_id"]
    )
    entry_parts = entries.drop("provider_references").unionByName(
        referenced_groups.drop("group_id"), allowMissingColumns=True
    )
    array_aggs = (
        array_compact(flatten(sort_array(collect_list(name)))).alias(name)
        for name in ("provider_groups", "negotiated_prices")
    )
    resolved = (
        entry_parts.repartition("doc_id", "item_no")
        .groupBy(*_ITEM_COLUMNS, "entry_no")
        .agg(*array_aggs)
    )
    entry_expr = "struct(entry_no, struct(provider_groups, negotiated_prices) AS entry)"
    items = resolved.groupBy(*_ITEM_COLUMNS).agg(
        expr(
            "sum(bigint(size(provider_groups)) * size(negotiated_prices)) AS quote_count"
        ),
        expr(
            f"sort_array(collect_list({entry_expr}) FILTER (WHERE entry_no >= 0)) AS entries"
        ),
    )
    item = struct(*CODE_FIELDS, col("entries.entry").alias("negotiated_rates"))
    record = to_json(struct(*HEADER_FIELDS, array(item).alias("in_network")))
    return documents.with_header(items).select(
        "doc_id",
        "item_no",
        *CODE_KEY,
        "quote_count",
        record.alias("record"),
        "url",
        "filename",
    )
