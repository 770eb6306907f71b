"""Export a bundle as nested JSON rate documents, one gzipped document per plan file.

A document is never collected into a single row. Its fragments are range-partitioned and sorted,
each task writes its range as gzip members, and the members are concatenated into the final file.

A fragment is either an array *element* (a provider reference or an entry) or a *prefix*, the JSON
text between two arrays. A prefix shares the sort key of the element that follows it, so each task
can determine which elements need a comma without reading the preceding partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from rateloom.functions.text import folder_name, from_json_list, plain_decimal
from rateloom.functions.values import to_number
from rateloom.model.bundle import Bundle, join_by_id
from rateloom.model.documents import explode_entries, explode_group_ids
from rateloom.model.inputs import Inputs, read_documents
from rateloom.operators.columns import union_all
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.sizes import fits_broadcast, choose_partition_count
from rateloom.schemas import CODE_FIELDS, HEADER_FIELDS, TERMS_FIELDS, TIN_FIELDS
from rateloom.session import map_concurrently
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header, write_new_csv
from rateloom.sources.scratch import materialize, scratch_scope

DOCUMENTS, MANIFEST = "documents", "manifest.csv"

_SORT_COLUMNS = ("name", "part", "item_no", "element_no")
_REFERENCES, _ITEMS, _END = range(3)
_IN_NETWORK_PREFIX = '],"in_network":['
_ITEM_KEY = ["doc_id", "item_no"]
# Maximum array length when batching the numbers of the items that reference a provider.
_ITEMS_PER_ROW = 4096


def export_rate_documents(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write a bundle's offers as JSON documents, for tools that read only the published format.

    The output folder is published atomically. It contains ``documents`` and a ``manifest.csv``
    with each document's ``path``, ``file_id``, ``filename`` and ``url``. Each TIN becomes a
    provider reference, each code an item, and each rate an entry. Returns the counts and rate sum
    for each item, as read back from the exported files.
    """
    with scratch_scope(spark), files.publishing(spark, output) as staging_folder:
        write_documents(Inputs(spark, folder).bundle(), staging_folder)
    return read_exported_items(spark, output)


def write_documents(bundle: Bundle, folder: str) -> None:
    """Write the documents and their manifest to a new folder."""
    spark = bundle.rates.sparkSession
    lines = _build_document_lines(bundle)

    files.make_folder(spark, files.join(folder, DOCUMENTS))
    with files.work_folder(spark, folder) as temp_folder:
        lines.write.mode("append").partitionBy("name").text(
            temp_folder, compression="gzip"
        )

        def concatenate_parts(subfolder: str) -> None:
            part_files = files.data_files(spark, files.join(temp_folder, subfolder))
            # Part file names contain the partition id, which follows the range order.
            part_files.sort(key=lambda part: int(part.name.split("-")[1]))
            target_path = files.join(folder, DOCUMENTS, subfolder.removeprefix("name="))
            files.concatenate(spark, part_files, target_path)

        map_concurrently(
            spark,
            concatenate_parts,
            (name for name in files.names(spark, temp_folder) if "=" in name),
        )
    path = concat(lit(f"{DOCUMENTS}/"), _document_filename()).alias("path")
    plan_files = bundle.plan_files.withColumnRenamed("id", "file_id")
    write_new_csv(
        plan_files.select(path, "file_id", "filename", "url"),
        files.join(folder, MANIFEST),
    )


def read_exported_items(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents in an output folder and return one summary row per item."""
    manifest = read_by_header(spark, files.join(output, MANIFEST))
    documents = read_documents(spark, files.join(output, DOCUMENTS))
    entries = explode_entries(documents.items())
    prices = entries.selectExpr(
        *_ITEM_KEY,
        *CODE_FIELDS,
        "size(provider_references) AS quotes",
        "inline(negotiated_prices)",
    )
    rate = to_number("negotiated_rate").cast("decimal(28, 10)")
    item_stats = prices.groupBy(*_ITEM_KEY, *CODE_FIELDS).agg(
        expr("count(*) AS entry_count"),
        expr("sum(quotes) AS quote_count"),
        expr("sum(if(size(billing_code_modifier) > 0, quotes, 0)) AS modified_count"),
        F.sum(rate * col("quotes").cast("decimal(9, 0)")).alias("rate_sum"),
    )
    item_stats = item_stats.join(
        _count_providers(entries, documents.definitions()), _ITEM_KEY, "left"
    )

    doc_id = xxhash64(substring_index("path", "/", -1)).alias("doc_id")
    headers = documents.readable().join(manifest.select(doc_id, "file_id"), "doc_id")
    return lookup_join(item_stats, headers, "doc_id").selectExpr(
        "file_id",
        "payer",
        "last_updated_on",
        *CODE_FIELDS,
        "entry_count",
        "quote_count",
        "modified_count",
        "nvl(npis, 0) AS provider_count",
        "rate_sum",
    )


def _count_providers(entries: DataFrame, definitions: DataFrame) -> DataFrame:
    """Count each item's distinct NPIs as ``npis``, without shuffling the (item, NPI) pairs."""
    items_by_group = (
        explode_group_ids(entries)
        .groupBy("doc_id", "group_id", expr(f"item_no DIV {_ITEMS_PER_ROW} AS block"))
        .agg(collect_set("item_no").alias("item_nos"))
    )
    group_npis = definitions.selectExpr(
        "doc_id", "group_id", "explode(flatten(provider_groups.npi)) AS npi"
    )
    items_by_npi = fanout_join(
        items_by_group.drop("block"), group_npis, ["doc_id", "group_id"]
    )
    items_by_npi = materialize(items_by_npi.drop("group_id"), dense=True)
    pair_count = items_by_npi.agg(F.sum(size("item_nos"))).first()[0] or 0
    partition_count = choose_partition_count(entries.sparkSession, pair_count)
    partitioned = items_by_npi.repartitionByRange(partition_count, "doc_id", "npi")
    pairs = partitioned.select(
        "doc_id", "npi", explode("item_nos").alias("item_no")
    ).distinct()
    return pairs.groupBy(_ITEM_KEY).agg(count("npi").alias("npis"))


def _build_document_lines(bundle: Bundle) -> DataFrame:
    """Return each ``line`` with its document's ``name``, sorted within and across partitions."""

    def to_array(name: str) -> Column:
        return coalesce(from_json_list(name), when(isnotnull(name), array(name)))

    array_cols = {
        name: to_array(name) for name in ("service_code", "billing_code_modifier")
    }
    terms_json = substr(_to_json_with_nulls(struct(*TERMS_FIELDS)), lit(2)).alias(
        "terms"
    )
    terms = _with_surrogate_key(
        bundle.rate_metadata.withColumns(array_cols).select("id", terms_json),
        "terms_no",
    )
    fragments = _build_json_fragments(
        bundle.with_tables(rate_metadata=terms.drop("terms"))
    )
    if fits_broadcast(terms_lookup := terms.drop("id")):
        partitioned = fragments.repartitionByRange(*_SORT_COLUMNS).join(
            broadcast(terms_lookup), "terms_no", "left"
        )
    else:
        partitioned = lookup_join(
            fragments, terms_lookup, "terms_no", "left"
        ).repartitionByRange(*_SORT_COLUMNS)

    entry_json = concat(
        lit('{"negotiated_prices":[{"negotiated_rate":'),
        "rate",
        lit(","),
        "terms",
        lit('],"provider_references":'),
        "text",
        lit("}"),
    )
    is_first = (
        row_number().over(Window.partitionBy(*_SORT_COLUMNS).orderBy("is_element")) == 1
    )
    line = concat_ws(
        "", when(is_first & col("is_element"), ","), coalesce(entry_json, "text")
    )
    lines = partitioned.withColumn("line", line).sortWithinPartitions(
        *_SORT_COLUMNS, "is_element"
    )
    return lines.select("name", "line")


def _build_json_fragments(bundle: Bundle) -> DataFrame:
    """Build each fragment's JSON ``text``. An entry's text excludes its ``rate`` and terms."""
    item_json = _json_object_prefix(struct(*CODE_FIELDS), "negotiated_rates").alias(
        "item"
    )
    codes = bundle.billing_codes.select("id", item_json)
    items = _with_surrogate_key(codes.select("item").distinct(), "item_no")
    codes = materialize(lookup_join(codes, items, "item").drop("item"))
    rate = coalesce(plain_decimal("negotiated_rate"), lit("null")).alias("rate")
    entries = (
        bundle.with_tables(billing_codes=codes)
        .offers_per("file_id")
        .groupBy("rate_id", "file_id", "item_no", "terms_no", "negotiated_rate")
        .agg(sort_array(collect_list("tin_id")).alias("tin_ids"))
        .select("file_id", "item_no", "terms_no", rate, "tin_ids")
    )
    entries = _with_surrogate_key(entries, "element_no")
    references = _with_surrogate_key(
        _build_provider_references(bundle, entries), "element_no"
    )

    def get_first_elements(elements: DataFrame, *group_cols: str) -> DataFrame:
        return materialize(
            elements.groupBy(*group_cols).agg(F.min("element_no").alias("element_no"))
        )

    plan_files = bundle.plan_files.withColumnRenamed("id", "file_id")
    plan_files = plan_files.join(
        get_first_elements(references, "file_id"), "file_id", "left"
    )
    header = _json_object_prefix(struct(*HEADER_FIELDS), "provider_references")
    footer = when(isnull("element_no"), _IN_NETWORK_PREFIX + "]}").otherwise("]}]}")
    item_starts = lookup_join(
        get_first_elements(entries, "file_id", "item_no"), items, "item_no"
    )
    is_first_item = col("item_no") == F.min("item_no").over(
        Window.partitionBy("file_id")
    )
    item_prefix = concat(
        when(is_first_item, _IN_NETWORK_PREFIX).otherwise("]},"), "item"
    )
    return union_all(
        [
            _placed(plan_files, _REFERENCES, header),
            _placed(references, _REFERENCES, col("text"), is_element=True),
            _placed(item_starts, _ITEMS, item_prefix),
            _placed(
                entries, _ITEMS, _to_json_with_nulls(col("tin_ids")), is_element=True
            ),
            _placed(plan_files, _END, footer),
        ]
    )


def _build_provider_references(bundle: Bundle, entries: DataFrame) -> DataFrame:
    """Build the provider reference JSON ``text`` for each TIN that has an offer in a file."""
    npis = (
        bundle.tin_npis()
        .groupBy("tin_id")
        .agg(sort_array(collect_list("npi")).alias("npi"))
    )
    tins = bundle.tins.withColumnRenamed("id", "tin_id").join(npis, "tin_id", "left")
    tin = struct(*(col(name).alias(name.removeprefix("tin_")) for name in TIN_FIELDS))
    group = struct(tin.alias("tin"), coalesce("npi", array()).alias("npi"))
    reference = struct(
        col("tin_id").alias("provider_group_id"), array(group).alias("provider_groups")
    )
    tin_files = entries.select("file_id", explode("tin_ids").alias("tin_id"))
    tin_files = tin_files.groupBy("tin_id").agg(
        collect_set("file_id").alias("file_ids")
    )
    references = tins.select("tin_id", _to_json_with_nulls(reference).alias("text"))
    return tin_files.join(references, "tin_id").select(
        explode("file_ids").alias("file_id"), "text"
    )


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a numeric surrogate key, more compact than an id, and materialize to keep it stable."""
    return materialize(
        df.withColumn(key_col, monotonically_increasing_id()), dense=True
    )


def _placed(
    df: DataFrame, section: int, text: Column, *, is_element: bool = False
) -> DataFrame:
    """Project each row to the fragment schema, filling missing columns with null."""
    columns = {
        "name": _document_filename(),
        "part": section,
        "is_element": is_element,
        "text": text,
    }
    for name in ("item_no", "element_no", "terms_no", "rate"):
        columns[name] = col(name) if name in df.columns else None
    return df.select(*(lit(value).alias(name) for name, value in columns.items()))


def _document_filename() -> Column:
    return concat(folder_name("file_id"), lit(".json.gz"))


def _to_json_with_nulls(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})


def _json_object_prefix(fields: Column, array_name: str) -> Column:
    """Serialize ``fields`` as an unclosed JSON object that ends by opening array ``array_name``."""
    return regexp_replace(_to_json_with_nulls(fields), r"\}\z", f',"{array_name}":[')
