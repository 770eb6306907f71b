"""Published JSON rate documents, parsed once and flattened level by level."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    to_json,
    transform,
    when,
)

from rateloom.functions.binding import bind_once
from rateloom.functions.digests import content_id
from rateloom.functions.text import to_json_list
from rateloom.functions.values import null_if_missing, to_day, to_npis, to_number
from rateloom.model.bundle import is_base
from rateloom.operators.columns import normalize_missing
from rateloom.operators.dedupe import first_per_key
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.sizes import estimate_bytes
from rateloom.schemas import CODE_FIELDS, HEADER_FIELDS, PLAN_KEY
from rateloom.session import get_parallelism
from rateloom.sources.json_pieces import Chunk
from rateloom.sources.scratch import materialize

# Document schema. Every leaf field is read as a string.
_GROUPS_TYPE = (
    "array<struct<npi: array<string>, tin: struct<type: string, value: string>>>"
)
_PRICES_TYPE = """array<struct<
    negotiated_rate: string, billing_class: string, negotiated_type: string,
    expiration_date: string, additional_information: string,
    service_code: array<string>, billing_code_modifier: array<string>>>"""
_ENTRIES_TYPE = f"""array<struct<
    provider_groups: {_GROUPS_TYPE}, provider_references: array<string>,
    negotiated_prices: {_PRICES_TYPE}>>"""
DOCUMENT_TYPE = f"""struct<
    {", ".join(f"{name}: string" for name in HEADER_FIELDS)},
    provider_references: array<struct<provider_group_id: string, provider_groups: {_GROUPS_TYPE}>>,
    in_network: array<struct<
        billing_code_type_version: string, billing_code: string, billing_code_type: string,
        negotiated_rates: {_ENTRIES_TYPE}>>>"""

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# From the previous match, skip strings and plain integers and capture the next other number.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# From the previous match, skip object keys and match the next string value.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}'
)
# The key is random so that a document body cannot spoof the JSON wrapper added around it.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"


def parse_body(column: str) -> Column:
    """Parse a body into a struct, or null unless it is one complete JSON object of the schema.

    If an object has duplicate keys, the last value is used.
    """

    def validate(document: Column) -> Column:
        # Spark coerces an array or object in a string field to JSON text. In the rare case that a
        # leaf looks like one, reparse with all string values blanked to check its actual type.
        blanked = _parse_strict(
            regexp_replace(column, _NEXT_STRING_VALUE_PATTERN, '$1""')
        )
        has_type_mismatch = _has_bracketed_leaf(document) & _has_bracketed_leaf(blanked)
        return when(document.isNotNull() & ~has_type_mismatch, document)

    # Quote decimals to preserve them: Spark would parse them as doubles, turning 1.10 into 1.1.
    return bind_once(
        _parse_strict(regexp_replace(column, _NEXT_FRACTION_PATTERN, '$1"$2"')),
        validate,
    )


def repartition_downloads(downloads: DataFrame) -> DataFrame:
    """Repartition a small downloads table for parallelism. Large tables have enough splits.

    JSON compresses so well that a single Parquet split can take minutes to parse.
    """
    num_partitions = get_parallelism(downloads.sparkSession)
    if estimate_bytes(downloads) > num_partitions * _MIN_SPLIT_BYTES:
        return downloads
    return downloads.repartition(num_partitions, "doc_id")


@dataclass(frozen=True)
class Documents:
    """Parsed documents. A document may span several rows (chunks) of ``pieces``."""

    pieces: DataFrame
    has_cut_items: bool

    @classmethod
    def parse(cls, downloads: DataFrame) -> Self:
        """Parse the ``body`` of rows keyed by ``doc_id``. Other columns are download metadata."""
        if "items_before" not in downloads.columns:
            downloads = repartition_downloads(downloads).withColumn(
                "items_before", lit(0)
            )
        parsed = downloads.withColumn("content", parse_body("body"))
        if "entries_before" not in downloads.columns:
            unsplit = parsed.drop("body").withColumn(
                "entries_before", lit(None).cast("int")
            )
            return cls(materialize(unsplit, long_rows=True), has_cut_items=False)

        is_corrupt = isnull("content") & isnull(_parse_strict(col("body")))
        chunks = materialize(
            parsed.withColumn("is_broken", is_corrupt).drop("body"), long_rows=True
        )
        item_chunk_count, duplicate_key_count = chunks.selectExpr(
            "count(entries_before)",
            "count_if(field.repeat > 0 OR item_field.repeat > 0)",
        ).first()
        if duplicate_key_count:
            chunks = _drop_superseded_pieces(chunks, "field", "doc_id")
            chunks = _drop_superseded_pieces(
                chunks, "item_field", "doc_id", "items_before"
            )
        return cls(
            materialize(chunks, long_rows=True), has_cut_items=item_chunk_count > 0
        )

    def headers(self) -> DataFrame:
        """Return one row per document with its download metadata, ``readable`` flag and header."""
        metadata_columns = self.pieces.drop(
            *Chunk._fields, "facts", "content", "is_broken"
        ).columns
        is_readable = "bool_and(content IS NOT NULL)"
        aggs = [
            expr(f"if({is_readable}, max(content.{n}), NULL) AS {n}")
            for n in HEADER_FIELDS
        ]
        if "facts" in self.pieces.columns:
            aggs.append(F.max("facts").alias("facts"))
        headers = self.pieces.groupBy(metadata_columns).agg(
            expr(f"{is_readable} AS readable"), *aggs
        )
        return normalize_missing(headers).withColumns(
            {
                "last_updated_on": to_day("last_updated_on"),
                "payer": col("reporting_entity_name"),
            }
        )

    def readable(self) -> DataFrame:
        """Return the headers of the readable documents."""
        return self.headers().filter("readable").drop("readable")

    def unreadable(self) -> DataFrame:
        """Return the id, URL and filename of each unreadable document so it can be refetched."""
        invalid_chunks = self.pieces.filter("content IS NULL")
        return invalid_chunks.select("doc_id", "url", "filename").distinct()

    def items(self) -> DataFrame:
        """Explode the ``in_network`` items, numbered from 1 within each document.

        A split item spans several rows, each with its billing code and a subset of its entries.
        Valid chunks of unreadable documents are included; ``with_header`` filters them out.
        """
        position_columns = ("doc_id", "items_before", "entries_before")
        exploded = self.pieces.select(
            *position_columns, posexplode("content.in_network")
        )
        items = normalize_missing(
            exploded.filter("col IS NOT NULL").selectExpr(
                "doc_id", "items_before + pos + 1 AS item_no", "entries_before", "col.*"
            )
        )
        if not self.has_cut_items:
            return items
        key = ["doc_id", "item_no"]
        split_items = items.filter("entries_before IS NOT NULL")
        codes = split_items.groupBy(key).agg(
            *(F.max(name).alias(name) for name in CODE_FIELDS)
        )
        with_codes = lookup_join(
            split_items.drop(*CODE_FIELDS), materialize(codes), key
        )
        return items.filter("entries_before IS NULL").unionByName(with_codes)

    def definitions(self) -> DataFrame:
        """Return the ``provider_groups`` that each document defines under a ``group_id``."""
        references = self.pieces.select(
            "doc_id", F.inline("content.provider_references")
        )
        group_id = null_if_missing("provider_group_id").alias("group_id")
        return references.select("doc_id", group_id, "provider_groups").filter(
            "group_id IS NOT NULL"
        )

    def groups(self) -> DataFrame:
        """Return each distinct provider group with its ``group_key``, TIN and distinct ``npis``."""
        group_arrays = explode_entries(self.items()).select("provider_groups")
        group_arrays = group_arrays.unionByName(
            self.definitions().select("provider_groups")
        )
        groups = _keyed_groups(group_arrays).dropDuplicates(["group_key"])
        return groups.select(
            "group_key",
            null_if_missing("group.tin.type").alias("tin_type"),
            null_if_missing("group.tin.value").alias("tin_value"),
            to_npis("group.npi").alias("npis"),
        )

    def base_prices(self, headers: DataFrame) -> DataFrame:
        """Return the base prices of the documents in ``headers``, with the amount as ``rate``."""
        items = lookup_join(self.items(), headers, "doc_id", "left_semi")
        prices = lookup_join(explode_prices(items), headers, "doc_id").filter(is_base())
        return prices.withColumnRenamed("negotiated_rate", "rate")

    def quotes(self, prices: DataFrame, *columns: str) -> DataFrame:
        """Pair the ``columns`` of ``explode_prices`` rows with each provider group's ``group_key``.

        Group ids are resolved with a join, which distributes even a single huge document across
        all tasks. Quotes include only the group key; use ``groups()`` to get the NPIs.
        """
        inline = prices.select(
            "doc_id", *columns, explode("group_keys").alias("group_key")
        )
        references = explode_group_ids(
            prices.select("doc_id", *columns, "provider_references")
        )
        definitions = _keyed_groups(self.definitions()).drop("group").distinct()
        resolved = fanout_join(references, definitions, ["doc_id", "group_id"])
        return inline.unionByName(resolved.drop("group_id"))

    def quoted(self, prices: DataFrame, *columns: str) -> DataFrame:
        """Return the distinct ``columns`` per document for prices with at least one provider group.

        Unlike ``quotes``, this does not fan out to one row per group.
        """
        has_groups = "exists(provider_groups, listed -> listed IS NOT NULL)"
        inline = prices.filter("size(group_keys) > 0").select("doc_id", *columns)
        references = explode_group_ids(
            prices.select("doc_id", *columns, "provider_references")
        )
        definitions = (
            self.definitions()
            .filter(has_groups)
            .select("doc_id", "group_id")
            .distinct()
        )
        resolved = lookup_join(references, definitions, ["doc_id", "group_id"])
        return inline.unionByName(resolved.drop("group_id")).distinct()

    def with_header(self, df: DataFrame) -> DataFrame:
        """Join download metadata and header columns, dropping rows from unreadable documents."""
        return lookup_join(df, self.readable(), "doc_id")


def latest_per_plan(headers: DataFrame) -> DataFrame:
    """Return each plan's latest header by ``last_updated_on``, then ``fetched_at``, then id."""
    newest_first = [desc(name) for name in ("last_updated_on", "fetched_at", "doc_id")]
    return first_per_key(
        headers.dropna(subset=[*PLAN_KEY, "last_updated_on"]), PLAN_KEY, newest_first
    )


def explode_entries(items: DataFrame) -> DataFrame:
    """Explode each item's entries, keeping its code. An item with none yields one null entry."""
    item_columns = ("doc_id", "item_no", *CODE_FIELDS)
    exploded = items.select(
        *item_columns, "entries_before", posexplode_outer("negotiated_rates")
    )
    return exploded.selectExpr(
        *item_columns, "nvl(entries_before, 0) + pos AS entry_no", "col.*"
    )


def explode_prices(items: DataFrame) -> DataFrame:
    """Explode items into typed prices with their ``group_keys`` and ``provider_references``.

    Group keys are computed once per entry to avoid copying the NPIs to every price row.
    """
    groups = F.filter("provider_groups", lambda group: group.isNotNull())
    entries = explode_entries(items).withColumn(
        "group_keys", transform(groups, _group_key)
    )
    exploded = entries.withColumn("price", explode("negotiated_prices"))
    prices = exploded.filter("price IS NOT NULL").select(
        "doc_id", *CODE_FIELDS, "group_keys", "provider_references", "price.*"
    )
    typed_columns = {
        "negotiated_rate": to_number("negotiated_rate"),
        "expiration_date": to_day("expiration_date"),
        "service_code": to_json_list("service_code"),
        "billing_code_modifier": to_json_list("billing_code_modifier"),
    }
    return normalize_missing(prices).withColumns(typed_columns)


def explode_group_ids(df: DataFrame) -> DataFrame:
    """Explode ``provider_references`` into one row per non-missing ``group_id``."""
    exploded = df.withColumn("group_id", explode("provider_references"))
    return exploded.filter(null_if_missing("group_id").isNotNull()).drop(
        "provider_references"
    )


def _keyed_groups(df: DataFrame) -> DataFrame:
    groups = df.withColumn("group", explode("provider_groups")).filter(
        "group IS NOT NULL"
    )
    return groups.withColumn("group_key", _group_key(col("group"))).drop(
        "provider_groups"
    )


def _group_key(group: Column) -> Column:
    return content_id(group.alias("group"))


def _parse_strict(text: Column) -> Column:
    """Parse JSON in a wrapper to detect trailing content, as Spark stops after the first value."""
    suffix = f',{{"version":"{_WRAPPER_KEY}"}}]}}'
    wrapped_json = concat(lit(f'{{"{_WRAPPER_KEY}":['), text, lit(suffix))

    def unwrap(wrapper: Column) -> Column:
        is_complete = get(wrapper[_WRAPPER_KEY], 1)["version"] == _WRAPPER_KEY
        return when(
            is_complete & wrapper["misfit"].isNull(), get(wrapper[_WRAPPER_KEY], 0)
        )

    wrapper_schema = f"struct<{_WRAPPER_KEY}: array<{DOCUMENT_TYPE}>, misfit: string>"
    return bind_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _has_bracketed_leaf(document: Column) -> Column:
    """Check whether any string value starts with ``[`` or ``{``.

    In compact JSON, an unescaped quote before an opening bracket can only start a string.
    """
    return to_json(document).rlike(r'"[\[{](?<!\\..)')


def _drop_superseded_pieces(chunks: DataFrame, field: str, *group_by: str) -> DataFrame:
    """Drop chunks superseded by a later occurrence of the same JSON key.

    Corrupt chunks are kept so that their document is still marked unreadable.
    """
    key = [*group_by, "field_name"]
    with_names = chunks.withColumn("field_name", col(f"{field}.name"))
    latest = (
        with_names.groupBy(key)
        .agg(F.max(f"{field}.repeat").alias("last"))
        .filter("last > 0")
    )
    is_superseded = expr(
        f"last IS NOT NULL AND {field}.repeat < last AND NOT is_broken"
    )
    return (
        lookup_join(with_names, latest, key, "left")
        .filter(~is_superseded)
        .select(chunks.columns)
    )
