"""Read job input tables from CSV files or a folder of Parquet tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rateloom.model.bundle import Bundle
from rateloom.model.documents import Documents
from rateloom.model.prices import Prices
from rateloom.operators.columns import cast_columns, normalize_missing, require_columns
from rateloom.schemas import (
    APPLICATION_COLUMN_ALIASES,
    BUNDLE_TABLES,
    DOWNLOAD_SCHEMA,
    IDENTIFIER_COLUMNS,
    LOOKUP_COLUMNS,
    OMITTED_IDENTIFIER_COLUMNS,
    PRICE_COLUMNS,
    TAXONOMY_COLUMNS,
    BundleTable,
)
from rateloom.session import map_concurrently
from rateloom.sources import files
from rateloom.sources.csv_files import (
    list_csv_files,
    read_by_header,
    read_by_position,
    read_header,
    write_csv,
)
from rateloom.sources.document_files import (
    has_document_lines,
    manifest_entries,
    read_document_files,
    read_document_lines,
)

_BUNDLE_TABLES = {table.name: table for table in BUNDLE_TABLES}
_KNOWN_COLUMNS = {
    *PRICE_COLUMNS,
    *LOOKUP_COLUMNS,
    *TAXONOMY_COLUMNS,
    *OMITTED_IDENTIFIER_COLUMNS,
    "billing_code_type",
}
_REGISTRY_HEADER_NAMES = APPLICATION_COLUMN_ALIASES | {
    name: re.sub(r"_(?!\d)", " ", name).title()
    for name in (*TAXONOMY_COLUMNS, *IDENTIFIER_COLUMNS)
}
_PRICE_TYPES = {"negotiated_rate": "number", "last_updated_on": "date"}


def find_bundle_file(spark: SparkSession, folder: str, table: BundleTable) -> str:
    """Return the path of a bundle CSV file, whose name may be capitalised, as in ``Rate.csv``."""
    default, capitalised = (
        files.join(folder, name)
        for name in (table.filename, table.filename.capitalize())
    )
    return next(
        (path for path in (default, capitalised) if files.exists(spark, path)), default
    )


def read_bundle_file(spark: SparkSession, folder: str, table: BundleTable) -> DataFrame:
    """Read a bundle CSV file as strings, mapping columns by position."""
    path = find_bundle_file(spark, folder, table)
    return read_by_position(spark, path, table.fields, numbered=table.keyed)


def read_side_file(
    spark: SparkSession, path: str, *, numbered: bool = True
) -> DataFrame:
    """Read a registry extract, lookup, list or price file as strings, using its header names."""
    return read_by_position(
        spark, path, side_file_columns(spark, path), numbered=numbered
    )


def side_file_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the normalized column names of a side file, reading only its header.

    Known columns are converted to snake case, so ``Healthcare Provider Taxonomy Code_1`` becomes
    ``healthcare_provider_taxonomy_code_1``. A second NPI column comes from the registry and is
    renamed to ``facility_npi``. All other names are unchanged.
    """
    names: list[str] = []
    for raw_name in read_header(spark, path):
        normalized_name = re.sub(r"\s+", "_", raw_name.strip()).lower()
        name = normalized_name if normalized_name in _KNOWN_COLUMNS else raw_name
        names.append("facility_npi" if name == "npi" and name in names else name)
    if not names:
        raise ValueError(f"{path} has no header")
    return names


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each CSV file in a folder as strings using its own header, keyed by table name."""
    table_names = {table.filename: table.name for table in BUNDLE_TABLES}

    def read_table(entry: files.FileEntry) -> tuple[str, DataFrame]:
        name = table_names.get(entry.name, entry.name.removesuffix(".csv"))
        return name, read_by_header(spark, entry.path)

    if not (csv_files := list_csv_files(spark, folder, part_folders=True)):
        raise FileNotFoundError(f"no CSV files in {folder}")
    return dict(map_concurrently(spark, read_table, csv_files))


def parse_manifest(manifest: DataFrame) -> DataFrame:
    """Return typed manifest entries with ``file``, ``doc_id``, ``url`` and ``fetched_at``."""
    require_columns(manifest, ["doc_id", "fetched_at"], "the manifest")
    typed_columns = {
        "doc_id": col("doc_id").cast("bigint"),
        "url": coalesce("url", lit("")),
        "fetched_at": col("fetched_at").cast("timestamp_ntz"),
    }
    return manifest_entries(manifest).withColumns(typed_columns)


def write_price_file(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    compress: bool = False,
    registry_header: bool = False,
) -> None:
    """Write enriched or final prices as CSV, overwriting ``path``.

    ``registry_header`` uses the public registry's names for the registry columns, for
    applications that expect ``NPI`` alongside ``npi``, and ``Combined_taxonomy_codes``.
    """
    aliases = _REGISTRY_HEADER_NAMES if registry_header else {}
    header = [aliases.get(name, name) for name in df.columns]
    write_csv(df, path, header=header, single_file=single_file, compress=compress)


def read_price_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of combined or enriched prices, casting the rate and date columns."""
    df = normalize_missing(read_side_file(spark, path, numbered=False))
    types = dict(_PRICE_TYPES)
    if "facility_npi" in df.columns:
        types |= {"npi": "integer", "facility_npi": "integer"}
    return cast_columns(
        df, {name: dtype for name, dtype in types.items() if name in df.columns}
    )


def read_documents(
    spark: SparkSession,
    folder: str,
    manifest: str | None = None,
    *,
    listed_only: bool = False,
) -> Documents:
    """Read a folder of plain or gzipped JSON files, or of documents already split into lines.

    ``manifest`` is a CSV with ``file`` (or ``path``) and ``url`` columns. With ``listed_only``,
    only the files in the manifest are read. Split documents already include their URLs.
    """
    if has_document_lines(spark, folder):
        return Documents.parse(read_document_lines(spark, folder))
    manifest_df = read_by_header(spark, manifest) if manifest else None
    return Documents.parse(
        read_document_files(spark, folder, manifest_df, listed_only=listed_only)
    )


@dataclass(frozen=True)
class Inputs:
    """A folder of raw input tables, each stored as ``<name>.parquet`` or as a CSV file."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table as strings, with ``line_no`` where row order matters."""
        path = self.parquet_path(name)
        table = _BUNDLE_TABLES.get(name)
        if files.exists(self.spark, path):
            schema = (
                table.raw_schema
                if table
                else {"rate_documents": DOWNLOAD_SCHEMA}.get(name)
            )
            return self.spark.read.load(files.literal(path), "parquet", schema)
        if table:
            return read_bundle_file(self.spark, self.folder, table)
        return read_side_file(self.spark, files.join(self.folder, f"{name}.csv"))

    def parquet_path(self, name: str) -> str:
        """Return the path used when the table is stored as Parquet."""
        return files.join(self.folder, f"{name}.parquet")

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the given tables, keyed by name."""
        return {name: self.table(name) for name in names}

    def raw_bundle(self) -> dict[str, DataFrame]:
        """Read the seven raw bundle tables."""
        return self.tables(*_BUNDLE_TABLES)

    def bundle(self) -> Bundle:
        """Read the bundle tables and apply the load rules."""
        return Bundle.from_raw(self.raw_bundle())

    def facilities(self) -> DataFrame:
        """Read the provider registry."""
        return self.table("facilities")

    def lookup(self) -> DataFrame:
        """Read the lookup table of plain-language billing code names."""
        return self.table("procedure_lookup")

    def documents(self) -> Documents:
        """Read and parse the downloaded rate documents."""
        return Documents.parse(self.table("rate_documents"))

    def prices(self) -> Prices:
        """Return the bundle's combined prices."""
        return Prices.from_bundle(self.bundle())

    def final_prices(self) -> Prices:
        """Return the bundle's prices in the format the downstream application expects."""
        return Prices.final(self.bundle(), self.facilities(), self.lookup())
