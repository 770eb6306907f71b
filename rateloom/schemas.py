"""Names, order and types of the columns that the jobs read and write."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RATE_TYPE = DecimalType(38, 10)

# A row's position in its CSV file: unique and increasing, possibly with gaps. Not a source field.
LINE_NO = "line_no"


def text_schema(names: tuple[str, ...] | list[str]) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class BundleTable:
    """Definition of one of the seven tables in a rate bundle."""

    name: str
    file_stem: str
    fields: tuple[str, ...]
    rate_field: str | None = None
    date_field: str | None = None

    @property
    def filename(self) -> str:
        return f"{self.file_stem}.csv"

    @property
    def keyed(self) -> bool:
        """Whether the table has ``id`` as its primary key."""
        return "id" in self.fields

    @property
    def raw_schema(self) -> StructType:
        """The fields as strings. Keyed tables start with the line number, for deduplication."""
        order_fields = [StructField(LINE_NO, LongType())] if self.keyed else []
        return StructType(order_fields + text_schema(self.fields).fields)

    @property
    def typed_schema(self) -> StructType:
        return StructType(
            [StructField(name, self._type_of(name)) for name in self.fields]
        )

    def _type_of(self, field: str) -> DataType:
        return {self.rate_field: RATE_TYPE, self.date_field: DateType()}.get(
            field, StringType()
        )


# The bundle format: the fields of the seven CSV files, in file order.
CODE_FIELDS = ("billing_code_type_version", "billing_code", "billing_code_type")
TIN_FIELDS = ("tin_type", "tin_value")
RATE_FIELDS = ("code_id", "rate_metadata_id", "negotiated_rate")
TERMS_FIELDS = (
    "billing_class",
    "negotiated_type",
    "service_code",
    "expiration_date",
    "additional_information",
    "billing_code_modifier",
)
HEADER_FIELDS = (
    "reporting_entity_name",
    "reporting_entity_type",
    "plan_name",
    "plan_id_type",
    "plan_id",
    "plan_market_type",
    "last_updated_on",
    "version",
)
FILE_FIELDS = ("filename", *HEADER_FIELDS, "url")

BILLING_CODES = BundleTable("billing_codes", "code", ("id", *CODE_FIELDS))
TINS = BundleTable("tins", "tin", ("id", *TIN_FIELDS))
RATES = BundleTable("rates", "rate", ("id", *RATE_FIELDS), rate_field="negotiated_rate")
RATE_METADATA = BundleTable(
    "rate_metadata",
    "rate_metadata",
    ("id", *TERMS_FIELDS),
    date_field="expiration_date",
)
PLAN_FILES = BundleTable(
    "plan_files", "file", ("id", *FILE_FIELDS), date_field="last_updated_on"
)
NPI_TIN = BundleTable("npi_tin", "npi_tin", ("npi", "tin_id"))
TIN_RATE_FILE = BundleTable(
    "tin_rate_file", "tin_rate_file", ("tin_id", "rate_id", "file_id")
)

BUNDLE_TABLES = (
    BILLING_CODES,
    TINS,
    RATES,
    RATE_METADATA,
    PLAN_FILES,
    NPI_TIN,
    TIN_RATE_FILE,
)
KEYED_TABLES = tuple(table for table in BUNDLE_TABLES if table.keyed)

# The 18 columns of a price row, in output order.
PRICE_TERMS_COLUMNS = (
    "billing_class",
    "negotiated_type",
    "service_code",
    "billing_code_modifier",
)
PRICE_SOURCE_COLUMNS = (*HEADER_FIELDS, "url")
PRICE_COLUMNS = (
    *TIN_FIELDS,
    *PRICE_TERMS_COLUMNS,
    "negotiated_rate",
    "npi",
    *PRICE_SOURCE_COLUMNS,
    "billing_code",
)
_FIELDS_BY_NAME = {
    field.name: field for table in BUNDLE_TABLES for field in table.typed_schema
}
PRICE_SCHEMA = StructType([_FIELDS_BY_NAME[name] for name in PRICE_COLUMNS])

# Registry columns: 15 taxonomy codes and ten sets of other identifiers. The final table omits
# the first nine of these sets.
TAXONOMY_COLUMNS = tuple(f"healthcare_provider_taxonomy_code_{n}" for n in range(1, 16))
IDENTIFIER_COLUMNS = tuple(
    f"other_provider_identifier{suffix}_{n}"
    for n in range(1, 11)
    for suffix in ("", "_type_code", "_state", "_issuer")
)
OMITTED_IDENTIFIER_COLUMNS = tuple(
    name for name in IDENTIFIER_COLUMNS if not name.endswith("_10")
)
REGISTRY_FIELDS = (
    "npi",
    "facility_name",
    "address",
    "city",
    "state",
    "postal_code",
    "phone",
    "last_update_date",
    *TAXONOMY_COLUMNS,
    *IDENTIFIER_COLUMNS,
)
REGISTRY_SCHEMA = StructType(
    [StructField(LINE_NO, LongType()), *text_schema(REGISTRY_FIELDS)]
)

# The application's aliases for two columns of the final table.
APPLICATION_COLUMN_ALIASES = {
    "facility_npi": "NPI",
    "combined_taxonomy_codes": "Combined_taxonomy_codes",
}

LOOKUP_COLUMNS = ("billing_code", "plain_language_description")
DOWNLOAD_SCHEMA = (
    "doc_id bigint, url string, filename string, fetched_at timestamp_ntz, body string"
)

# Composite keys of the entities used in reports.
PLAN_KEY = ("payer", "plan_id")
SERVICE_KEY = ("billing_code_type", "billing_code", "billing_class")
CODE_KEY = ("billing_code_type", "billing_code")
MARKET_KEY = ("state", "city")
SERIES_KEY = (*PLAN_KEY, "tin_id", *SERVICE_KEY)
