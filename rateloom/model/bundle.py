"""The seven-table rate bundle and the offers derived from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from rateloom.functions.values import to_day, to_npi, to_number
from rateloom.operators.columns import normalize_missing
from rateloom.operators.dedupe import first_per_key
from rateloom.operators.joins import distinct_lookup_join, fanout_join, lookup_join
from rateloom.operators.sizes import estimate_bytes, find_hot_key_hashes
from rateloom.schemas import BUNDLE_TABLES, PLAN_KEY, SERVICE_KEY, BundleTable
from rateloom.session import get_broadcast_threshold

MISSING_ID = "missing_id"
MALFORMED_RATE = "malformed_rate"
MALFORMED_DATE = "malformed_date"

# Values of negotiated_type, split by whether the rate is a dollar price.
DOLLAR_TYPES = ("negotiated", "fee schedule", "derived")
NON_DOLLAR_TYPES = ("percentage", "per diem")


def validate_rows(raw_df: DataFrame, table: BundleTable) -> DataFrame:
    """Cast a keyed table's fields and add a rejection ``reason``, which is null for valid rows.

    The ``given`` struct preserves the raw field values.
    """
    df = normalize_missing(raw_df.withColumn("given", struct(*table.fields)))
    reason = when(isnull("id"), MISSING_ID)
    typed_columns = {}
    for field, parse, error_code in (
        (table.rate_field, to_number, MALFORMED_RATE),
        (table.date_field, to_day, MALFORMED_DATE),
    ):
        if field:
            typed_columns[field] = parse(f"given.{field}")
            reason = reason.when(
                isnotnull(field) & isnull(typed_columns[field]), error_code
            )
    return df.withColumns({"reason": reason, **typed_columns})


def select_loadable_rows(raw_df: DataFrame, table: BundleTable) -> DataFrame:
    """Return the first valid row per id, or all rows if the table is not keyed."""
    if not table.keyed:
        return normalize_missing(raw_df.select(*table.fields))
    valid_df = validate_rows(raw_df, table).filter("reason IS NULL")
    return first_per_key(valid_df, "id").select(*table.fields)


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, matching the ``key`` column to the lookup's ``id``."""
    return lookup_join(df, lookup_df.withColumnRenamed("id", key), key, how)


def with_adjacent_months(df: DataFrame) -> DataFrame:
    """Return each distinct ``month`` per plan with its ``previous_month`` and ``next_month``."""
    window = Window.partitionBy(*PLAN_KEY).orderBy("month")
    return (
        df.select(*PLAN_KEY, "month")
        .distinct()
        .withColumns(
            {
                "previous_month": lag("month").over(window),
                "next_month": lead("month").over(window),
            }
        )
    )


def has_dollar_type() -> Column:
    """Check that the rate type is a dollar price rather than a percentage or per diem."""
    return col("negotiated_type").isin(*DOLLAR_TYPES)


def has_context() -> Column:
    """Check that the payer, date and service key are all non-null."""
    required_columns = ("payer", "last_updated_on", *SERVICE_KEY)
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def is_dollar_amount() -> Column:
    """Check that the rate is a positive dollar amount."""
    return has_dollar_type() & expr("negotiated_rate > 0")


def is_comparable() -> Column:
    """Check that the rate is a positive dollar amount with a known payer, date and service."""
    return is_dollar_amount() & has_context()


def is_base() -> Column:
    """Check that the rate is a base price: comparable and without a billing code modifier."""
    return is_comparable() & isnull("billing_code_modifier")


@dataclass(frozen=True)
class Bundle:
    """The seven bundle tables, typed and deduplicated by id, with missing values as null."""

    billing_codes: DataFrame
    tins: DataFrame
    rates: DataFrame
    rate_metadata: DataFrame
    plan_files: DataFrame
    npi_tin: DataFrame
    tin_rate_file: DataFrame

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> Self:
        """Build a bundle by applying the load rules to the raw tables."""
        return cls(
            **{
                table.name: select_loadable_rows(raw[table.name], table)
                for table in BUNDLE_TABLES
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the bundle tables, keyed by name."""
        return {table.name: getattr(self, table.name) for table in BUNDLE_TABLES}

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables replaced. Added columns propagate to the offers."""
        return replace(self, **tables)

    def files(self) -> DataFrame:
        """Return the plan files with ``payer`` and ``month`` columns added."""
        return self.plan_files.selectExpr(
            "*",
            "reporting_entity_name AS payer",
            "trunc(last_updated_on, 'month') AS month",
        )

    def where_files(self, condition: Column | str) -> Self:
        """Filter the bundle's ``files()`` by ``condition``, which also filters its offers."""
        return replace(
            self, plan_files=self.files().filter(condition).drop("payer", "month")
        )

    def of_plans(self) -> Self:
        """Filter to files with a non-null payer, plan id and date."""
        return self.where_files(
            "payer IS NOT NULL AND plan_id IS NOT NULL AND month IS NOT NULL"
        )

    def current(self) -> Self:
        """Filter to the latest files for each plan."""
        rank = F.rank().over(
            Window.partitionBy(*PLAN_KEY).orderBy(desc("last_updated_on"))
        )
        latest_files = self.of_plans().files().withColumn("age", rank).filter("age = 1")
        return replace(self, plan_files=latest_files.drop("payer", "month", "age"))

    def published_months(self) -> DataFrame:
        """Return the distinct months in which each plan has a file."""
        return self.of_plans().files().select(*PLAN_KEY, "month").distinct()

    def described_rates(self) -> DataFrame:
        """Inner join the rates to their billing codes and rate metadata."""
        return self.with_code_and_terms(self.rates)

    def with_code_and_terms(self, df: DataFrame) -> DataFrame:
        """Inner join billing codes on ``code_id`` and rate metadata on ``rate_metadata_id``."""
        with_codes = join_by_id(df, self.billing_codes, "code_id")
        return join_by_id(with_codes, self.rate_metadata, "rate_metadata_id")

    def with_rates(self, links: DataFrame) -> DataFrame:
        """Inner join ``links`` to their rates, billing codes and rate metadata."""
        # There are fewer rates than links, so join the codes and metadata to the rates first.
        return join_by_id(links, self.described_rates(), "rate_id")

    def rated_links(self) -> DataFrame:
        """Join the links to their files, rates, codes and metadata, keeping duplicate links.

        Unless ``rate_id`` is skewed, the join reuses the shuffle that deduplicates the rates.
        """
        links = join_by_id(self.tin_rate_file, self.plan_files, "file_id")
        if find_hot_key_hashes(self.tin_rate_file, ["rate_id"]):
            return self.with_rates(links)
        return links.join(
            self.described_rates().withColumnRenamed("id", "rate_id"), "rate_id"
        )

    def distinct_with(
        self, links: DataFrame, rates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Deduplicate ``links``, which must derive from ``tin_rate_file``, and join ``rates``."""
        link_count = self.tin_rate_file.count()
        hot_key_hashes = find_hot_key_hashes(
            self.tin_rate_file, ["rate_id"], link_count
        )
        rate_lookup = rates.withColumnRenamed("id", "rate_id")
        return distinct_lookup_join(
            links, rate_lookup, "rate_id", hot_key_hashes, how, link_count
        )

    def offers(self, *, repeats: bool = False) -> DataFrame:
        """Inner join the distinct links to their files, TINs, rates, codes and metadata.

        Set ``repeats`` to keep duplicate links. This avoids the cost of deduplication when the
        caller only needs minimums or distinct values.
        """
        if repeats:
            return self.with_rates(self._placed_links())
        rated_links = self.distinct_with(self.tin_rate_file, self.described_rates())
        return join_by_id(
            join_by_id(rated_links, self.tins, "tin_id"), self.files(), "file_id"
        )

    def offers_per(self, *file_columns: str) -> DataFrame:
        """Return one offer per distinct combination of ``file_columns``, TIN and rate."""
        links = self._placed_links().select(*file_columns, "tin_id", "rate_id")
        return self.distinct_with(links, self.described_rates())

    def provider_offers(self) -> DataFrame:
        """Join each offer to the distinct ``npi_tin`` rows for its TIN.

        Broadcastable tables are joined last to avoid shuffling their string columns with the
        links. Larger tables are joined before the provider join fans out the rows.
        """
        spark = self.rates.sparkSession
        df = self.distinct_with(self.tin_rate_file, self.rates)
        broadcast_tables = {}
        for key, lookup_df in (
            ("code_id", self.billing_codes),
            ("rate_metadata_id", self.rate_metadata),
            ("file_id", self.files()),
        ):
            if estimate_bytes(lookup_df) <= get_broadcast_threshold(spark):
                broadcast_tables[key] = lookup_df
            else:
                df = join_by_id(df, lookup_df, key)
        providers = join_by_id(self.npi_tin.distinct(), self.tins, "tin_id")
        df = fanout_join(df, providers, "tin_id", origin=self.tin_rate_file)
        for key, lookup_df in broadcast_tables.items():
            df = join_by_id(df, broadcast(lookup_df), key)
        return df

    def base_offers(self, *, repeats: bool = False) -> DataFrame:
        """Return the base-price offers, with ``negotiated_rate`` renamed to ``rate``."""
        offers = self.offers(repeats=repeats).filter(is_base())
        return offers.withColumnRenamed("negotiated_rate", "rate")

    def offer_counts(self, *group_by: str, base_only: bool = False) -> DataFrame:
        """Return ``offer_count`` grouped by ``tin_id`` and the ``group_by`` columns."""
        return self._per_tin(self.tin_rate_file.distinct(), group_by, base_only)

    def priced_tins(self, *group_by: str, base_only: bool = False) -> DataFrame:
        """Return the distinct combinations of ``tin_id`` and ``group_by`` that have an offer."""
        return self._per_tin(self.tin_rate_file, group_by, base_only).drop(
            "offer_count"
        )

    def tin_npis(self) -> DataFrame:
        """Return the distinct non-null pairs of ``tin_id`` and parsed ``npi``."""
        return (
            self.npi_tin.select("tin_id", to_npi("npi").alias("npi"))
            .dropna()
            .distinct()
        )

    def _placed_links(self) -> DataFrame:
        return join_by_id(
            join_by_id(self.tin_rate_file, self.files(), "file_id"), self.tins, "tin_id"
        )

    def _per_tin(
        self, links: DataFrame, group_by: Sequence[str], base_only: bool
    ) -> DataFrame:
        rated_links = self.with_rates(join_by_id(links, self.files(), "file_id"))
        if base_only:
            rated_links = rated_links.filter(is_base())
        counts = rated_links.groupBy("tin_id", *group_by).agg(
            count("*").alias("offer_count")
        )
        # Join the TINs after aggregating to avoid shuffling the links by TIN.
        return join_by_id(counts, self.tins.select("id"), "tin_id")
