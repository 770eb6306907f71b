"""Build the final price table from offers: join providers, add facilities and procedure names.

The price table has one row per rate and applicable provider, so it is far larger than its inputs.
``Prices`` therefore keeps it factorized as two DataFrames and defers the fan-out join until the
last step. Deduplication, facility enrichment, procedure name lookups and row counts all run
before that join, so the full table is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    raise_error,
    struct,
    unhex,
)

from rateloom.functions.digests import content_id, set_digest
from rateloom.functions.text import concat_non_null
from rateloom.model.bundle import Bundle, join_by_id
from rateloom.model.procedures import keep_named, with_procedure_name
from rateloom.model.providers import registry_records, with_npi
from rateloom.operators.columns import (
    drop_if_present,
    drop_required,
    insert_column,
    require_columns,
    select_named,
)
from rateloom.operators.joins import (
    JoinPartitioner,
    broadcast_join,
    fanout_join,
    lookup_join,
)
from rateloom.operators.sizes import (
    estimate_bytes,
    fits_broadcast,
    materialize_if_large,
)
from rateloom.schemas import (
    LINE_NO,
    OMITTED_IDENTIFIER_COLUMNS,
    PRICE_COLUMNS,
    PRICE_SOURCE_COLUMNS,
    PRICE_TERMS_COLUMNS,
    TAXONOMY_COLUMNS,
    TIN_FIELDS,
)
from rateloom.session import get_broadcast_threshold
from rateloom.sources.scratch import materialize

_PROVIDER_COLUMNS = (*TIN_FIELDS, "npi")
_ENRICHED_TABLE_LABEL = "the enriched price table"


def with_facilities(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Left join the facility registry on NPI, dropping input rows that have no NPI.

    Both NPI columns are cast to integers, and the registry's is renamed to ``facility_npi``. Any
    other registry columns pass through.
    """
    registry = (
        registry_records(facilities)
        .drop(LINE_NO)
        .withColumnRenamed("npi", "facility_npi")
    )
    if overlap := {name.lower() for name in df.columns} & {
        c.lower() for c in registry.columns
    }:
        raise ValueError(
            f"prices and facilities share the column(s) {', '.join(sorted(overlap))}"
        )
    keyed_registry = registry.withColumn("npi", col("facility_npi"))
    joined = fanout_join(with_npi(df), keyed_registry, "npi", "left")
    return select_named(joined, [*df.columns, *registry.columns])


def tidy_facility_columns(df: DataFrame) -> DataFrame:
    """Drop the first nine other identifiers and merge taxonomy codes into one trailing column."""
    require_columns(df, TAXONOMY_COLUMNS, _ENRICHED_TABLE_LABEL)
    combined = df.withColumn(
        "combined_taxonomy_codes", concat_non_null(*TAXONOMY_COLUMNS)
    )
    return drop_if_present(combined, (*OMITTED_IDENTIFIER_COLUMNS, *TAXONOMY_COLUMNS))


def keep_unmodified(df: DataFrame) -> DataFrame:
    """Keep rows with a null modifier. An empty list or a single space counts as a modifier."""
    return df.filter("billing_code_modifier IS NULL")


def keep_named_unmodified(df: DataFrame) -> DataFrame:
    """Keep unmodified rows with a ``procedure_name``, move it first and drop the modifier."""
    filtered = keep_unmodified(df).filter("procedure_name IS NOT NULL")
    filtered = drop_required(filtered, ["billing_code_modifier"], _ENRICHED_TABLE_LABEL)
    return insert_column(filtered, 0, "procedure_name", col("procedure_name"))


@dataclass(frozen=True)
class Prices:
    """A price table represented as a deferred join of ``lines`` and ``providers`` on ``cohort``.

    A cohort is the set of providers that bill under one tax number through exactly the same TIN
    ids, and therefore have identical prices. Each provider belongs to one cohort and lines are
    unique within a cohort, so the join output needs no deduplication.

    Lines reference their publication by ``source_key``. Its long text columns are in ``sources``.

    Lines are stored as compact ``keys`` plus the ``to_lines`` transform, which defers deduplication
    and text lookups until after the shuffle for the provider join. ``sizes`` returns an upper bound
    on the line ``count``, grouped by cohort and any columns passed to it.
    """

    keys: DataFrame
    to_lines: Callable[[DataFrame], DataFrame]
    sizes: Callable[..., DataFrame]
    providers: DataFrame
    sources: DataFrame

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> Self:
        """Build the distinct 18-column prices by joining offers to ``npi_tin`` on TIN."""
        cohorts = provider_cohorts(bundle)
        keyed_bundle = _with_content_keys(bundle)
        raw_prices = cls.from_line_keys(
            _line_keys_with_duplicates(keyed_bundle.rated_links(), cohorts),
            bundle,
            cohorts,
        )

        def estimate_line_counts(*group_cols: str) -> DataFrame:
            links = keyed_bundle.tin_rate_file
            links = (
                join_by_id(links, keyed_bundle.plan_files, "file_id")
                if group_cols
                else links
            )
            return _join_cohorts(links.groupBy("tin_id", *group_cols).count(), cohorts)

        def to_distinct_lines(keys: DataFrame) -> DataFrame:
            return raw_prices.to_lines(keys.distinct())

        return replace(
            raw_prices, to_lines=to_distinct_lines, sizes=estimate_line_counts
        )

    @classmethod
    def final(cls, bundle: Bundle, facilities: DataFrame, lookup: DataFrame) -> Self:
        """Build enriched, finalized prices, applying their filters before joining the links."""
        codes = keep_named(bundle.billing_codes, lookup).drop("procedure_name")
        if estimate_bytes(bundle.billing_codes) <= get_broadcast_threshold(
            codes.sparkSession
        ):
            # Spark overestimates the size of a join result and would otherwise shuffle the rates.
            codes = broadcast(codes)
        terms = keep_unmodified(bundle.rate_metadata)
        filtered_bundle = bundle.with_tables(billing_codes=codes, rate_metadata=terms)
        return cls.from_bundle(filtered_bundle).enriched(facilities).finalized(lookup)

    @classmethod
    def from_line_keys(
        cls, keys: DataFrame, bundle: Bundle, cohorts: DataFrame
    ) -> Self:
        """Build prices from a subset of a bundle's ``line_keys``."""
        keyed_bundle = _with_content_keys(bundle)
        terms = keyed_bundle.rate_metadata.select(
            "terms_key", *PRICE_TERMS_COLUMNS
        ).distinct()
        return cls(
            keys=keys,
            to_lines=lambda df: lookup_join(df, terms, "terms_key").drop("terms_key"),
            sizes=lambda *group_cols: keys.groupBy("cohort", *group_cols).count(),
            providers=cohorts.drop("tin_id").distinct(),
            sources=keyed_bundle.plan_files.select(
                "source_key", *PRICE_SOURCE_COLUMNS
            ).distinct(),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The distinct price lines for each cohort."""
        return self.to_lines(self.keys)

    def materialized(self) -> Self:
        """Return a copy with the lines materialized, for jobs that reuse them."""
        return replace(self, keys=materialize(self.lines), to_lines=lambda lines: lines)

    def enriched(self, facilities: DataFrame) -> Self:
        """Return a copy with the registry columns added; see ``with_facilities``."""
        return replace(self, providers=with_facilities(self.providers, facilities))

    def finalized(self, lookup: DataFrame) -> Self:
        """Finalize enriched prices: keep named, unmodified lines and clean up facility columns."""

        def to_final_lines(keys: DataFrame) -> DataFrame:
            return keep_named_unmodified(
                with_procedure_name(self.to_lines(keys), lookup)
            )

        return replace(
            self,
            to_lines=to_final_lines,
            providers=tidy_facility_columns(self.providers),
        )

    def rows(self, together: Sequence[str] = ()) -> DataFrame:
        """Build the full table: procedure name first, then price columns, then registry columns.

        Each partition is sorted by the ``together`` columns, which must be non-null, so a write
        partitioned by them needs no shuffle or sort. For ``sources`` columns, each group is
        co-located in as few partitions as it fits in. For ``providers`` columns, every partition
        holds part of every group, so their cardinality should be low.
        """

        def with_sources(df: DataFrame) -> DataFrame:
            return lookup_join(df, self.sources.drop(*together), "source_key")

        # Run any shuffles before the joins add rows and columns.
        providers = materialize_if_large(self.providers)
        if not together and fits_broadcast(providers):
            joined = broadcast_join(with_sources(self.lines), providers, "cohort")
        elif estimate_bytes(self.sources) <= get_broadcast_threshold(
            providers.sparkSession
        ):
            joined = with_sources(self._joined_with(providers, together))
        else:
            wide_prices = replace(
                self, to_lines=lambda keys: with_sources(self.to_lines(keys))
            )
            joined = wide_prices._joined_with(providers, together)
        leading_cols = [
            name
            for name in ("procedure_name", *PRICE_COLUMNS)
            if name in joined.columns
        ]
        other_cols = [
            name
            for name in joined.columns
            if name not in (*leading_cols, "cohort", "source_key")
        ]
        return select_named(joined, leading_cols + other_cols)

    def weighted_providers(self) -> DataFrame:
        """Return each provider with its number of price rows as ``weight``."""
        line_counts = self.lines.groupBy("cohort").agg(count("*").alias("weight"))
        return lookup_join(self.providers, line_counts, "cohort")

    def _joined_with(self, providers: DataFrame, together: Sequence[str]) -> DataFrame:
        """Join the lines to ``providers``. The keys are shuffled once and never materialized."""
        source_cols = [name for name in together if name in self.sources.columns]
        provider_cols = [name for name in together if name not in source_cols]
        if source_cols:
            source_groups = _require_non_null(
                self.sources.select("source_key", *source_cols), source_cols
            )
            keys = lookup_join(self.keys, source_groups, "source_key")
            counts = lookup_join(self.sizes("source_key"), source_groups, "source_key")
            counts = counts.groupBy("cohort", *source_cols).agg(
                F.sum("count").alias("count")
            )
            counts = materialize(counts)
            providers = fanout_join(counts.drop("count"), providers, "cohort")
        else:
            keys, counts = self.keys, self.sizes()
        providers = materialize(providers, dense=True)
        partitioner = JoinPartitioner.of(counts, providers, "cohort", source_cols)
        lines = self.to_lines(partitioner.left(keys, by=self.keys.columns))
        partitioned_providers = _require_non_null(
            partitioner.right(providers), provider_cols
        )
        return partitioner.join(lines, partitioned_providers, order=provider_cols)


def provider_cohorts(bundle: Bundle) -> DataFrame:
    """Return the distinct ``npi_tin`` rows of loaded TINs with their tax number and ``cohort``."""
    members = join_by_id(bundle.npi_tin.distinct(), bundle.tins, "tin_id")
    members = members.select("tin_id", struct(*_PROVIDER_COLUMNS).alias("provider"))
    cohorts = members.groupBy("provider").agg(set_digest("tin_id").alias("cohort"))
    members = lookup_join(members, cohorts, "provider")
    return materialize(members.select("tin_id", "cohort", "provider.*"))


def line_keys(
    bundle: Bundle, cohorts: DataFrame, rated_links: DataFrame | None = None
) -> DataFrame:
    """Return each cohort's distinct prices, with hash keys replacing the file and terms text.

    Pass ``rated_links`` to reuse an existing join of the links and their rates.
    """
    keyed_bundle = _with_content_keys(bundle)
    if rated_links is None:
        links = keyed_bundle.rated_links()
    else:
        links = keyed_bundle.with_code_and_terms(
            join_by_id(rated_links, keyed_bundle.plan_files, "file_id")
        )
    return _line_keys_with_duplicates(links, cohorts).distinct()


def _line_keys_with_duplicates(links: DataFrame, cohorts: DataFrame) -> DataFrame:
    links = links.select(
        "tin_id", "source_key", "terms_key", "billing_code", "negotiated_rate"
    )
    return _join_cohorts(links, cohorts)


def _join_cohorts(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    return fanout_join(
        df, cohorts.select("tin_id", "cohort").distinct(), "tin_id"
    ).drop("tin_id")


def _require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job on nulls in these columns, since joining on them would silently drop rows."""
    null_checks = {
        name: coalesce(name, raise_error(f"{name} is null")) for name in columns
    }
    return df.withColumns(null_checks)


def _with_content_keys(bundle: Bundle) -> Bundle:
    source_key, terms_key = (
        unhex(content_id(*cols)) for cols in (PRICE_SOURCE_COLUMNS, PRICE_TERMS_COLUMNS)
    )
    return bundle.with_tables(
        plan_files=bundle.plan_files.withColumn("source_key", source_key),
        rate_metadata=bundle.rate_metadata.withColumn("terms_key", terms_key),
    )
