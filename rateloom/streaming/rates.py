"""Streaming ingestion of the bundle's two large tables: rates and links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rateloom.model.bundle import Bundle, validate_rows, select_loadable_rows
from rateloom.model.dataset import Dataset
from rateloom.model.prices import Prices, line_keys, provider_cohorts
from rateloom.schemas import LINE_NO, PRICE_SCHEMA, RATE_FIELDS, RATES, TIN_RATE_FILE
from rateloom.session import map_concurrently
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable
from rateloom.streaming.feeds import (
    Feed,
    foreach_batch,
    write_quarantine_stream,
    run,
    upsert_into,
)

# Above this many publications per batch, skip predicate pushdown and scan all stored keys.
_MAX_PUSHED_SOURCES = 1000


def load_rates(
    rates: DataFrame, output: Dataset, every: str | None = None
) -> StoredTable:
    """Deduplicate rates by id, keeping the row with the lowest ``line_no`` even if it arrives last.

    Rows with a missing id or a malformed rate are quarantined.
    """
    validated_df = validate_rows(rates, RATES)
    deduplicated_df = (
        validated_df.filter("reason IS NULL")
        .groupBy("id")
        .agg(
            F.min(struct(LINE_NO, *RATE_FIELDS)).alias("first"),
            count("*").alias("row_count"),
        )
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        LINE_NO, "reason", "given.*"
    )
    table = output.table("first_rates")
    writers = {
        "first_rates": upsert_into(
            deduplicated_df.select("id", "first.*", "row_count"), table, "id"
        ),
        "quarantine": write_quarantine_stream(rejected_df, output),
    }
    run(writers, output, every)
    return table


def combine_links(
    links: DataFrame | Feed, bundle: Bundle, output: Dataset, every: str | None = None
) -> StoredTable:
    """Append each distinct price once, as the links that produce it arrive.

    The other six tables come from the bundle and must not change for the lifetime of the output.
    Deduplication state is stored as one compact key per cohort line rather than per provider,
    and each micro-batch reads only the keys of the publications it references.
    """
    table_names = ("billing_codes", "tins", "rates", "rate_metadata", "plan_files")
    materialized = map_concurrently(
        output.spark, materialize, [bundle.tables()[name] for name in table_names]
    )
    static_bundle = bundle.with_tables(
        **dict(zip(table_names, materialized, strict=True))
    )
    cohorts = provider_cohorts(static_bundle)
    prices_table = output.table("combined_prices")
    state_table = output.table("seen_lines")
    prices_table.create(PRICE_SCHEMA)

    def append_new_prices(batch_df: DataFrame, tag: str) -> None:
        batch_bundle = static_bundle.with_tables(
            tin_rate_file=select_loadable_rows(batch_df, TIN_RATE_FILE)
        )
        new_keys = _filter_new_keys(
            materialize(line_keys(batch_bundle, cohorts)), state_table
        )
        # Write the keys last so that a replayed batch identifies the same lines as new.
        prices_table.append(
            Prices.from_line_keys(new_keys, static_bundle, cohorts).rows(), tag
        )
        state_table.append(new_keys.sortWithinPartitions("source_key"), tag)
        prices_table.compact()
        state_table.compact()

    run({"combined_prices": foreach_batch(links, append_new_prices)}, output, every)
    return prices_table


def _filter_new_keys(keys: DataFrame, state_table: StoredTable) -> DataFrame:
    if not state_table.exists():
        return keys
    existing_keys = state_table.read()
    batch_sources = keys.select("source_key").distinct().take(_MAX_PUSHED_SOURCES + 1)
    if len(batch_sources) <= _MAX_PUSHED_SOURCES:
        existing_keys = existing_keys.filter(
            col("source_key").isin([row.source_key for row in batch_sources])
        )
    return materialize(keys.subtract(existing_keys))
