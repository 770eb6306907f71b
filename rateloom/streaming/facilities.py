"""Maintain a provider directory from a stream of registry rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from rateloom.functions.text import concat_non_null
from rateloom.functions.values import to_day, to_npi
from rateloom.model.dataset import Dataset
from rateloom.model.providers import registry_records
from rateloom.schemas import LINE_NO, TAXONOMY_COLUMNS
from rateloom.sources.stored import StoredTable
from rateloom.streaming.feeds import write_quarantine_stream, run, upsert_into


def upsert_directory(
    facilities: DataFrame, output: Dataset, every: str | None = None
) -> StoredTable:
    """Upsert the latest cleaned record and the total row count for each NPI.

    The latest record is chosen by ``last_update_date``, with ties broken by the highest
    ``line_no``. Rows without a valid NPI are quarantined.
    """
    # Structs compare field by field with nulls first, so the max is the latest record.
    record = struct(
        to_day("last_update_date").alias("last_update_date"),
        LINE_NO,
        "facility_name",
        "city",
        "state",
        concat_non_null(*TAXONOMY_COLUMNS).alias("combined_taxonomy_codes"),
    )
    latest_records = (
        registry_records(facilities)
        .groupBy("npi")
        .agg(F.max(record).alias("record"), count("*").alias("record_count"))
    )
    entries = latest_records.select("npi", "record.*", "record_count").select(
        "npi",
        LINE_NO,
        "facility_name",
        "city",
        "state",
        "last_update_date",
        "combined_taxonomy_codes",
        "record_count",
    )
    table = output.table("directory")
    writers = {
        "directory": upsert_into(entries, table, "npi"),
        "quarantine": write_quarantine_stream(
            facilities.filter(isnull(to_npi("npi"))), output
        ),
    }
    run(writers, output, every)
    return table
