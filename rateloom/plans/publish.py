"""Publish prices for the application as monthly plan datasets and as provider documents."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_format,
    lit,
    sort_array,
    struct,
    trunc,
)

from rateloom.functions.text import folder_name
from rateloom.model.bundle import Bundle
from rateloom.model.inputs import Inputs
from rateloom.model.prices import Prices
from rateloom.model.procedures import keep_named
from rateloom.model.providers import provider_directory
from rateloom.operators.counts import row_counts
from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.schemas import PLAN_KEY, SERVICE_KEY
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.scratch import materialize, releases_scratch

_PARTITION_COLUMNS = ("of_month", "of_payer", "of_plan")


def export_plan_datasets(
    spark: SparkSession, folder: str, output: str, *, month: str | None = None
) -> DataFrame:
    """Publish the final table as one dataset per month, payer and plan; return their manifest.

    If ``month`` (``yyyy-MM``) is given, only that month is built and overwritten.
    """
    inputs = Inputs(spark, folder)
    bundle = inputs.bundle()
    if month:
        bundle = bundle.where_files(col("month") == date.fromisoformat(f"{month}-01"))
    prices = Prices.final(bundle, inputs.facilities(), inputs.lookup())
    manifest = publish_by_plan(prices, output)
    if month and manifest.isEmpty():
        with files.publishing(
            spark, files.join(output, f"of_month={month}")
        ) as staging_dir:
            files.make_folder(spark, staging_dir)
    return manifest


@releases_scratch
def provider_price_documents(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Write one JSON line per provider, with its named procedures and their price ranges."""
    inputs = Inputs(spark, folder)
    documents = build_provider_documents(
        inputs.bundle(), inputs.facilities(), inputs.lookup()
    )
    return log_report(
        "publish", row_counts({"providers": write_json_lines(documents, output)})
    )


def publish_by_plan(prices: Prices, output: str) -> DataFrame:
    """Overwrite only the month partitions present in ``prices``, and return their manifest.

    Each ``of_month=<yyyy-MM>`` folder holds Parquet ``datasets``, partitioned by payer and plan,
    and a ``manifest`` computed from the written files. Both are swapped in together.
    """
    spark = prices.lines.sparkSession
    partition_exprs = {
        "of_month": coalesce(date_format("last_updated_on", "yyyy-MM"), lit("undated")),
        "of_payer": folder_name("reporting_entity_name"),
        "of_plan": folder_name("plan_id"),
    }
    partitioned = replace(
        prices, sources=prices.sources.withColumns(partition_exprs)
    ).rows(together=_PARTITION_COLUMNS)
    with files.work_folder(spark, output) as work_dir:
        datasets_dir = files.join(work_dir, "datasets")
        manifest_dir = files.join(work_dir, "manifest")
        partitioned.write.partitionBy(*_PARTITION_COLUMNS).parquet(datasets_dir)
        written_df = spark.read.schema(partitioned.schema).parquet(
            files.literal(datasets_dir)
        )
        manifest = materialize(_build_manifest(written_df))
        manifest.write.partitionBy("of_month").parquet(manifest_dir)
        for month_entry in files.list_entries(spark, datasets_dir):
            if month_entry.is_folder:
                with files.publishing(
                    spark, files.join(output, month_entry.name)
                ) as staging_dir:
                    files.make_folder(spark, staging_dir)
                    for subdir in ("datasets", "manifest"):
                        source = files.join(work_dir, subdir, month_entry.name)
                        files.rename(spark, source, files.join(staging_dir, subdir))
    return manifest.drop(*_PARTITION_COLUMNS)


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifests of all published months, including the partition folder names."""
    return spark.read.parquet(
        files.join(files.literal(output), "of_month=*", "manifest")
    )


def build_provider_documents(
    bundle: Bundle, facilities: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build one row per NPI with its name and its ``procedures``, at most one per service."""
    tin_rate_ranges = (
        bundle.current()
        .base_offers(repeats=True)
        .groupBy("tin_id", *PLAN_KEY, *SERVICE_KEY)
        .agg(F.min("rate").alias("low"), F.max("rate").alias("high"))
    )
    services = (
        fanout_join(keep_named(tin_rate_ranges, lookup), bundle.tin_npis(), "tin_id")
        .groupBy("npi", *SERVICE_KEY, "procedure_name")
        .agg(
            count_distinct(*PLAN_KEY).alias("plan_count"),
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
        )
    )
    procedure = struct(*services.drop("npi").columns)
    procedures = sort_array(collect_list(procedure))
    procedures_by_npi = services.groupBy("npi").agg(procedures.alias("procedures"))
    documents = lookup_join(
        procedures_by_npi, provider_directory(facilities), "npi", "left"
    )
    return documents.select("npi", "facility_name", "procedures")


def write_json_lines(df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with ``df`` as JSON Lines, and return the materialized DataFrame."""
    df = materialize(df)
    with files.publishing(df.sparkSession, output) as staging_dir:
        df.write.json(staging_dir, ignoreNullFields=False)
    return df


def _build_manifest(df: DataFrame) -> DataFrame:
    payer = col("reporting_entity_name").alias("payer")
    month = trunc("last_updated_on", "month").alias("month")
    return df.groupBy(*_PARTITION_COLUMNS, payer, "plan_id", month).agg(
        count("*").alias("row_count"),
        count_distinct("npi").alias("provider_count"),
        count_distinct("billing_code").alias("code_count"),
    )
