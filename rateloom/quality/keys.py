"""Key integrity checks for a bundle: rejected rows, conflicting IDs and orphaned foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from rateloom.model.bundle import MISSING_ID, Bundle, validate_rows
from rateloom.model.inputs import Inputs
from rateloom.operators.columns import union_all
from rateloom.operators.joins import lookup_join
from rateloom.schemas import KEYED_TABLES, LINE_NO, BundleTable
from rateloom.session import map_concurrently, create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_files import write_new_csv
from rateloom.sources.scratch import materialize

_ID_KEY = ("table_name", "id")

# The bundle's foreign keys, as (referencing table, column, referenced table).
FOREIGN_KEYS = (
    ("tin_rate_file", "tin_id", "tins"),
    ("tin_rate_file", "rate_id", "rates"),
    ("tin_rate_file", "file_id", "plan_files"),
    ("rates", "code_id", "billing_codes"),
    ("rates", "rate_metadata_id", "rate_metadata"),
    ("npi_tin", "tin_id", "tins"),
)


def quarantine_rejected_rows(
    spark: SparkSession, folder: str, quarantine: str
) -> DataFrame:
    """Copy the bundle rows that a load would reject to ``quarantine`` and return their errors."""
    return rejected_rows(Inputs(spark, folder).raw_bundle(), quarantine)


def rejected_rows(raw_tables: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Return each rejected row's invalid field and whether its ID still loads from a valid row.

    The original rejected rows are written to ``quarantine``, one CSV file per table.
    """
    spark = raw_tables[KEYED_TABLES[0].name].sparkSession
    validated_tables = {
        table: validate_rows(raw_tables[table.name], table) for table in KEYED_TABLES
    }

    def get_validation_results(table: BundleTable) -> DataFrame:
        typed_field = table.rate_field or table.date_field or "id"
        return validated_tables[table].selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            LINE_NO,
            "reason",
            f"if(reason = '{MISSING_ID}', 'id', '{typed_field}') AS column_name",
            f"if(reason = '{MISSING_ID}', given.id, given.{typed_field}) AS raw_value",
        )

    with files.publishing(spark, quarantine) as staging_dir:

        def write_rejected_rows(table: BundleTable) -> None:
            invalid_df = validated_tables[table].filter("reason IS NOT NULL")
            path = files.join(staging_dir, table.filename)
            write_new_csv(invalid_df.select("given.*", LINE_NO, "reason"), path)

        map_concurrently(spark, write_rejected_rows, KEYED_TABLES)

    results = union_all(map(get_validation_results, KEYED_TABLES))
    rejected_df = materialize(results.filter("reason IS NOT NULL"))
    affected_df = lookup_join(
        results, rejected_df.select(*_ID_KEY).distinct(), _ID_KEY, "left_semi"
    )
    recovered_ids = (
        affected_df.filter("reason IS NULL")
        .selectExpr(*_ID_KEY, "true AS loads")
        .distinct()
    )
    return lookup_join(rejected_df, recovered_ids, _ID_KEY, "left").selectExpr(
        "table_name",
        LINE_NO,
        "reason",
        "column_name",
        "raw_value",
        "loads IS NOT NULL AS id_recovered",
    )


def conflicting_ids(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return IDs with conflicting valid rows, where keeping only the first row loses data."""

    def get_variants(table: BundleTable) -> DataFrame:
        valid_df = validate_rows(raw_tables[table.name], table).filter("reason IS NULL")
        variant_counts = valid_df.groupBy(*table.fields).agg(
            count("*").alias("copies"), F.min(LINE_NO).alias(LINE_NO)
        )
        return variant_counts.selectExpr(
            f"'{table.name}' AS table_name", "id", "copies", LINE_NO
        )

    variants = materialize(union_all(map(get_variants, KEYED_TABLES)))
    id_stats = variants.groupBy(*_ID_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
        F.min(LINE_NO).alias("loaded_line_no"),
    )
    conflicting_variants = lookup_join(
        variants, id_stats.filter("variant_count > 1"), _ID_KEY
    )
    return (
        conflicting_variants.filter(f"{LINE_NO} > loaded_line_no")
        .groupBy(id_stats.columns)
        .agg(F.min(LINE_NO).alias("first_conflict_line_no"))
    )


def orphan_references(bundle: Bundle) -> DataFrame:
    """Count nulls, orphaned references and unreferenced target rows for each foreign key."""
    tables = bundle.tables()
    id_usage_dfs = [
        create_small_dataframe(
            bundle.rates.sparkSession,
            ((table, column, None, 0, False) for table, column, _ in FOREIGN_KEYS),
            "table_name string, column_name string, id string, uses int, loaded boolean",
        )
    ]
    for table, column, target in FOREIGN_KEYS:
        key_exprs = (f"'{table}' AS table_name", f"'{column}' AS column_name")
        references = tables[table].selectExpr(f"{column} AS id")
        id_usage_dfs.append(
            references.selectExpr(*key_exprs, "id", "1 AS uses", "false AS loaded")
        )
        id_usage_dfs.append(
            tables[target].selectExpr(*key_exprs, "id", "0 AS uses", "true AS loaded")
        )
    id_usage = (
        union_all(id_usage_dfs)
        .groupBy("table_name", "column_name", "id")
        .agg(F.sum("uses").alias("uses"), bool_or("loaded").alias("loaded"))
    )
    return id_usage.groupBy("table_name", "column_name").agg(
        expr("sum(uses) AS row_count"),
        expr("sum(if(id IS NULL, uses, 0)) AS missing_rows"),
        expr("sum(if(id IS NOT NULL AND NOT loaded, uses, 0)) AS orphan_rows"),
        expr("count_if(id IS NOT NULL AND NOT loaded) AS orphan_ids"),
        expr("count_if(loaded AND uses = 0) AS unused_targets"),
    )
