"""Look up plain-language procedure names and filter by billing code lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, collect_set, isnull, lit

from rateloom.operators.columns import normalize_missing, require_columns, select_named
from rateloom.operators.dedupe import last_per_key
from rateloom.operators.joins import lookup_join
from rateloom.schemas import LINE_NO, LOOKUP_COLUMNS


def lookup_entries(lookup: DataFrame) -> DataFrame:
    """Return each code's ``procedure_name`` from its last lookup row, even if the name is null."""
    require_columns(lookup, LOOKUP_COLUMNS, "the procedure lookup")
    normalized = normalize_missing(lookup.select(LINE_NO, *LOOKUP_COLUMNS))
    latest = last_per_key(normalized.filter("billing_code IS NOT NULL"), "billing_code")
    return latest.selectExpr(
        "billing_code", "plain_language_description AS procedure_name"
    )


def with_procedure_name(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``procedure_name`` by exact match on ``billing_code``, or null if unmatched."""
    joined = lookup_join(df, lookup_entries(lookup), "billing_code", "left")
    return select_named(joined, [*df.columns, "procedure_name"])


def keep_named(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``procedure_name`` and drop rows where it is null."""
    return with_procedure_name(df, lookup).filter("procedure_name IS NOT NULL")


def listed_codes(code_list: DataFrame) -> DataFrame:
    """Collect ``listed_types`` per ``billing_code``, setting ``any_type`` if a type is null."""
    require_columns(code_list, ["billing_code"], "the code list")
    if "billing_code_type" not in code_list.columns:
        code_list = code_list.withColumn("billing_code_type", lit(None).cast("string"))
    codes = normalize_missing(code_list).filter("billing_code IS NOT NULL")
    return codes.groupBy("billing_code").agg(
        collect_set("billing_code_type").alias("listed_types"),
        bool_or(isnull("billing_code_type")).alias("any_type"),
    )


def keep_listed_codes(df: DataFrame, code_list: DataFrame) -> DataFrame:
    """Keep rows whose code is listed with a matching ``billing_code_type`` or with no type."""
    joined = lookup_join(df, listed_codes(code_list), "billing_code")
    matched = joined.filter(
        "any_type OR array_contains(listed_types, billing_code_type)"
    )
    return matched.select(*df.columns)
