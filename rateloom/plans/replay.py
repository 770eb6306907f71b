"""Reprocess quarantined rows that were rejected only for their amount or date format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from rateloom.functions.values import to_day, to_number
from rateloom.model.bundle import MISSING_ID, Bundle
from rateloom.model.dataset import Dataset
from rateloom.operators.columns import normalize_missing, union_all
from rateloom.operators.joins import lookup_join
from rateloom.schemas import KEYED_TABLES, LINE_NO, RATE_TYPE, BundleTable
from rateloom.session import map_concurrently
from rateloom.sources.scratch import releases_scratch

REPAIRS = "repairs"

_ROW_KEY = ["delivery", LINE_NO]
_DOLLAR_AMOUNT_PATTERN = r"\A\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})++)(\.[0-9]+)?\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_SINGLE_DIGIT_PATTERN = r"-([0-9])(?![0-9])"


@releases_scratch
def replay_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Repair and load quarantined rows with rates like ``$1,204.00`` or dates like ``3/1/2024``.

    Each row is ``restored``, ``unrepairable`` or ``redundant`` (its id is already stored or has an
    earlier repairable row). Only unrepairable rows stay in quarantine. The ``repairs`` table logs
    each row's original and repaired value. An interrupted replay is safe to rerun.

    Returns each row's ``outcome``, repaired value and ``offers_gained`` (offers that now use it).
    """
    target = Dataset(spark, dataset)
    tables = [table for table in KEYED_TABLES if target.quarantine(table.name).exists()]
    if not tables:
        raise FileNotFoundError(f"no quarantine in {dataset}")
    delivery = target.next_delivery()
    repair_log = target.table(REPAIRS)
    tag = f"replay-{delivery}"
    # Write the outcomes first so that a rerun applies the same ones.
    repair_log.append(
        union_all(_classify_replay_outcomes(target, table) for table in tables), tag
    )
    outcomes = repair_log.read_tagged(tag)

    def apply_outcomes(table: BundleTable) -> None:
        quarantine = target.quarantine(table.name)
        table_outcomes = outcomes.filter(col("table_name") == table.name)
        rejected = quarantine.read()
        restored = rejected.join(
            table_outcomes.filter("outcome = 'restored'").drop("id"), _ROW_KEY
        )
        repaired_column = "repaired_rate" if table.rate_field else "repaired_date"
        repaired = normalize_missing(restored).withColumn(
            _typed_field(table), col(repaired_column)
        )
        target.stage_absent(
            table, repaired.select(*table.fields), ["id"], delivery, tag
        )()
        resolved = table_outcomes.filter("outcome != 'unrepairable'")
        quarantine.replace(
            rejected.join(resolved, _ROW_KEY, "left_anti").select(rejected.columns), tag
        )

    map_concurrently(spark, apply_outcomes, filter(_typed_field, tables))
    rows_added = expr("count_if(outcome = 'restored') AS rows_added")
    target.record_load(delivery, outcomes.groupBy("table_name").agg(rows_added))
    return _with_restored_offer_counts(outcomes, target.bundle())


def _typed_field(table: BundleTable) -> str | None:
    return table.rate_field or table.date_field


def _repair_rate(column: str) -> Column:
    return when(
        col(column).rlike(_DOLLAR_AMOUNT_PATTERN),
        to_number(f"translate({column}, '$,', '')"),
    )


def _repair_date(column: str) -> Column:
    year_first = f"regexp_replace({column}, r'{_US_DATE_PATTERN}', '$3-$1-$2')"
    return to_day(f"regexp_replace({year_first}, r'{_SINGLE_DIGIT_PATTERN}', '-0$1')")


def _classify_replay_outcomes(dataset: Dataset, table: BundleTable) -> DataFrame:
    has_id = col("reason") != MISSING_ID
    field = _typed_field(table)
    repaired_rate = (
        _repair_rate(field) if table.rate_field else lit(None).cast(RATE_TYPE)
    )
    repaired_date = _repair_date(field) if table.date_field else lit(None).cast("date")
    candidates = (
        dataset.quarantine(table.name)
        .read()
        .select(
            lit(table.name).alias("table_name"),
            *_ROW_KEY,
            "id",
            (col(field) if field else lit(None).cast("string")).alias("original"),
            when(has_id, repaired_rate).alias("repaired_rate"),
            when(has_id, repaired_date).alias("repaired_date"),
        )
    )
    is_repairable = isnotnull("repaired_rate") | isnotnull("repaired_date")
    first_per_id = (
        candidates.filter(is_repairable)
        .groupBy("id")
        .agg(F.min(struct(*_ROW_KEY)).alias("first"))
    )
    to_restore = first_per_id.join(dataset.table(table.name).read(), "id", "left_anti")
    outcome = (
        when(~is_repairable, "unrepairable")
        .when(struct(*_ROW_KEY) == col("first"), "restored")
        .otherwise("redundant")
    )
    return (
        lookup_join(candidates, to_restore, "id", "left")
        .withColumn("outcome", outcome)
        .drop("first")
    )


def _with_restored_offer_counts(outcomes: DataFrame, bundle: Bundle) -> DataFrame:
    join_keys = ["table_name", "id"]
    references = bundle.offers().selectExpr(
        """stack(3, 'rates', rate_id, 'rate_metadata', rate_metadata_id, 'plan_files', file_id)
           AS (table_name, id)"""
    )
    restored = outcomes.filter("outcome = 'restored'").select(join_keys)
    offer_counts = (
        lookup_join(references, restored, join_keys, "left_semi")
        .groupBy(join_keys)
        .count()
    )
    return lookup_join(outcomes, offer_counts, join_keys, "left").selectExpr(
        "table_name",
        LINE_NO,
        "outcome",
        "repaired_rate",
        "repaired_date",
        "if(outcome = 'restored', nvl(count, 0), 0) AS offers_gained",
    )
