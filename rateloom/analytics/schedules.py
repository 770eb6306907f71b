"""Detect identical or similar fee schedules, which suggest jointly negotiated contracts.

A fee schedule is the set of services and rates that a TIN has with one payer.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rateloom.functions.digests import set_digest
from rateloom.model.bundle import Bundle
from rateloom.model.rates import schedule_lines
from rateloom.operators.joins import lookup_join
from rateloom.operators.similarity import find_similar_sets
from rateloom.schemas import SERVICE_KEY
from rateloom.sources.scratch import materialize

_LINE_COLUMNS = (*SERVICE_KEY, "rate")
_SCHEDULE_KEY = ("payer", "line_count", "digest")


def shared_fee_schedules(bundle: Bundle) -> DataFrame:
    """For each payer and TIN, return the lowest ID and count of TINs with an identical schedule."""
    schedules = materialize(_fingerprint_schedules(schedule_lines(bundle)))
    return lookup_join(schedules, _distinct_schedules(schedules), _SCHEDULE_KEY).select(
        "payer", "tin_id", "line_count", "schedule_tin_id", "tin_count"
    )


def similar_fee_schedules(
    bundle: Bundle, threshold: Fraction = Fraction(7, 10), min_lines: int = 5
) -> DataFrame:
    """Find all pairs of a payer's distinct schedules with Jaccard similarity >= ``threshold``.

    Identical schedules are deduplicated first, keeping the lowest TIN ID as the representative.
    """
    lines = materialize(schedule_lines(bundle))
    schedules = _distinct_schedules(_fingerprint_schedules(lines)).filter(
        col("line_count") >= min_lines
    )
    representatives = schedules.selectExpr("payer", "schedule_tin_id AS tin_id")
    lines = lookup_join(lines, representatives, ["payer", "tin_id"], "left_semi")
    return find_similar_sets(lines, "payer", "tin_id", _LINE_COLUMNS, threshold)


def _fingerprint_schedules(lines: DataFrame) -> DataFrame:
    return lines.groupBy("payer", "tin_id").agg(
        count("*").alias("line_count"), set_digest(*_LINE_COLUMNS).alias("digest")
    )


def _distinct_schedules(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy(*_SCHEDULE_KEY).agg(
        F.min("tin_id").alias("schedule_tin_id"), count("*").alias("tin_count")
    )
