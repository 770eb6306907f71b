"""Exact set similarity join that avoids comparing all pairs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from rateloom.operators.joins import fanout_join, lookup_join
from rateloom.operators.ranking import with_running_totals
from rateloom.sources.scratch import materialize


def find_similar_sets(
    df: DataFrame,
    scope_col: str,
    set_id_col: str,
    element_cols: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Find all pairs of sets within a scope whose Jaccard similarity is at least ``threshold``.

    ``df`` must hold each set's distinct, non-null elements. The result has the scope column,
    ``<set_id_col>_a`` (sorting before) ``<set_id_col>_b``, ``shared_count`` and ``jaccard``.

    Uses the prefix and positional filtering of Xiao et al. (2008). With elements ordered by
    ascending frequency, similar sets must have overlapping prefixes, so only rare elements
    generate candidate pairs. Each candidate is then verified in full. Sets are never collected
    into arrays, so they may be of any size.
    """
    token_cols = [scope_col, *element_cols]
    df = materialize(df.select(*token_cols, set_id_col))
    frequencies = df.groupBy(token_cols).agg(count("*").alias("frequency"))
    ranked_tokens = with_running_totals(
        lookup_join(df, frequencies, token_cols),
        [scope_col, set_id_col],
        ["frequency", *element_cols],
        {"elements": lit(1)},
    )
    shared_tokens = materialize(
        ranked_tokens.filter("frequency > 1").selectExpr(
            *token_cols,
            f"{set_id_col} AS owner",
            "elements_total AS size",
            "elements_total - elements_before AS remaining",
        )
    )
    candidates = _find_candidate_pairs(shared_tokens, scope_col, token_cols, threshold)
    candidate_tokens = fanout_join(
        shared_tokens.selectExpr(*token_cols, "owner AS small"),
        candidates,
        [scope_col, "small"],
    )
    intersection = lookup_join(
        candidate_tokens,
        shared_tokens.selectExpr(*token_cols, "owner AS large"),
        [*token_cols, "large"],
        "left_semi",
    )
    pairs = intersection.groupBy(scope_col, "small", "large", "sizes").agg(
        count("*").alias("n")
    )
    meets_threshold = (
        f"n * {threshold.denominator} >= (sizes - n) * {threshold.numerator}"
    )
    return pairs.filter(meets_threshold).selectExpr(
        scope_col,
        f"least(small, large) AS {set_id_col}_a",
        f"greatest(small, large) AS {set_id_col}_b",
        "n AS shared_count",
        "n / (sizes - n) AS jaccard",
    )


def _find_candidate_pairs(
    shared_tokens: DataFrame, scope_col: str, token_cols: list[str], threshold: Fraction
) -> DataFrame:
    """Return pairs that share a prefix token with enough tokens remaining to meet the threshold."""
    p, q = threshold.numerator, threshold.denominator
    large_prefixes = shared_tokens.filter(f"remaining * {q} >= size * {p}").selectExpr(
        *token_cols,
        "owner AS large",
        "size AS large_size",
        "remaining AS large_remaining",
    )
    small_prefixes = shared_tokens.filter(
        f"remaining * {p + q} >= size * {2 * p}"
    ).selectExpr(
        *token_cols,
        "owner AS small",
        "size AS small_size",
        "remaining AS small_remaining",
    )
    return (
        fanout_join(large_prefixes, small_prefixes, token_cols)
        .withColumn("sizes", expr("small_size + large_size"))
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(f"least(small_remaining, large_remaining) * {p + q} >= sizes * {p}")
        .select(scope_col, "small", "large", "sizes")
        .distinct()
    )
