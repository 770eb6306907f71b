"""Exact ranks, running totals and quantiles for groups of any size.

A window or Spark's exact ``percentile`` processes each group in a single task. Here that applies
only to groups within the skew threshold; larger groups are range-partitioned by the sort order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from rateloom.operators.sizes import find_hot_key_hashes
from rateloom.session import get_shuffle_partitions
from rateloom.sources.scratch import materialize

Order = Sequence[Column | str]
Amounts = Mapping[str, Column]


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, amounts: Amounts
) -> DataFrame:
    """Add ``<name>_before``, ``<name>_through`` and ``<name>_total`` for each named amount.

    These are the exclusive running total, the inclusive running total and the group total. If
    ``group_cols`` is empty, the whole DataFrame is treated as one group. Ties are broken
    arbitrarily.
    """
    df = materialize(df)
    if not group_cols:
        return _running_totals_by_range(df, group_cols, order_by, amounts)
    hot_key_hashes = find_hot_key_hashes(df, group_cols)
    if not hot_key_hashes:
        return _running_totals_by_window(df, group_cols, order_by, amounts)
    is_hot_key = xxhash64(*group_cols).isin(hot_key_hashes)
    unskewed_totals = _running_totals_by_window(
        df.filter(~is_hot_key), group_cols, order_by, amounts
    )
    return unskewed_totals.unionByName(
        _running_totals_by_range(df.filter(is_hot_key), group_cols, order_by, amounts)
    )


def sorted_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> GroupedData:
    """Group rows for ``median`` and ``quantile`` aggregations over the non-null ``value_col``.

    ``weight`` names a frequency weight column: the number of values each row represents.
    """
    amount = col(weight) if weight else lit(1)
    return with_running_totals(df, group_cols, [value_col], {"values": amount}).groupBy(
        *group_cols
    )


def quantile_bounds(value_col: str, fraction: float) -> tuple[Column, Column]:
    """Return ``sorted_groups`` aggregates for the two values on either side of the quantile."""

    def value_at(index_expr: str) -> Column:
        contains_index = f"{index_expr} BETWEEN values_before AND values_through - 1"
        return expr(f"max(if({contains_index}, {value_col}, NULL))")

    index_expr = f"{fraction}D * (values_total - 1)"
    return value_at(f"floor({index_expr})"), value_at(f"ceil({index_expr})")


def quantile(value_col: str, fraction: float) -> Column:
    """Return a ``sorted_groups`` aggregate for the linearly interpolated quantile, as a double."""
    lower, upper = (
        bound.cast("double") for bound in quantile_bounds(value_col, fraction)
    )
    interpolation_weight = expr(f"({fraction}D * (max(values_total) - 1)) % 1")
    return lower + (upper - lower) * interpolation_weight


def median(value_col: str) -> Column:
    """Return a ``sorted_groups`` aggregate for the middle value, or the mean of the middle two."""
    lower, upper = (bound.cast("double") for bound in quantile_bounds(value_col, 0.5))
    return (lower + upper) / 2


def _running_totals_by_window(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, amounts: Amounts
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, amount in amounts.items():
        totals[f"{name}_through"] = F.sum(amount).over(running_window)
        totals[f"{name}_total"] = F.sum(amount).over(full_window)
    exclusive_totals = {
        f"{name}_before": col(f"{name}_through") - amounts[name] for name in amounts
    }
    return df.withColumns(totals).withColumns(exclusive_totals)


def _running_totals_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, amounts: Amounts
) -> DataFrame:
    """Compute running totals per range partition, then add the sums of preceding partitions."""
    # The input is read directly from materialized files, so row ids are stable across task retries.
    # The row id is a tiebreaker that lets a long run of equal values span several partitions.
    partitioned = materialize(
        df.withColumn("_row", monotonically_increasing_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_cols, *order_by, "_row"
        )
        .withColumns(
            {"_group": struct(lit(0), *group_cols), "_range": spark_partition_id()}
        )
        .drop("_row")
    )
    partition_sums = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    # At most one row per partition plus one per skewed group, so no more than twice the task count.
    offsets = _running_totals_by_window(
        partition_sums,
        ["_group"],
        ["_range"],
        {f"_{name}": col(f"_{name}") for name in amounts},
    )
    totals = {}
    for name in amounts:
        for running_col in (f"{name}_before", f"{name}_through"):
            totals[running_col] = col(f"_{name}_before") + col(running_col)
        totals[f"{name}_total"] = col(f"_{name}_total")
    local_totals = _running_totals_by_window(
        partitioned, ["_group", "_range"], order_by, amounts
    )
    joined = local_totals.join(broadcast(offsets), ["_group", "_range"])
    return joined.withColumns(totals).drop(*offsets.columns)
