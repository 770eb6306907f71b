"""Row counts as DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from rateloom.operators.columns import union_all
from rateloom.session import create_small_dataframe


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return coalesce(F.sum(column), lit(0))


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Compute the ``row_count`` of each table, including empty ones, in a single shuffle."""
    spark = next(iter(tables.values())).sparkSession
    zeros = create_small_dataframe(
        spark, ((name, 0) for name in tables), f"{label_col} string, n int"
    )
    ones = (
        df.select(lit(name), lit(1)).toDF(label_col, "n") for name, df in tables.items()
    )
    return (
        union_all([zeros, *ones]).groupBy(label_col).agg(F.sum("n").alias("row_count"))
    )


def count_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return a mapping of table name to row count."""
    return dict(row_counts(tables).collect())


def shape(df: DataFrame, prefix: str) -> DataFrame:
    """Return a single row with the ``<prefix>_rows`` and ``<prefix>_columns`` counts."""
    return df.agg(
        count("*").alias(f"{prefix}_rows"),
        lit(len(df.columns)).alias(f"{prefix}_columns"),
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def unpivot_step_counts(summary: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into ``step_no, step, row_count`` rows, in column order."""
    step_exprs = (
        f"{i}, '{name}', {name}" for i, name in enumerate(summary.columns, start=1)
    )
    stack_expr = f"stack({len(summary.columns)}, {', '.join(step_exprs)})"
    return summary.selectExpr(f"{stack_expr} AS (step_no, step, row_count)")
