"""Column helpers for DataFrames whose schema is only partly known in advance."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit, raise_error, when
from pyspark.sql.types import StringType

from rateloom.functions.values import (
    MISSING_TOKENS_SQL,
    is_present,
    to_day,
    to_npi,
    to_number,
)

_PARSERS = {
    "integer": to_npi,
    "number": to_number,
    "date": to_day,
    "boolean": lambda column: expr(f"try_cast({column} AS boolean)"),
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, for names such as ``Country (U.S.)``."""
    return "`" + name.replace("`", "``") + "`"


def as_list(columns: str | Iterable) -> list:
    """Convert a column name or an iterable of columns to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def require_columns(
    df_or_header: DataFrame | list[str], required: Iterable[str], table_label: str
) -> None:
    """Raise ``ValueError`` listing any missing required columns. Does not trigger a Spark job."""
    columns = set(
        df_or_header if isinstance(df_or_header, list) else df_or_header.columns
    )
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"{table_label} lacks the column(s) {', '.join(missing)}")


def select_named(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, columns))


def drop_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring any that are missing."""
    to_drop = set(columns)
    return select_named(df, [name for name in df.columns if name not in to_drop])


def drop_required(df: DataFrame, columns: Sequence[str], table_label: str) -> DataFrame:
    """Drop columns, raising ``ValueError`` if any are missing."""
    require_columns(df, columns, table_label)
    return drop_if_present(df, columns)


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a column at ``position``, replacing any existing column with that name."""
    column_order = [column for column in df.columns if column != name]
    column_order.insert(position, name)
    return select_named(df.withColumn(name, value), column_order)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in all string columns."""

    def nullify_missing(name: str) -> str:
        return f"if({name} IN ({MISSING_TOKENS_SQL}), NULL, {name}) AS {name}"

    return df.selectExpr(
        *(
            (
                nullify_missing(quoted(field.name))
                if field.dataType == StringType()
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``integer``, ``number``, ``date`` or ``boolean``.

    Missing values become null. Any other value that cannot be parsed fails the job.
    """
    require_columns(df, types, "the table")

    def parse_column(name: str, dtype: str) -> Column:
        column = quoted(name)
        error = raise_error(concat(lit(f"{name} holds no {dtype}: "), column))
        return when(is_present(column), coalesce(_PARSERS[dtype](column), error))

    return df.withColumns(
        {name: parse_column(name, dtype) for name, dtype in types.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
