"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null input."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def join_key(df: DataFrame, *fields: str) -> Column:
    """Combine SQL expressions into a struct for use as a null-safe join key.

    The key is cast to the type it would have when read back from a table. Otherwise a join would
    add an implicit cast, and a later ``groupBy`` on the key would trigger another shuffle.
    """
    key = struct(*map(expr, fields))
    return key.cast(df.select(key).dtypes[0][1])
