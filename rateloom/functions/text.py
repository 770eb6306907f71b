"""Column expressions for building and comparing strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    left,
    lit,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    to_json,
    translate,
    when,
)

from rateloom.functions.values import drop_missing_elements

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_SPACE
)
_JSON_STRING_LIST = (
    rf"\A{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_STRING}(?:,{_JSON_SPACE}{_JSON_STRING})*+)?\]"
    rf"{_JSON_SPACE}\z"
)


def concat_non_null(*columns: Column | str) -> Column:
    """Join the non-null values in order with ``", "``; return an empty string if all are null."""
    return concat_ws(", ", *columns)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def folder_name(column: str) -> Column:
    """Return a directory name for a value that is unique even on case-insensitive file systems.

    Short strings of uppercase letters and digits are used as is. Other strings are slugified and
    suffixed with a dot and a hash of the original value.
    """
    text = col(column)
    slug = left(regexp_replace(ascii_upper(text), "[^A-Z0-9]+", "-"), lit(40))
    hashed_name = concat(slug, lit("."), left(md5(text), lit(16)))
    plain_name = when(text.rlike(r"\A[A-Z0-9]{1,40}\z"), text)
    return coalesce(plain_name, hashed_name, lit("NOT-GIVEN"))


def plain_decimal(number: str) -> Column:
    """Format a decimal without an exponent or trailing zeros. Its scale must be positive."""
    trimmed_sql = f"trim(TRAILING '0' FROM try_cast({number} AS string))"
    return expr(f"trim(TRAILING '.' FROM {trimmed_sql})")


def to_json_list(values: str) -> Column:
    """Serialize an array's non-missing elements as sorted, compact JSON; null if there are none."""
    return nullif(to_json(sort_array(drop_missing_elements(values))), lit("[]"))


def from_json_list(column: str) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    text = col(column)
    return when(text.rlike(_JSON_STRING_LIST), from_json(text, "array<string>"))
