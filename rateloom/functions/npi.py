"""Validation of National Provider Identifiers (NPIs) parsed as integers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    reverse,
    split,
    transform,
    when,
)

# The Luhn checksum covers the card issuer prefix followed by the ten NPI digits.
_ISSUER_PREFIX = 80840


def has_ten_digits(npi: str) -> Column:
    """Check for ten digits, rejecting placeholders such as 0 and truncated or overlong numbers."""
    return col(npi).between(1_000_000_000, 9_999_999_999)


def has_valid_check_digit(npi: str) -> Column:
    """Validate the Luhn checksum of a ten-digit NPI."""
    digits = split(
        reverse(concat(lit(str(_ISSUER_PREFIX)), col(npi).cast("string"))), ""
    )
    weighted = transform(digits, lambda digit, i: digit.try_cast("int") * (1 + i % 2))
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return total % 10 == 0
