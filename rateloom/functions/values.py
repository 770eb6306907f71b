"""Parse CSV and JSON string fields: missing values, numbers, NPIs and dates.

Each function takes a column name or any SQL expression of type string. Malformed input never
raises an error, whether or not the session runs in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Missing-value tokens that spreadsheets and dataframe tools write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,2})? *\z"
_ZERO_MANTISSA_PATTERN = r"\A[ +-]*[0.]+[eE]"
_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_present(text: str) -> Column:
    """Return false for a missing-value token, null for null and true otherwise."""
    return expr(f"{text} NOT IN ({MISSING_TOKENS_SQL})")


def null_if_missing(text: str) -> Column:
    """Replace missing-value tokens with null."""
    return expr(f"if({text} IN ({MISSING_TOKENS_SQL}), NULL, {text})")


def drop_missing_elements(texts: str) -> Column:
    """Remove nulls and missing-value tokens from an array."""
    return expr(f"filter({texts}, text -> text NOT IN ({MISSING_TOKENS_SQL}))")


def to_number(text: str) -> Column:
    """Parse plain or scientific notation below 10^18 as a decimal with scale 10, else null."""
    return expr(f"cast({_number_sql(text)} AS decimal(38, 10))")


def to_npi(text: str) -> Column:
    """Parse an NPI as an integer: ``123.0`` is 123, while ``123.5`` and ``pending`` are null."""
    return expr(_npi_sql(text))


def to_npis(texts: str) -> Column:
    """Parse an array of strings into distinct, non-null NPIs."""
    return expr(
        f"array_distinct(array_compact(transform({texts}, text -> {_npi_sql('text')})))"
    )


def to_day(text: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return expr(f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS date), NULL)")


def _number_sql(text: str) -> str:
    # The cast overflows on a zero with a large exponent, such as 0e99.
    value = f"nvl(try_cast({text} AS decimal(28, 10)), if({text} RLIKE r'{_ZERO_MANTISSA_PATTERN}', 0, NULL))"
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', {value}, NULL)"


def _npi_sql(text: str) -> str:
    # Strip an all-zero fractional part. Non-integers keep theirs and fail the bigint cast.
    digits = f"replace(try_cast({_number_sql(text)} AS string), '.0000000000')"
    return (
        f"try_cast(if({text} RLIKE r'{_DIGITS_PATTERN}', {text}, {digits}) AS bigint)"
    )
