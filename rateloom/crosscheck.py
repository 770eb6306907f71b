"""DuckDB reference queries for validating the Spark job results.

Each package keeps its queries in a ``sql`` folder. They build on the shared CTEs defined in
``model/sql/vocabulary.sql`` and share no logic with the Spark code.
"""

import re
import string
from importlib import resources

from rateloom.functions.values import MISSING_TOKENS_SQL

_MISSING_TOKENS_LIST = f"({MISSING_TOKENS_SQL})"
_NUMBER_SQL = (
    r"(CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *')"
    " THEN TRY_CAST(trim(@) AS DECIMAL(28, 10))::DECIMAL(38, 10) END)"
)

# Scalar macros used in the queries; "@" is the placeholder for the column name argument.
_SQL_MACROS = {
    "missing_tokens": _MISSING_TOKENS_LIST,
    "present": f"(CASE WHEN @ NOT IN {_MISSING_TOKENS_LIST} THEN @ END)",
    "ascii_upper": f"translate(@, '{string.ascii_lowercase}', '{string.ascii_uppercase}')",
    "as_number": _NUMBER_SQL,
    "as_npi": f"(CASE WHEN {_NUMBER_SQL} % 1 = 0 THEN {_NUMBER_SQL}::BIGINT END)",
    "as_day": (
        "(CASE WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND @ >= '0001'"
        " THEN TRY_CAST(@ AS DATE) END)"
    ),
    "as_json_list": (
        f"nullif(to_json(list_sort([e FOR e IN @ IF e NOT IN {_MISSING_TOKENS_LIST}]))::VARCHAR, '[]')"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]*)\)")


def load_query(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from ``package`` as a standalone query over the raw input tables."""
    return expand_query(read_sql_file(package, name))


def expand_query(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared CTEs and expanding macros."""
    sql = f"WITH\n{read_sql_file('rateloom.model', 'vocabulary')}\nSELECT * FROM (\n{query}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), sql
    )


def read_sql_file(package: str, name: str) -> str:
    """Return the raw contents of ``sql/<name>.sql`` in ``package``."""
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
