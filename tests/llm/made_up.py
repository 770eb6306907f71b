"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rateloom.session import create_small_dataframe

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "label",
    "words",
    "tokens",
    "weight",
    "copies",
    "text_key",
    "dropped",
    "_hash",
    "odd.name",
)


def generate_words(
    seed: int, length: int, alphabet: str = "abcdefghiklmnop"
) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(length)]


def generate_sentence(seed: int, length: int, alphabet: str = "abcdefghiklmnop") -> str:
    return " ".join(generate_words(seed, length, alphabet))


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == "mine" for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def make_shingles(words: list[str], width: int) -> set[tuple]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
