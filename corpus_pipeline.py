"""Build a training mix from raw documents: filter, strip boilerplate, dedupe, decontaminate, mix.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

All stages tolerate edge cases. Null and empty texts are never flagged as toxic, duplicated or
contaminated, so they reach the mixing stage with a size of 0. The near-duplicate stage keeps one
copy of repeated rows. Empty input produces empty output, and extra columns pass through unless
they are named ``copy_no``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from rateloom.llm.decontamination import find_benchmark_items
from rateloom.llm.jaccard_join import drop_near_duplicates
from rateloom.llm.line_templates import drop_recurring_lines
from rateloom.llm.mixing import apply_mix
from rateloom.llm.queries import read_table, standard_mix
from rateloom.llm.toxicity import drop_toxic, fit_toxicity_model
from rateloom.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and update ``n_chars``.

    Each line is kept in the first document containing it, so near-duplicates are not all removed.
    """
    stripped_df = drop_recurring_lines(_pack_columns(docs), keep_first=True)
    is_unchanged = size("dropped_lines") == 0
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
    filtered_df = stripped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return _unpack_columns(
        filtered_df.withColumn("rest", col("rest").withField("n_chars", n_chars))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    annotated_df = find_benchmark_items(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(annotated_df.filter(size("benchmark_items") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, numbering the copies in ``copy_no``."""
    return apply_mix(docs, standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir), long_rows=True
        )
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns an operator adds."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
