"""Queries that run each corpus operator on a folder's full tables with production settings.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``conversations``. Models hold out one fold of documents from training and flag it for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    greatest,
    signum,
    size,
    sort_array,
)

from rateloom.llm.decontamination import find_benchmark_items
from rateloom.llm.jaccard_join import similarity_groups
from rateloom.llm.language import fit_language_model, identify_languages
from rateloom.llm.licenses import scan_licenses
from rateloom.llm.line_templates import drop_recurring_lines
from rateloom.llm.mixing import plan_mix, round_robin_weights
from rateloom.llm.quality import fit_rule_ensemble, score_quality
from rateloom.llm.toxicity import fit_toxicity_model, score_toxicity
from rateloom.llm.training import in_fold
from rateloom.sources import files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(files.literal(files.join(folder, f"{name}.parquet")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's nearest language, cosine similarity and low-similarity flag."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(col("doc_id"), 4, 2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("identified.nearest").alias("lang_pred"),
        col("identified.cosine").alias("score"),
        "identified.rejected",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with boilerplate removed, and the dropped line numbers."""
    return drop_recurring_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return similarity_groups(docs, shingle_words=4, threshold=0.85)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's explicitly named licenses (``base_labels``) and all detected ones.

    ``score`` is the highest notice containment, 1 for a phrase match, or 0 if there is neither.
    """
    mentions = col("mentions")
    notices = col("notices")
    best_notices = F.filter(notices, lambda notice: notice.is_best)

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.word).cast("long").alias("first_word"),
        array_max(mentions.word).cast("long").alias("last_word"),
        format_labels(mentions.label).alias("base_labels"),
        format_labels(concat(mentions.label, best_notices.label)).alias("labels"),
        greatest(array_max(notices.containment), signum(size(mentions))).alias("score"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicting toxic for scores >= 0.5."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(col("doc_id"), 5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predictions(
        score_toxicity(docs, model), held_out, col("toxicity.score"), 0.5
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality, predicting good for scores >= 0.7."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(col("doc_id"), 4, 2)
    ensemble = fit_rule_ensemble(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predictions(
        score_quality(docs, ensemble), held_out, col("quality_score"), 0.7
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count and highest-containment item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "size(benchmark_items) > 0 AS contaminated",
        "bigint(size(benchmark_items)) AS n_items",
        "nvl(get(benchmark_items, 0).containment, 0) AS containment",
        "get(benchmark_items, 0).item_id AS item_id",
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with round-robin weights 3, 1, 2, a 150% word budget and a 2x cap per source."""
    return plan_mix(
        docs, round_robin_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return standard_mix(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _predictions(
    scored: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
