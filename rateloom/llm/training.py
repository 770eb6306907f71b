"""Bounded stratified sampling and logistic regression for training the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from rateloom.operators.joins import lookup_join
from rateloom.sources.scratch import materialize

_SAMPLING_HASH_RANGE = 1 << 40
# Oversample slightly so that a class is unlikely to fall short of the requested size.
_OVERSAMPLING_FACTOR = 1.2
_MAX_BROADCAST_IDS = 1_000_000
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-5


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``n_folds`` is ``fold``. False for null IDs."""
    return (crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` distinct rows per non-null label.

    ``class_rows`` is the label's row count before sampling. Rows are prefiltered by hash before
    they are partitioned by label, so no task processes much more than ``limit`` rows per class.
    """
    df = df.filter(col(label_col).isNotNull())
    class_counts = df.groupBy(label_col).agg(count("*").alias("class_rows"))
    sample_key = (
        pmod(xxhash64(*df.columns), lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    candidates = lookup_join(df, class_counts, label_col).filter(
        sample_key * col("class_rows") < limit * _OVERSAMPLING_FACTOR
    )
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(sample_key, *df.columns)
    )
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(f"place <= {limit}")
        .drop("place")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per label, as ``doc_id``, ``text``, ``label`` and ``class_rows``.

    IDs are sampled before the join, so only the sampled texts are shuffled unless the sample is too
    large to broadcast. Rows with a null ID, text or label are ignored. If an ID has multiple texts,
    the lexicographically smallest is used.
    """
    labelled_ids = labels.select("doc_id", col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL"
    )
    sampled_ids = materialize(sample_per_class(labelled_ids, "label", limit))
    if sampled_ids.count() <= _MAX_BROADCAST_IDS:
        sampled_ids = broadcast(sampled_ids)
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(sampled_ids, "doc_id")
    )
    return texts.groupBy("doc_id", "label", "class_rows").agg(
        F.min("text").alias("text")
    )


def class_weights(labels: np.ndarray, class_rows: np.ndarray) -> np.ndarray:
    """Return sample weights that sum to one and restore the original class proportions."""
    weights = class_rows / np.bincount(labels, minlength=2)[labels]
    return weights / weights.sum()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    *,
    lasso: float = 0.0,
    ridge: float = 0.0,
    non_negative: bool = False,
) -> tuple[float, np.ndarray]:
    """Fit a penalised logistic regression using accelerated proximal gradient descent.

    Returns the intercept and coefficients. If either class is missing or there are no features,
    the coefficients are zero and the intercept is the smoothed log odds.
    """
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)) or not features.shape[1]:
        odds = (n_positive + 0.5) / (len(labels) - n_positive + 0.5)
        return float(np.log(odds)), np.zeros(features.shape[1])

    means = weights @ features
    design = np.column_stack([np.ones(len(labels)), features - means])
    step = 1 / (np.linalg.eigvalsh((design.T * weights) @ design)[-1] / 4 + ridge)
    params = lookahead = np.zeros(design.shape[1])
    since_restart = 0
    for _ in range(_MAX_ITERATIONS):
        updated = lookahead - step * (
            design.T @ (weights * (sigmoid(design @ lookahead) - labels))
        )
        coefs = updated[1:] - step * ridge * lookahead[1:]
        coefs = np.sign(coefs) * np.maximum(np.abs(coefs) - step * lasso, 0)
        updated[1:] = np.maximum(coefs, 0) if non_negative else coefs
        grad_norm = np.abs(updated - lookahead).max() / step
        since_restart = (
            0 if (lookahead - updated) @ (updated - params) > 0 else since_restart + 1
        )
        params, lookahead = updated, updated + since_restart / (since_restart + 3) * (
            updated - params
        )
        if grad_norm < _TOLERANCE:
            break
    return float(params[0] - means @ params[1:]), params[1:]
