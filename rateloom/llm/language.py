"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams with sublinear term
frequency. Spherical k-means fits a few centroids per language, so that different scripts and
registers need not share one. A text is assigned the language of the centroid with the highest
cosine similarity, and is rejected if it falls below a threshold calibrated on that language's texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from rateloom.llm.batches import (
    Ragged,
    iter_chunks,
    code_points,
    letter_table,
    unique_counts,
    make_text_udf,
)
from rateloom.llm.training import sample_labelled_texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# Cosine similarities are binned so each language's histogram stays small for any corpus size.
_COSINE_BINS = 1000
_PREDICTION_SCHEMA = "language string, nearest string, cosine double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Centroid column ``i`` has label ``languages[i]`` and minimum cosine ``least_cosines[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: list[float]

    def predict(self, texts: list[str]) -> dict[str, tuple]:
        predictions = map(self._predict_one, texts, _tfidf_vectors(texts, self.idf))
        return dict(
            zip(("language", "nearest", "cosine", "rejected"), zip(*predictions))
        )

    def _predict_one(self, text: str, vector: tuple[np.ndarray, np.ndarray]) -> tuple:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0, True
        features, weights = vector
        cosines = weights @ self.centroids.take(features, axis=0)
        best = cosines.argmax()
        nearest = self.languages[best]
        cosine = min(round(float(cosines[best]), 5), 1.0)
        rejected = cosine < self.least_cosines[best]
        return UNDETERMINED if rejected else nearest, nearest, cosine, rejected


def fit_language_model(
    docs: DataFrame,
    *,
    sample_per_language: int = 2000,
    centroids_per_language: int = 4,
    outlier_share: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on each document's full ``text`` and ``lang`` label.

    Only the centroids are fitted on a sample, of at most ``sample_per_language`` documents, with
    one task per language. Document frequencies and rejection thresholds are computed from all rows:
    a language's threshold rejects at most ``outlier_share`` of its correctly classified texts.
    Rows with a null ``doc_id`` or ``lang``, or with no letters, are ignored.
    """
    has_letter = col("text").rlike(r"\p{L}")
    labelled = (
        docs.dropna(subset=["doc_id", "lang"]).select("lang", "text").filter(has_letter)
    )
    sample = sample_labelled_texts(docs, docs, "lang", sample_per_language).filter(
        has_letter
    )
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("doc_id")["text"]
        vectors = [
            vector
            for chunk in iter_chunks(texts)
            for vector in _tfidf_vectors(chunk, idf)
        ]
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {
                "language": [group["label"][0].as_py()],
                "centroids": pa.array([centroids.T.ravel()], pa.list_(pa.float32())),
            }
        )

    fitted = sample.groupBy("label").applyInArrow(
        fit_centroids, "language string, centroids array<float>"
    )
    fitted = fitted.toArrow().sort_by("language")
    packed = fitted["centroids"].combine_chunks()
    centroid_counts = packed.value_lengths().to_numpy() // _NUM_FEATURES
    languages = np.repeat(fitted["language"].to_numpy(), centroid_counts).tolist()
    centroids = np.ascontiguousarray(
        packed.flatten().to_numpy().reshape(-1, _NUM_FEATURES).T
    )
    model = LanguageModel(
        idf, centroids, languages, least_cosines=[0.0] * len(languages)
    )
    thresholds = _rejection_thresholds(
        identify_languages(labelled, model), outlier_share
    )
    return replace(
        model, least_cosines=[thresholds.get(language, 0.0) for language in languages]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the prediction struct ``identified``, replacing any existing column of that name.

    ``nearest`` is the language of the closest centroid and ``cosine`` its similarity, from 0 to 1.
    ``language`` equals ``nearest``, or ``und`` if the text is ``rejected`` as an outlier.
    Ties are broken alphabetically by language. A text that is null or has no letters gets ``und``
    in both fields and cosine 0, as does every text if the model is empty.

    Only ``text`` is read, in full, and there is no shuffle, so duplicate rows get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )
    return docs.withColumn("identified", predict_udf(col("text")))


def _ngram_counts(texts: list[str]) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct features and counts. Word separators collapse to one space."""
    characters = code_points([text.lower() for text in texts])
    is_letter = letter_table()[characters.values]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    codes = np.where(is_letter, characters.values, np.uint32(ord(" ")))[keep_mask]
    key_offsets = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    text_keys = np.repeat(key_offsets[:-1], characters.sizes)[keep_mask]

    keys, hashes = [], np.zeros_like(codes)
    for shift in range(_MAX_NGRAM_LENGTH):
        n_ngrams = max(len(codes) - shift, 0)
        hashes = (hashes[:n_ngrams] + codes[shift:]) * _HASH_MULTIPLIER
        within_text = text_keys[:n_ngrams] == text_keys[shift:]
        keys.append((text_keys[shift:] | hashes >> (32 - _FEATURE_BITS))[within_text])
    unique_keys, counts = unique_counts(np.concatenate(keys))
    return (
        Ragged(
            (unique_keys % _NUM_FEATURES).astype(np.uint16),
            np.searchsorted(unique_keys, key_offsets),
        ),
        counts,
    )


def _tfidf_vectors(
    texts: list[str], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    features, counts = _ngram_counts(texts)
    weights = Ragged(
        (1 + np.log(counts, dtype=np.float32)) * idf[features.values], features.bounds
    )
    for row_features, row_weights in zip(features.rows(), weights.rows(), strict=True):
        yield row_features, row_weights / (np.linalg.norm(row_weights) or 1)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. An extra feature counts all documents in the same pass."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                doc_freq[:-1] += np.bincount(
                    _ngram_counts(chunk)[0].values, minlength=_NUM_FEATURES
                )
                doc_freq[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    counts = docs.select("text").mapInArrow(count_partition, "feature long, texts long")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[counts["feature"].to_numpy()] = counts["texts"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _rejection_thresholds(
    predictions: DataFrame, outlier_share: float
) -> dict[str, float]:
    """Return each language's binned ``outlier_share`` cosine quantile over correct predictions."""
    cosine_bin = floor(col("identified.cosine") * _COSINE_BINS).alias("step")
    histogram = predictions.groupBy("identified.nearest", cosine_bin).agg(
        expr("count_if(identified.nearest = lang) AS texts")
    )
    by_language = Window.partitionBy("nearest")
    cumulative, total = (
        F.sum("texts").over(w) for w in (by_language.orderBy("step"), by_language)
    )
    accepted = histogram.withColumn(
        "accepted", cumulative > outlier_share * total
    ).filter("accepted")
    return dict(accepted.groupBy("nearest").agg(F.min("step") / _COSINE_BINS).collect())


def _spherical_kmeans(vectors: list[tuple], n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` unit-length centroids and return them as matrix columns."""
    assignments = np.random.default_rng(0).permutation(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.ascontiguousarray(sums[norms > 0].T / norms[norms > 0])
        cosines = np.array(
            [weights @ centroids[features] for features, weights in vectors]
        )
        if np.array_equal(assignments, cosines.argmax(axis=1)):
            break
        assignments = cosines.argmax(axis=1)
    return centroids
