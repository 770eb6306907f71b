"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found by traversing pairs of signature trees. A single tree over the whole corpus
would have saturated bitmaps, so the shingle sets are partitioned into many small trees, and Spark
co-locates the pairs of trees that can contain a match:

1. Identical sets are deduplicated, so exact duplicates add no further cost.
2. Similar sets share several of their rarest shingles (their prefix). Each set's primary bucket
   (``home``) is keyed by its prefix shingle that occurs in the most prefixes, so a cluster of
   near-duplicates spans few buckets.
3. A set is also replicated to each higher-frequency bucket with which it shares enough prefix
   shingles.
4. Each bucket is split into trees of bounded size, and one task traverses one pair of trees.
   It returns one row per matched set and never emits the pairs themselves.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from rateloom.llm import batches
from rateloom.llm.expressions import join_key
from rateloom.llm.signature_tree import similar_pairs
from rateloom.operators.graph import connected_components, connected_component_labels
from rateloom.operators.joins import lookup_join
from rateloom.sources.scratch import materialize, materialize_result

# Prefixes are sized so that similar sets share _PREFIX_MATCHES prefix shingles, plus one for every
# _SHINGLES_PER_MATCH shingles they contain. That much overlap is unlikely to occur by chance.
_PREFIX_MATCHES, _SHINGLES_PER_MATCH = 3, 50
# Number of hash slots for counting frequent shingles, to keep them out of the prefixes. This is
# only an optimization: the join is exact under any shingle ordering.
_FREQUENCY_SLOTS = 1 << 21
# Number of shingles a task counts per batch, and the minimum count for a shingle to be emitted.
_SHINGLES_PER_COUNT, _REPORTED_FROM = 1 << 21, 3
# Fixed overhead added to each set's shingle count, which bounds the number of sets per tree.
_SET_WEIGHT = 256


def similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each text is represented by
    its set of distinct shingles, or by its whole word sequence if it is shorter than one shingle.
    Two rows are linked if their Jaccard similarity is at least ``threshold`` (inclusive).
    ``n_links`` is a row's degree, and ``component_id`` is the lowest ``doc_id`` in its connected
    component.

    A text that is null or has no words has an empty set and no links. Duplicate rows link to each
    other. A shared ID alone never links rows, and null IDs are ignored when choosing the lowest.
    Other columns are ignored. ``tree_shingles`` bounds task memory and does not affect the result.
    """
    components = _assign_components(
        docs, _Similarity.of(shingle_words, threshold), tree_shingles
    )
    return components.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = 1 << 18,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``similarity_groups`` component, unchanged.

    Rows without words form their own components. Rows with the same ID and text are deduplicated.
    """
    similarity = _Similarity.of(shingle_words, threshold)
    canonical_keys = materialize_result(
        docs.sparkSession,
        lambda: _assign_components(docs, similarity, tree_shingles)
        .filter("key = first_key")
        .select("key"),
    )
    keyed = docs.select(_row_key(docs), struct("*").alias("row"))
    return (
        keyed.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


@dataclass(frozen=True)
class _Similarity:
    """Shingle size and Jaccard threshold, with the filter bounds derived from them."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(shingle_words, Fraction(threshold).limit_denominator())

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        words = batches.word_hashes([text.encode().lower() for text in texts])
        return list(
            map(
                batches.distinct,
                batches.shingle_hashes(words, self.shingle_words).rows(),
            )
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return ceil(size * self.threshold.numerator / self.threshold.denominator)

    def prefix_length(self, size: int) -> int:
        max_unmatched = size - math.ceil(self.threshold * size)
        return max_unmatched + _PREFIX_MATCHES + size // _SHINGLES_PER_MATCH

    def prefix_matches(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set of this size and any similar set."""
        overlap = self.least_overlap(size)
        return least(overlap, _PREFIX_MATCHES + floor(overlap / _SHINGLES_PER_MATCH))


def _row_key(docs: DataFrame) -> Column:
    """Build a join key that disambiguates null or duplicate IDs and sorts by ID, nulls last."""
    fields = "isnull(doc_id) AS no_id", "doc_id", "xxhash64(text) AS hash"
    return join_key(docs, *fields).alias("key")


def _assign_components(
    docs: DataFrame, similarity: _Similarity, tree_shingles: int
) -> DataFrame:
    texts = docs.select(_row_key(docs), "text")
    summaries = materialize(_summarize_shingle_sets(texts, similarity))
    sets = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("prefix").alias("prefix"),
        )
    )
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()))
    edges = materialize(_find_similarity_edges(texts, sets, similarity, tree_shingles))

    degrees = edges.groupBy("set_no").agg(F.sum("partners").alias("partners"))
    components = connected_components(edges, "set_no", "root").join(degrees, "set_no")
    assignments = (
        sets.drop("prefix")
        .join(components, "set_no", "left")
        .select(
            "digest",
            "key",
            coalesce("component", "set_no").alias("component"),
            expr("copies - 1 + nvl(partners, 0) AS n_links"),
        )
    )
    canonical_keys = assignments.groupBy("component").agg(
        F.min("key").alias("first_key")
    )
    by_digest = lookup_join(assignments.drop("key"), canonical_keys, "component")
    return lookup_join(summaries, by_digest, "digest", "left").selectExpr(
        "key",
        "n_shingles",
        "nvl(first_key, key) AS first_key",
        "nvl(first_key, key).doc_id AS component_id",
        "nvl(n_links, 0) AS n_links",
    )


def _summarize_shingle_sets(texts: DataFrame, similarity: _Similarity) -> DataFrame:
    """Compute the size, digest and prefix of each text's shingle set."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _shingle_log_frequencies(texts, similarity)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        signed = shingles.view(np.int64)
        order = np.argsort(
            frequencies.value.take(signed & _FREQUENCY_SLOTS - 1), kind="stable"
        )
        return signed[order[: similarity.prefix_length(len(shingles))]]

    def summarize(chunk: list[str]) -> dict[str, list]:
        sets = similarity.sets(chunk)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "prefix": [select_prefix(shingles) for shingles in sets],
        }

    summary_udf = batches.make_text_udf(
        summarize, "n_shingles long, digest binary, prefix array<long>"
    )
    return texts.select("key", summary_udf(col("text")).alias("summary")).select(
        "key", "summary.*"
    )


def _shingle_log_frequencies(texts: DataFrame, similarity: _Similarity) -> np.ndarray:
    """Return the log2 corpus frequency of the frequent shingles in each hash slot."""

    def count_frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(sets).view(np.int64)
        hashes.sort()
        lag = _REPORTED_FROM - 1
        shingles, excess_counts = batches.unique_counts(
            hashes[lag:][hashes[lag:] == hashes[:-lag]]
        )
        return pa.record_batch(
            {"slot": shingles % _FREQUENCY_SLOTS, "texts": excess_counts + lag}
        )

    def count_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for chunk in (
            chunk
            for batch in arrow_batches
            for chunk in batches.iter_chunks(batch["text"])
        ):
            buffer.append(np.concatenate(similarity.sets(chunk)))
            n_buffered += len(buffer[-1])
            if n_buffered >= _SHINGLES_PER_COUNT:
                yield count_frequent(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield count_frequent(buffer)

    counts = texts.select("text").mapInArrow(count_partition, "slot long, texts long")
    slots, totals = counts.groupBy("slot").sum("texts").toArrow().columns
    frequencies = np.zeros(_FREQUENCY_SLOTS, np.uint8)
    frequencies[slots.to_numpy()] = np.log2(totals.to_numpy())
    return frequencies


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, similarity: _Similarity, tree_shingles: int
) -> DataFrame:
    """Return each matched set's degree (``partners``) and component ``root`` per tree pair."""

    def join_tree_pair(group: pa.Table) -> pa.Table:
        columns = "set_no", "copies", "is_left", "is_right", "is_resident"
        set_ids, copies, is_left, is_right, is_primary = (
            group[c].to_numpy() for c in columns
        )
        chunks = batches.iter_chunks(group["text"])
        shingle_sets = [
            shingles for chunk in chunks for shingles in similarity.sets(chunk)
        ]
        a, b = similar_pairs(shingle_sets, is_left, is_right, similarity.threshold)
        # Skip pairs of two replicas: they are found in the primary bucket of one of the sets.
        has_primary = is_primary[a] | is_primary[b]
        a, b = a[has_primary], b[has_primary]
        degrees = np.bincount(a, copies[b], len(set_ids)) + np.bincount(
            b, copies[a], len(set_ids)
        )
        roots = set_ids[connected_component_labels(a, b, len(set_ids))]
        edges = pa.table(
            {"set_no": set_ids, "root": roots, "partners": degrees.astype(np.int64)}
        )
        return edges.filter(degrees > 0)

    members = _assign_trees(_assign_buckets(sets, similarity), tree_shingles)
    members = sets.select("set_no", "key", "copies").join(members, "set_no")
    bucketed = texts.join(members, "key").dropDuplicates(["key", "home"])
    tree_pairs = bucketed.withColumn(
        "other", expr("explode(sequence(0, trees - 1))")
    ).selectExpr(
        "home",
        "least(tree, other) AS left",
        "greatest(tree, other) AS right",
        "tree <= other AS is_left",
        "tree >= other AS is_right",
        "is_resident",
        "set_no",
        "copies",
        "text",
    )
    return tree_pairs.groupBy("home", "left", "right").applyInArrow(
        join_tree_pair, "set_no long, root long, partners long"
    )


def _assign_buckets(sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Assign each candidate set to its primary bucket and any replica buckets, keyed by ``home``.

    If two similar sets have different primary buckets, the one in the lower-frequency bucket is
    replicated to the other's bucket.
    """
    postings = sets.select("set_no", "size", explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    assignments = (
        lookup_join(postings, shingle_counts, "shingle")
        .groupBy("set_no", "size")
        .agg(
            collect_list("shingle").alias("shared"),
            F.max(struct("count", "shingle", floor(log2("size")).alias("band"))).alias(
                "home"
            ),
        )
    )
    min_matches = similarity.prefix_matches(col("size"))
    assignments = materialize(assignments.filter(F.size("shared") >= min_matches))

    shared = assignments.withColumn("shingle", explode("shared"))
    buckets = shared.groupBy("shingle", col("home").alias("host")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    min_overlap = similarity.least_overlap(greatest("size", "smallest"))
    length_filter = min_overlap <= least("size", "largest")
    matches = shared.join(buckets, "shingle").filter(
        (col("home") < col("host")) & length_filter
    )
    replicas = (
        matches.groupBy("set_no", "size", "host")
        .count()
        .filter(col("count") >= min_matches)
    )
    primaries = assignments.selectExpr(
        "set_no", "size", "xxhash64(home) AS home", "true AS is_resident"
    )
    return primaries.union(
        replicas.selectExpr("set_no", "size", "xxhash64(host)", "false")
    )


def _assign_trees(bucketed_sets: DataFrame, tree_shingles: int) -> DataFrame:
    """Hash each set to a ``tree`` among its bucket's ``trees``, dropping single-set buckets."""
    target_trees = ceil(F.sum(col("size") + _SET_WEIGHT) / tree_shingles)
    bucket_sizes = bucketed_sets.groupBy("home").agg(
        count("*").alias("sets"), least(target_trees, count("*")).alias("trees")
    )
    members = lookup_join(bucketed_sets, bucket_sizes.filter("sets > 1"), "home")
    return members.withColumn("tree", pmod(xxhash64("set_no"), "trees"))
