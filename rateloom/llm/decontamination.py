"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document. As in
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition
converts the containment threshold to its own Jaccard threshold. Documents are split into windows
about as long as the partition's items, which keeps that threshold high for any document length.

Items that share a MinHash value with a window become candidates, which are then verified by
computing their exact containment in the whole document.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from rateloom.llm import batches
from rateloom.llm.batches import Ragged
from rateloom.sources.scratch import materialize

# Per-item index overhead, expressed in equivalent bytes of text.
_BYTES_PER_ITEM = 200
_MATCHES_SCHEMA = "matches array<struct<containment: double, item_id: long>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add or replace a ``benchmark_items`` column listing the items found in each document.

    The column holds the ``containment`` and ``item_id`` of each item with at least ``threshold`` of
    its distinct shingles anywhere in the row's ``text``, sorted descending by both fields. An item
    that appears contiguously is missed with probability at most ``false_negative_rate``. There are
    no false positives.

    Words are case-insensitive runs of letters and digits. An item shorter than one shingle matches
    wherever all its words appear consecutively. Null texts and texts without words match nothing.
    Items are deduplicated by text, keeping the lowest ID. Duplicate rows get identical results.

    The benchmark is indexed and broadcast in blocks of about ``block_bytes``, and the corpus is
    scanned once per block without a shuffle.
    """
    items = benchmark.filter("text IS NOT NULL").groupBy("text")
    items = items.agg(F.min("item_id").cast("long").alias("item_id"))
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)

    def match_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("text"), lit(num_blocks)) == block
        ).toArrow()
        index = _BenchmarkIndex(
            block_items, shingle_words, threshold, false_negative_rate
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        search_udf = batches.make_text_udf(
            lambda texts: broadcast_index.value.search(texts), _MATCHES_SCHEMA
        )
        return search_udf(col("text"))["matches"]

    result_df = docs.withColumn("benchmark_items", match_block(0))
    for block in range(1, num_blocks):
        matches = concat("benchmark_items", match_block(block))
        result_df = materialize(result_df, long_rows=True).withColumn(
            "benchmark_items", matches
        )
    return result_df.withColumn(
        "benchmark_items", sort_array("benchmark_items", asc=False)
    )


def _hash_words(texts: list[str]) -> Ragged:
    codes, bounds = batches.code_points([text.casefold() for text in texts])
    normalized = np.where(batches.alphanumeric_table().take(codes), codes, ord(" "))
    normalized[bounds[1:-1] - 1] = ord("\n")
    lines = normalized.tobytes().decode("utf-32-le").encode().split(b"\n")
    return batches.word_hashes(lines)


class _BenchmarkIndex:
    """An index of the shingle sets of one block of items, partitioned by size in powers of two.

    An item with fewer than ``width`` words is a single shingle of its own width. Each width has
    separate partitions, which are queried with document shingles of the same width.
    """

    def __init__(
        self, items: pa.Table, width: int, threshold: float, false_negative_rate: float
    ):
        self.threshold = threshold
        self.ids = items["item_id"].to_pylist()
        self.sets = {}
        sets_by_size = defaultdict(dict)
        for chunk in batches.iter_chunks(items["text"]):
            words, offset = _hash_words(chunk), len(self.sets)
            widths = words.sizes.clip(1, width).tolist()
            shingles = {w: batches.shingle_hashes(words, w) for w in set(widths)}
            for row, item_width in enumerate(widths):
                item_shingles = self.sets[offset + row] = batches.distinct(
                    shingles[item_width].row(row)
                )
                if len(item_shingles):
                    sets_by_size[item_width, (len(item_shingles) - 1).bit_length()][
                        offset + row
                    ] = item_shingles
        self.partitions = defaultdict(list)
        for (item_width, _), shingle_sets in sets_by_size.items():
            self.partitions[item_width].append(
                _SizePartition(shingle_sets, threshold, false_negative_rate)
            )

    def search(self, texts: list[str]) -> dict[str, list]:
        words = _hash_words(texts)
        matches = [[] for _ in texts]
        for width, partitions in self.partitions.items():
            shingles = batches.shingle_hashes(words, width)
            candidates = defaultdict(list)
            for partition in partitions:
                for doc_index, item_index in partition.candidates(shingles):
                    candidates[doc_index].append(item_index)
            for doc_index, item_indices in candidates.items():
                doc_shingles = batches.distinct(shingles.row(doc_index))
                for item_index in item_indices:
                    item_shingles = self.sets[item_index]
                    in_doc = (
                        doc_shingles.take(
                            np.searchsorted(doc_shingles, item_shingles), mode="clip"
                        )
                        == item_shingles
                    )
                    if in_doc.mean() >= self.threshold:
                        matches[doc_index].append((in_doc.mean(), self.ids[item_index]))
        return {"matches": matches}


class _SizePartition:
    """MinHash signatures of similarly sized items; the sizes determine the permutation count."""

    def __init__(
        self,
        shingle_sets: dict[int, np.ndarray],
        threshold: float,
        false_negative_rate: float,
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
        self.stretch = int(sizes.max())
        # An item spans at most two adjacent windows, and their union's MinHash is one of theirs.
        min_overlap = threshold * sizes.min()
        min_jaccard = min_overlap / (2 * self.stretch + sizes.min() - min_overlap)
        num_perm = math.ceil(math.log(false_negative_rate) / math.log(1 - min_jaccard))
        # Multiplying by an odd number permutes the 32-bit values.
        self.permutations = (
            np.random.default_rng(0).integers(1 << 32, size=num_perm, dtype="u4") | 1
        )

        hashes = np.concatenate(list(shingle_sets.values())).astype(np.uint32)
        starts = np.cumsum(sizes) - sizes
        minhashes = np.array(
            [np.minimum.reduceat(hashes * perm, starts) for perm in self.permutations]
        )
        order = minhashes.argsort(axis=1)
        self.minima = np.take_along_axis(minhashes, order, axis=1)
        self.items = np.array(list(shingle_sets), np.int32)[order]
        # A prefilter on the low bits rejects most values faster than a binary search would.
        self.mask = np.uint32((1 << min((64 * minhashes.size).bit_length(), 24)) - 1)
        self.occupied = np.zeros(self.mask + 1, bool)
        self.occupied[minhashes & self.mask] = True

    def candidates(self, shingles: Ragged) -> set[tuple[int, int]]:
        """Return (document, item) index pairs where a window shares a MinHash with the item."""
        window_counts = -(-shingles.sizes // self.stretch)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            shingles.bounds[doc_indices]
            + batches.segment_offsets(window_counts) * self.stretch
        )
        positions = starts + np.arange(self.stretch)[:, None]
        # One column per window. A document's last window is padded with its last shingle.
        windows = shingles.values.astype(np.uint32)[
            np.minimum(positions, shingles.bounds[doc_indices + 1] - 1)
        ]

        pairs = set()
        for perm, item_minhashes, item_indices in zip(
            self.permutations, self.minima, self.items, strict=True
        ):
            window_minhashes = (windows * perm).min(axis=0)
            candidate_windows = np.flatnonzero(
                self.occupied.take(window_minhashes & self.mask)
            )
            hit_starts = np.searchsorted(
                item_minhashes, window_minhashes[candidate_windows], "left"
            )
            hit_counts = (
                np.searchsorted(
                    item_minhashes, window_minhashes[candidate_windows], "right"
                )
                - hit_starts
            )
            if hit_counts.any():
                hit_items = item_indices[
                    np.repeat(hit_starts, hit_counts)
                    + batches.segment_offsets(hit_counts)
                ]
                pairs.update(
                    zip(
                        np.repeat(doc_indices[candidate_windows], hit_counts).tolist(),
                        hit_items.tolist(),
                    )
                )
        return pairs
