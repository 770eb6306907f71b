"""Set similarity join within one block, using a dual-tree traversal of signature trees.

Each node stores the bitwise OR of its sets' bitmaps and their size range. Two nodes can contain a
similar pair only if their bitmaps share enough bits, so a single check can prune all descendant
pairs. Every token shared by two sets gets a dedicated bit, so the check is exact at the leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from rateloom.llm.batches import unique_counts

_FAN_OUT = 8
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
# Maximum number of 64-bit bitmap words compared per batch.
_WORDS_PER_STEP = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """One level of the tree. The children of node ``i`` start at index ``i * _FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
        )


def similar_pairs(
    sets: list[np.ndarray],
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: Fraction,
) -> Pairs:
    """Return the indices of left/right set pairs with Jaccard similarity >= ``threshold``.

    Sets must be sorted and non-empty. The two sides must be either disjoint or identical (a
    self-join). A self-join returns each unordered pair once and excludes self-pairs.
    """
    root, empty = np.zeros(1, int), np.zeros(0, int)
    if not (is_left.any() and is_right.any()):
        return empty, empty
    bitmaps = _bitmaps(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    # Similar sets usually share their minimum token, so sorting by it puts them in one subtree.
    order = np.lexsort((sizes, np.array([tokens[0] for tokens in sets])))
    left = order[is_left[order]]
    right = order[is_right[order]]
    is_self_join = np.array_equal(left, right)

    levels = [
        tuple(_Level(bitmaps[side], sizes[side], sizes[side]) for side in (left, right))
    ]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))
    matches = [
        (empty, empty),
        *_traverse_node_pairs(levels, (root, root), threshold, is_self_join),
    ]
    a, b = (np.concatenate(side) for side in zip(*matches, strict=True))
    is_distinct = left[a] != right[b]
    return left[a[is_distinct]], right[b[is_distinct]]


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    tokens = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])
    vocabulary, counts = unique_counts(tokens)
    token_indices = np.searchsorted(vocabulary, tokens)
    is_shared = counts > 1
    has_bit = is_shared[token_indices]
    bits = (np.cumsum(is_shared) - 1)[token_indices[has_bit]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids[has_bit], bits // 64), 1 << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def _traverse_node_pairs(
    levels: list[tuple[_Level, _Level]],
    nodes: Pairs,
    threshold: Fraction,
    is_self_join: bool,
) -> Iterator[Pairs]:
    """Yield batches of similar leaf pairs under the given top-level node pairs."""
    *lower_levels, (left, right) = levels
    a, b = _promising(left, right, nodes, threshold)
    if not lower_levels:
        yield a, b
        return
    batch_size = max(_WORDS_PER_STEP // (left.bitmaps.shape[1] * _FAN_OUT**2), 1)
    n_left, n_right = (len(level.bitmaps) for level in lower_levels[-1])
    for start in range(0, len(a), batch_size):
        x = (a[start : start + batch_size, None] * _FAN_OUT + _LEFT_CHILD).ravel()
        y = (b[start : start + batch_size, None] * _FAN_OUT + _RIGHT_CHILD).ravel()
        valid = (x < n_left) & (y < n_right) & ((x <= y) | (not is_self_join))
        yield from _traverse_node_pairs(
            lower_levels, (x[valid], y[valid]), threshold, is_self_join
        )


def _promising(left: _Level, right: _Level, nodes: Pairs, threshold: Fraction) -> Pairs:
    """Keep the node pairs whose Jaccard similarity upper bound meets ``threshold``."""
    a, b = nodes
    shared_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(shared_bits, np.minimum(left.largest[a], right.largest[b]))
    min_union = left.smallest[a] + right.smallest[b] - max_overlap
    is_candidate = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return a[is_candidate], b[is_candidate]
