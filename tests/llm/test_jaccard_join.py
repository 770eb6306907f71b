"""Tests for the Jaccard join against a brute-force pairwise comparison, on synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateloom.llm import signature_tree
from rateloom.llm.jaccard_join import drop_near_duplicates, similarity_groups
from rateloom.llm.signature_tree import similar_pairs
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_words,
    generate_sentence,
    make_shingles,
    with_conflicting_columns,
)


def are_similar(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_jaccard_join(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        make_shingles(text.encode().lower().split(), width) for text in texts
    ]
    group_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if are_similar(shingle_sets[a], shingle_sets[b], threshold):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            group_ids,
            link_counts,
            strict=True,
        )
    )


def generate_near_duplicate_texts() -> list[str]:
    """Generate mixed-size near-duplicates, a transitive chain, shared passages and low-vocabulary texts."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate((1, 3, 8, 20, 33, 60, 66, 130, 260)):
        for _ in range(60 if length == 130 else 9):
            words = generate_words(seed, length) + generate_words(
                rng.randrange(99, 104), rng.randint(0, 6)
            )
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["X", "x", "É", "é", "a b"]
                )
            texts.append(rng.choice(" \t\n").join(words))
    texts += [
        " ".join(generate_words(50, 400)[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_sentence(60, 40)} {generate_sentence(200 + n, n % 25)}"
        for n in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "tree_shingles"),
    [(4, "0.85", 1 << 18), (5, "0.8", 3000), (2, "0.5", 900)],
)
def test_groups_and_link_counts_match_brute_force(
    at_scale, width, threshold, tree_shingles
):
    texts = generate_near_duplicate_texts()
    result = similarity_groups(
        make_corpus_df(at_scale, texts),
        shingle_words=width,
        threshold=float(threshold),
        tree_shingles=tree_shingles,
    )
    assert collect_sorted_rows(result) == brute_force_jaccard_join(
        texts, width, Fraction(threshold)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=90),
    st.none() | st.integers(0, 90),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_traversal_finds_each_similar_pair_once(sets, left_count, threshold):
    is_left = np.arange(len(sets)) < (len(sets) if left_count is None else left_count)
    is_right = is_left if left_count is None else ~is_left
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in sets]
    pair_indices = similar_pairs(arrays, is_left, is_right, threshold)
    assert sorted(tuple(sorted(pair)) for pair in zip(*pair_indices, strict=True)) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_left[a] and is_right[b] and are_similar(sets[a], sets[b], threshold)
    ]


def test_traversal_prunes_most_pairs(monkeypatch):
    original_filter = signature_tree._promising
    candidate_counts = []

    def count_and_filter(left, right, nodes, threshold):
        candidate_counts.append(len(nodes[0]))
        return original_filter(left, right, nodes, threshold)

    monkeypatch.setattr(signature_tree, "_promising", count_and_filter)
    duplicate_sets = [
        np.arange(n // 2 * 50, n // 2 * 50 + 40, dtype=np.uint64) for n in range(1000)
    ]
    assert (
        len(similar_pairs(duplicate_sets, *np.ones((2, 1000), bool), Fraction(4, 5))[0])
        == 500
    )
    assert sum(candidate_counts) < 0.02 * 1000 * 999 / 2


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(1, 60_000)
    short_text = generate_sentence(2, 9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, None),
        (5, long_text),
        (6, long_text + " more"),
        (7, long_text[: len(long_text) // 2]),
        (8, short_text),
        (8, short_text),
        (None, short_text),
        (8, "other words"),
        (None, "alone"),
        # Four of five shingles match, which is exactly the threshold.
        (9, generate_sentence(3, 9)),
        (10, generate_sentence(3, 8)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        similarity_groups(docs), "doc_id", "component_id", "n_links"
    ) == [
        (None, None, 0),
        (None, 8, 2),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
        (8, 8, 0),
        (8, 8, 2),
        (8, 8, 2),
        (9, 9, 1),
        (10, 9, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == list(
        zip([None, 1, 2, 3, 4, 5, 7, 8, 8, 9])
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(make_corpus_df(spark, [])).collect() == []
