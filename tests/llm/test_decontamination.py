"""Tests for benchmark contamination detection against a brute-force search, on synthetic data."""

import random

import pytest

from rateloom.llm.decontamination import find_benchmark_items
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_words,
    generate_sentence,
    make_shingles,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 9000], ids=["one block", "several blocks"]
)
def test_matches_brute_force_containment_search(spark, block_bytes):
    rng = random.Random(0)
    items = [
        generate_words(n, length)
        for n, length in enumerate([5, 6, 9, 14, 21, 40, 69, 300] * 4)
    ]
    texts = []
    for n in range(200):
        words = generate_words(100 + n, rng.choice([0, 20, 3000]))
        for item in rng.sample(items, rng.randint(0, 3)):
            words += item[: round(len(item) * rng.uniform(0.7, 1.2))] + generate_words(
                900 + n, n % 50
            )
        texts.append(words)
    result = find_benchmark_items(
        make_corpus_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )
    item_shingles = [make_shingles(item, 5) for item in items]
    expected = [
        [
            (len(shingles & doc_shingles) / len(shingles), item_id)
            for item_id, shingles in enumerate(item_shingles)
        ]
        for doc_shingles in (make_shingles(words, 5) for words in texts)
    ]
    expected = [
        sorted((m for m in matches if m[0] >= 0.8), reverse=True)
        for matches in expected
    ]
    assert collect_by_doc_id(result, "benchmark_items") == expected
    assert sum(map(len, expected)) > 100


def test_finds_items_shorter_than_shingle_width(spark):
    items = [generate_sentence(n, n + 1, "qrstuvwxyz") for n in range(6)]
    texts = [
        f"{generate_sentence(10, 300)} {item} {generate_sentence(11, 300)}"
        for item in items
    ]
    item_words = items[2].split()
    texts += [
        f"{items[1]} and {items[3]}",
        " ".join(item_words[:2]),
        " and ".join(item_words),
    ]
    result = find_benchmark_items(
        make_corpus_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    expected = [[(1.0, n)] for n in range(6)] + [[(1.0, 3), (1.0, 1)], [], []]
    assert collect_by_doc_id(result, "benchmark_items") == expected


def test_handles_edge_case_rows(spark):
    item = generate_sentence(1, 9) + " straße"
    items = [
        (7, item),
        (5, item),
        (None, generate_sentence(2, 9)),
        (8, None),
        (9, "?!"),
        (10, "two words"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words."),
        (3, "Two words."),
        (4, "just two words"),
        (5, generate_sentence(3, 100_000) + "\n" + item.upper().replace(" ", ", ")),
        # Four of five shingles match, which is exactly the threshold.
        (None, generate_sentence(2, 8)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_benchmark_items(
        docs, with_conflicting_columns(make_benchmark_df(spark, items))
    )
    assert collect_sorted_rows(result, "doc_id", "benchmark_items") == [
        (None, [(0.8, None)]),
        (1, []),
        (2, []),
        (3, [(1.0, 10)]),
        (3, [(1.0, 10)]),
        (4, [(1.0, 10)]),
        (5, [(1.0, 5)]),
    ]
    assert preserves_conflicting_columns(result)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_benchmark_items(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result = find_benchmark_items(
        make_corpus_df(spark, ["a"]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result, "benchmark_items") == [[]]
