"""Tests for recurring line removal. All texts and names are synthetic."""

import random
from collections import Counter

from rateloom.llm.line_templates import drop_recurring_lines
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_words,
    has_no_python_udfs,
    generate_sentence,
    with_conflicting_columns,
)


def replace_random_words(words: list[str], seed: int, count: int) -> str:
    """Join the words into a line, replacing ``count`` of them at random after the first two."""
    positions = random.Random(seed).sample(range(2, len(words)), count)
    replacements = dict(
        zip(positions, generate_words(seed, count, "qrstuvwxyz"), strict=True)
    )
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


def test_drops_lines_that_differ_only_in_variable_fields(at_scale):
    names = generate_words(0, 6)
    unique_lines = [generate_sentence(n + 1, 30) for n in range(6)]
    texts = [
        f"Page {n} of {n * 7}\n{unique_lines[n]}\nPosted by {names[n]} in the general forum\nHome  About\r"
        for n in range(6)
    ]
    result = drop_recurring_lines(make_corpus_df(at_scale, texts))
    assert collect_sorted_rows(result) == [
        (n, unique_lines[n], 4, [0, 2, 3]) for n in range(6)
    ]
    assert has_no_python_udfs(result)


def test_keeps_dissimilar_lines_in_same_leaf_node(spark):
    notice = "It is free to read and share"
    texts = [f"It is {generate_sentence(n, 5)}\n{notice}" for n in range(40)]
    result = drop_recurring_lines(make_corpus_df(spark, texts))
    assert collect_by_doc_id(result, "text") == [text.split("\n")[0] for text in texts]


def test_compares_long_lines_without_truncation(spark):
    base_words = generate_words(0, 400)
    near_duplicates = [
        " ".join([*base_words[:200], generate_sentence(n + 1, 1), *base_words[201:]])
        for n in range(5)
    ]
    prefix_matches = [
        " ".join(base_words[:100] + generate_words(n + 9, 100)) for n in range(5)
    ]
    assert (
        collect_by_doc_id(
            drop_recurring_lines(
                make_corpus_df(spark, near_duplicates + prefix_matches)
            ),
            "text",
        )
        == [""] * 5 + prefix_matches
    )


def test_long_lines_match_despite_many_scattered_edits(at_scale):
    edit_counts = [5, 12, 40, 80, 100, 100, 120, 121]
    texts = [
        replace_random_words(generate_words(0, 400), n, count)
        for n, count in enumerate(edit_counts)
    ]
    result = drop_recurring_lines(make_corpus_df(at_scale, texts))
    assert collect_by_doc_id(result, "dropped_lines") == [[0]] * 7 + [[]]


def test_distinguishes_templates_with_common_prefix(spark):
    passages = [generate_words(0, 60) + generate_words(n + 1, 60) for n in range(4)]
    texts = [replace_random_words(passages[n // 6], n, 10) for n in range(24)]
    result = drop_recurring_lines(make_corpus_df(spark, texts), keep_first=True)
    assert collect_by_doc_id(result, "dropped_lines") == ([[]] + [[0]] * 5) * 4


def test_template_requires_minimum_number_of_distinct_texts(spark):
    texts = [
        f"{generate_sentence(n, 9)}\nin five" + "\nin four" * (n < 4) for n in range(5)
    ]
    duplicate_texts = [generate_sentence(7, 9)] * 8
    repetitive_text = "la la la\n" * 20
    result = drop_recurring_lines(
        make_corpus_df(spark, [*texts, *duplicate_texts, repetitive_text])
    )
    assert collect_by_doc_id(result, "dropped_lines") == [[1]] * 5 + [[]] * 9


def test_drops_long_lines_found_in_at_least_two_distinct_texts(spark):
    recurring = [generate_sentence(1, 51)] * 2 + [
        replace_random_words(generate_words(2, 90), n, 8) for n in range(3)
    ]
    retained = [generate_sentence(3, 50)] * 4 + [
        f"{generate_sentence(4, 60)}\n{generate_sentence(4, 60)}"
    ]
    texts = [
        f"{generate_sentence(10 + n, 9)}\n{line}"
        for n, line in enumerate(recurring + retained)
    ]
    docs = make_corpus_df(spark, texts + [generate_sentence(5, 60)] * 2)
    assert (
        collect_by_doc_id(drop_recurring_lines(docs), "dropped_lines")
        == [[1]] * 5 + [[]] * 7
    )
    keep_first_result = drop_recurring_lines(docs, keep_first=True)
    assert (
        collect_by_doc_id(keep_first_result, "dropped_lines")
        == [[], [1], [], [1], [1]] + [[]] * 7
    )


def test_keep_first_preserves_lines_of_first_text(spark):
    texts = [f"{generate_sentence(n, 9)}\nshared line" for n in (0, 1, 2, 3, 4, 0)]
    result = drop_recurring_lines(make_corpus_df(spark, texts), keep_first=True)
    assert collect_by_doc_id(result, "dropped_lines") == [[], [1], [1], [1], [1], []]


def test_handles_edge_case_rows(spark):
    bodies = [f"{generate_sentence(n, 4)}\n\n \n{n} {n + 1}" for n in range(5)]
    rows = [(None if n < 2 else 7, f"menu\n{bodies[n]}") for n in range(5)]
    edge_cases = [(1, None), (2, ""), rows[4], (3, "menu\n" * 60_000 + "end")]
    result = drop_recurring_lines(
        with_conflicting_columns(documents(spark, rows + edge_cases))
    )
    expected = [(doc_id, text[5:], 5) for doc_id, text in rows + rows[4:]]
    expected += [(1, None, 0), (2, "", 1), (3, "end", 60_001)]
    assert Counter(collect_sorted_rows(result, "doc_id", "text", "n_lines")) == Counter(
        expected
    )
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_corpus_df(spark, [])).collect() == []
