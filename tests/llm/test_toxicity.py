"""Tests for toxicity scoring. All texts and insults are synthetic."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rateloom.llm.batches import code_points
from rateloom.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, Term
from rateloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)

INSULTS = ("zurtwyx", "vrusty", "squzzer", "squzzing", "squzzed", "squzzish")
# A non-toxic word at edit distance 1 from an insult.
HARMLESS_WORD = "rusty"


def generate_filler_text(seed: int, num_words: int, *extra_words: str) -> str:
    rng = random.Random(seed)
    words = [
        *rng.choices([*generate_words(0, 80), HARMLESS_WORD], k=num_words),
        *extra_words,
    ]
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (term_char != word_char),
                )
            )
    return min(row) if term.is_stem else row[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_filler_text(n, 60, *rng.sample(INSULTS, 3 * (n % 5 == 0)))
        for n in range(400)
    ]
    duplicates = [generate_filler_text(1, 30, "bystander", *INSULTS[:2])] * 30
    label_rows = [(n, int(n % 5 == 0 or n >= 400)) for n in range(431)]
    edge_case_rows = [(None, 1), (3, None), (0, 1), (9999, 1)]
    docs = with_conflicting_columns(make_corpus_df(spark, [*texts, *duplicates, None]))
    return fit_toxicity_model(
        docs, with_conflicting_columns(labels(spark, label_rows + edge_case_rows))
    )


def predict_toxicity(spark, model, texts) -> list[bool]:
    scored_df = score_toxicity(make_corpus_df(spark, texts), model)
    return [score >= 0.5 for score in collect_by_doc_id(scored_df, "toxicity.score")]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(Term, st.text("abé", min_size=3, max_size=10), st.booleans()),
        unique=True,
    ),
    st.lists(st.text("abéx", min_size=1, max_size=14)),
)
@example([Term("abé"), Term("abéab")], ["ab", "abéa"])
def test_automaton_matches_reference_edit_distance(terms, words):
    words += [
        text[:2] + replacement + text[3:-1]
        for text, _ in terms
        for replacement in ("", "x", "ab")
    ]
    codes, offsets = code_points(words)
    term_ids, edits = FuzzyLexicon(terms).match(codes, offsets[:-1], offsets[1:] - 1)
    for word, *match in zip(words, edits, term_ids, strict=True):
        distances = (
            (edit_distance(term, word), term_id) for term_id, term in enumerate(terms)
        )
        candidates = (
            pair for pair in distances if pair[0] <= terms[pair[1]].allowed_edits
        )
        assert tuple(match) == min(candidates, default=(0, NO_TERM))


def test_learns_words_and_stems_ignoring_duplicates(model):
    assert set(model.lexicon.terms) == {
        Term("zurtwyx"),
        Term("vrusty"),
        Term("squzz", True),
    }


def test_flags_misspellings_but_not_harmless_words(spark, model):
    injected_words = [
        ("zurtwyx", "vrusty"),
        ("ZURTWYX!!", "squzzable"),
        ("zurtwix", "z*rtwyx", "zurttwyx"),
        (HARMLESS_WORD,) * 4,
        (),
    ]
    texts = [generate_filler_text(900, 50, *words) for words in injected_words]
    assert predict_toxicity(spark, model, texts) == [True, True, True, False, False]


def test_detects_misspelled_and_obfuscated_short_insults(spark):
    # Synthetic vocabulary: "vuze" is a non-toxic word at edit distance 1 from the insult "vuzt".
    insults = ("zwyx", "qyv", "vuzt")
    texts = [
        generate_filler_text(n, 60, "vuze", *insults * (n % 5 == 0)) for n in range(400)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    short_insult_model = fit_toxicity_model(make_corpus_df(spark, texts), labels_df)
    injected_words = ("zw*x", "zwyyx", "q*v", "v@zt", "vuze", "qav")
    texts = [generate_filler_text(900, 50, *[word] * 4) for word in injected_words]
    assert (
        predict_toxicity(spark, short_insult_model, texts) == [True] * 4 + [False] * 2
    )


def test_distinguishes_quotation_from_abuse(spark, model):
    insult = "a zurtwyx and a squzzer"
    texts = [
        f"You are {insult}.",
        f"It's {insult}, isn't it",
        f'"No" to {insult} and "yes" to us',
        f'The note read "You are {insult}".',
        f"They use “{insult}” a lot",
        f"Look:\n> {insult}",
        f"The neighbour called them {insult}.",
    ]
    assert predict_toxicity(spark, model, texts) == [True] * 3 + [False] * 4


def test_handles_edge_case_rows(spark, model):
    toxic_text = " ".join(INSULTS)
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_text),
        (3, toxic_text),
        (None, "fine"),
        (4, "word " * 90_000 + toxic_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored_df = score_toxicity(docs, model)
    clean, null, empty, first, second, long = (
        s for _, s in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    )
    assert 0 < clean.score == null.score == empty.score < 0.5 < long.score <= 1
    assert first == second
    assert first.terms == ["squzz", "vrusty", "zurtwyx"]
    filtered_df = drop_toxic(docs, model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (2,)]
    assert preserves_conflicting_columns(scored_df) and preserves_conflicting_columns(
        filtered_df
    )
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


def test_empty_labels_give_neutral_scores_and_drop_no_rows(spark):
    docs = make_corpus_df(spark, ["zurtwyx", "fine"])
    untrained_model = fit_toxicity_model(docs, labels(spark, []))
    assert collect_by_doc_id(
        score_toxicity(docs, untrained_model), "toxicity.score"
    ) == [0.5, 0.5]
    assert drop_toxic(docs, untrained_model).count() == 2
