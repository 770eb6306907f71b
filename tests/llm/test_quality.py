"""Tests for the quality rule ensemble. All high- and low-quality texts are synthetic."""

import numpy as np
import pytest

from rateloom.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from rateloom.llm.training import fit_logistic, sigmoid
from rateloom.session import create_small_dataframe
from tests.llm.made_up import (
    collect_by_doc_id,
    make_corpus_df,
    preserves_conflicting_columns,
    generate_words,
    has_no_python_udfs,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def example(seed: int) -> tuple[str, int]:
    """Return (text, label). Low-quality text has both uppercase and digits, or pipe separators."""
    words, variant = generate_words(seed, 30 + seed % 37), seed % 5
    if variant in (1, 3):
        words = [word.upper() for word in words]
    if variant in (2, 3):
        words = [f"{word}{seed}" for word in words]
    return (" | " if variant == 4 else " ").join(words), int(variant < 3)


def test_sparse_ensemble_classifies_held_out_texts(spark):
    texts, true_labels = zip(*map(example, range(700)), strict=True)
    docs = with_conflicting_columns(make_corpus_df(spark, [*texts, None]))
    label_rows = [
        *enumerate(true_labels[:500]),
        (0, true_labels[0]),
        (None, 0),
        (600, None),
        (700, 1),
    ]
    ensemble = fit_rule_ensemble(
        docs, with_conflicting_columns(labels(spark, label_rows))
    )
    scored_df = score_quality(docs, ensemble)
    assert (
        tuple(
            score >= 0.7
            for score in collect_by_doc_id(scored_df, "quality_score")[500:700]
        )
        == true_labels[500:]
    )
    assert 0 < len(ensemble.weights) < 30
    assert max(map(len, ensemble.weights)) > 1
    assert has_no_python_udfs(scored_df) and preserves_conflicting_columns(scored_df)


def test_score_is_sigmoid_of_summed_rule_weights(spark):
    uppercase_rule = Condition("capital_share", True, 0.5), Condition(
        "word_count", True, 1
    )
    ensemble = RuleEnsemble(
        1.0, {uppercase_rule: -3.0, (Condition("word_count", False, 0),): -1.5}
    )
    texts = [
        None,
        "",
        "calm words",
        "LOUD",
        "A B",
        "A B",
        "A Bc",
        "a " * 9999 + "LOUD " * 99_999,
    ]
    scores = collect_by_doc_id(
        score_quality(make_corpus_df(spark, texts), ensemble), "quality_score"
    )
    assert scores == pytest.approx(sigmoid(np.array([-0.5, -0.5, 1, 1, -2, -2, 1, -2])))
    assert (
        str(ensemble).splitlines()[1]
        == "-3.00 if capital_share > 0.5 and word_count > 1"
    )
    assert score_quality(make_corpus_df(spark, []), ensemble).collect() == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = make_corpus_df(spark, ["some words", "MORE"])
    ensemble = fit_rule_ensemble(docs, labels(spark, known))
    assert collect_by_doc_id(
        score_quality(docs, ensemble), "quality_score"
    ) == pytest.approx([score] * 2)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (3000, 12))
    weights = np.full(3000, 1 / 3000)
    targets = rng.random(3000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    intercept, coefficients = fit_logistic(features, targets, weights, lasso=0.01)
    residuals = weights * (targets - sigmoid(intercept + features @ coefficients))
    assert np.flatnonzero(coefficients).tolist() == [0, 1]
    assert residuals.sum() == pytest.approx(0, abs=1e-4)
    assert residuals @ features[:, :2] == pytest.approx([0.01, -0.01], abs=1e-4)
    assert np.abs(residuals @ features[:, 2:]).max() < 0.01
