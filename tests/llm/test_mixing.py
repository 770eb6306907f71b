"""Tests for data mixing, on synthetic sources."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rateloom.llm.mixing import _flight_phase, apply_mix, plan_mix, round_robin_weights
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import preserves_conflicting_columns, with_conflicting_columns


def make_source_docs_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )


def make_weights_df(spark, rows):
    return create_small_dataframe(spark, rows, "source string, weight double")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = sorted(int(1.2**n) for n in range(40))
    final_probs = np.array(
        [
            _flight_phase([0.3] * 40, sizes, np.random.default_rng(n))
            for n in range(2000)
        ]
    )
    assert final_probs.sum(axis=1) == pytest.approx(12)
    assert final_probs @ sizes == pytest.approx(0.3 * sum(sizes))
    assert (final_probs % 1 > 0).sum(axis=1).max() <= 14
    assert final_probs.mean(axis=0) == pytest.approx(0.3, abs=0.04)


def test_balances_word_and_document_counts_with_skewed_sources(at_scale):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n < 1500 else "small", "w " * int(rng.lognormvariate(4, 1)))
        for n in range(1560)
    ]
    docs = make_source_docs_df(at_scale, rows)
    weights = make_weights_df(at_scale, [("hot", 10), ("small", 1)])
    options = {"budget": 0.6, "max_repeats": 2, "cell_documents": 100}
    plan = plan_mix(docs, weights, **options)
    errors = plan.groupBy("source").agg(
        expr("sum(size * copies) / max(target) - 1"),
        expr("sum(copies - target / source_size)"),
    )
    for _, relative_word_error, doc_count_error in errors.collect():
        assert abs(relative_word_error) < 0.003 and abs(doc_count_error) < 2
    assert collect_sorted_rows(plan.select("source", "copies").distinct()) == [
        ("hot", 0),
        ("hot", 1),
        ("small", 1),
        ("small", 2),
    ]
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), weights, **options)
    ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(
        plan_mix(docs, weights, seed=1, **options)
    ) != collect_sorted_rows(plan)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 100, "é": 30, None: 60}
    docs = make_source_docs_df(
        spark, [(n, s, "w " * size) for n, (s, size) in enumerate(sizes.items())]
    )
    weights = round_robin_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}
    plan = plan_mix(docs, weights, budget=1.5, max_repeats=2)
    assert dict(collect_sorted_rows(plan, "source", "target")) == {
        "B": 20,
        "a": 100,
        "é": 60,
        None: 120,
    }


def test_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, None, long_text),
        (4, "unweighted", "x"),
        (5, "wordless", " "),
    ]
    docs = with_conflicting_columns(make_source_docs_df(spark, rows))
    weights = make_weights_df(
        spark, [("a", 1), ("a", 1), (None, 1), ("wordless", 1), ("absent", 9)]
    )
    plan = plan_mix(docs, weights, budget=5, max_repeats=2)
    assert collect_sorted_rows(
        plan, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 200_000, 200_000, 400_000, 2),
        (1, 0, 4, 8, 2),
        (2, 0, 4, 8, 2),
        (3, 2, 4, 8, 2),
        (3, 2, 4, 8, 2),
        (4, 1, 1, 0, 0),
        (5, 0, 0, 0, 0),
    ]
    mixed_df = apply_mix(docs, plan)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy_no") == [
        *((doc_id, n) for doc_id in (None, 1, 2, 3) for n in (1, 2)),
        (3, 3),
        (3, 4),
    ]
    assert preserves_conflicting_columns(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    docs = make_source_docs_df(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, round_robin_weights(docs, (1,)))).collect() == []
    )
