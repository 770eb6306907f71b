"""Test quantiles and running totals against NumPy, with and without splitting skewed groups."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc

from rateloom.operators.ranking import (
    median,
    quantile,
    sorted_groups,
    with_running_totals,
)
from rateloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_exact(session):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.normal(size=900).tolist(),
        "mostly tied": [5.0] * 800 + [1.0, 9.0] * 50,
        None: rng.integers(0, 9, size=700).astype(float).tolist(),
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_dataframe(session, pairs, "key string, value double")
    result_df = sorted_groups(df, ["key"], "value").agg(
        quantile("value", 0.25), median("value"), quantile("value", 1.0), count("*")
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx([*np.quantile(values, [0.25, 0.5, 1]), len(values)])
        for key, values in groups.items()
    }


def test_median_treats_weights_as_frequencies(session):
    weighted_rows = [(0, 0.0, 0), (0, 1.0, 3), (0, 2.0, 0), (0, 5.0, 1), (0, 7.0, 2)]
    df = create_small_dataframe(
        session, weighted_rows, "key int, value double, copies int"
    )
    result_df = sorted_groups(df, ["key"], "value", weight="copies").agg(
        median("value")
    )
    assert collect_sorted_rows(result_df) == [(0, 3.0)]


def test_global_running_totals_avoid_single_partition_sort(spark, capsys):
    totals_df = with_running_totals(
        spark.range(1000), [], [desc("id")], {"ids": col("id")}
    )
    cumulative_sums = np.cumsum(np.arange(1000)[::-1])[::-1]
    assert collect_sorted_rows(
        totals_df, "id", "ids_before", "ids_through", "ids_total"
    ) == [
        (n, cumulative_sums[n] - n, cumulative_sums[n], cumulative_sums[0])
        for n in range(1000)
    ]
    totals_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out
