"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from rateloom.analytics import queries
from rateloom.analytics.estimates import approx_rate_quantiles
from rateloom.model.inputs import Inputs
from rateloom.sources.stored import StoredTable
from tests.comparing import run_query
from tests.made_up import write_tables


@pytest.fixture(params=["odd", "sample"])
def case(request, spark, at_scale, odd_folder, data_dir):
    return (
        (at_scale, odd_folder)
        if request.param == "odd"
        else (spark, str(data_dir / "sf0.01"))
    )


def assert_close_in_rank(estimates, values):
    for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
        assert np.mean(np.less(values, estimate)) <= quantile + 0.02
        assert np.mean(np.less_equal(values, estimate)) >= quantile - 0.02


def test_quantiles_are_within_rank_tolerance(case):
    exact_sql = """
        SELECT billing_code_type, billing_code, billing_class, period, list(rate::DOUBLE)
        FROM (SELECT *, unnest([strftime(month, '%Y-%m'), 'all']) AS period FROM base_offers)
        GROUP BY ALL"""
    rates_by_key = {tuple(key): rates for *key, rates in run_query(case[1], exact_sql)}
    actual = queries.approx_rate_quantiles(*case).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (*key, len(rates_by_key[key])) for key in rates_by_key
    )
    for row in actual:
        assert_close_in_rank(np.float32(row[5:]), np.float32(rates_by_key[row[:4]]))


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    amounts = np.arange(1, 30_001)
    tables = {
        "billing_codes": [("c", "", "1", "CPT")],
        "tins": [("t",)],
        "rate_metadata": [("m", "professional", "derived")],
        "plan_files": [
            (f"f{n}", "", "Payer", *[""] * 5, f"2024-0{n}-01") for n in (1, 2, 3)
        ],
        "rates": [(f"r{n}", "c", "m", str(n)) for n in amounts],
        "tin_rate_file": [("t", f"r{n}", f"f{1 + n // 12_000}") for n in amounts],
    }
    bundle = Inputs(spark, write_tables(tmp_path, tables)).bundle()
    quantiles_df = approx_rate_quantiles(
        bundle, StoredTable.in_scratch(spark, "summaries")
    )
    assert_close_in_rank(quantiles_df.filter("period = 'all'").first()[5:], amounts)


def test_network_size_estimates_are_within_tolerance(case):
    exact_sql = """
        SELECT payer, billing_code, count(DISTINCT npi) FROM offers JOIN tin_npis USING (tin_id)
        WHERE payer IS NOT NULL AND billing_code IS NOT NULL
        GROUP BY GROUPING SETS ((payer, billing_code), payer, billing_code)"""
    exact_sizes = {
        (payer, code): size for payer, code, size in run_query(case[1], exact_sql)
    }
    actual = queries.approx_network_sizes(*case).collect()
    assert {row[1:3]: row[3] for row in actual} == pytest.approx(
        exact_sizes, rel=0.05, abs=1
    )
    grains = {
        (row.grain, row.payer is None, row.billing_code is None) for row in actual
    }
    assert grains == {
        ("payer_code", False, False),
        ("code", True, False),
        ("payer", False, True),
    }


def test_estimates_combined_table_row_counts(case):
    joined_count_sql = "SELECT payer, count(*) FROM offers JOIN written_npis USING (tin_id) GROUP BY ALL"
    price_count_sql = (
        "SELECT reporting_entity_name, count(*) FROM combined_prices GROUP BY ALL"
    )
    actual = queries.estimate_combined_rows(*case).collect()
    assert {row.payer: row.joined_rows for row in actual} == dict(
        run_query(case[1], joined_count_sql)
    )
    estimates = {row.payer: row.price_estimate for row in actual}
    assert estimates == pytest.approx(
        dict(run_query(case[1], price_count_sql)), rel=0.05, abs=2
    )
