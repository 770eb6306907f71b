"""Check that every query with reference SQL returns the same rows as that SQL."""

from importlib import resources

import pytest

from rateloom.analytics import queries as analytics
from rateloom.crosscheck import load_query
from rateloom.plans import queries as plans
from rateloom.plans import steps
from rateloom.quality import queries as quality
from rateloom.streaming import queries as streaming
from tests.comparing import assert_same_rows, running_ahead
from tests.made_up import write_tables

MODULES = {
    file.name.removesuffix(".sql"): module
    for module in (plans, steps, quality, analytics, streaming)
    for file in sorted((resources.files(module.__package__) / "sql").iterdir(), key=str)
    if hasattr(module, file.name.removesuffix(".sql"))
}
CASES = [(name, "odd") for name in MODULES if MODULES[name] is not steps]
CASES += [(name, "sample") for name in MODULES]


@pytest.fixture(scope="module")
def outcomes(request, spark, at_scale, data_dir, odd_folder, tmp_path_factory):
    datasets = {
        "sample": (spark, data_dir / "sf0.001"),
        "sample with nulls": (spark, data_dir / "odd"),
        "odd": (at_scale, odd_folder),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def check_query(name: str, tables: str) -> None:
        session, input_dir = datasets[tables]
        if tables == "sample with nulls" and not input_dir.exists():
            pytest.skip(f"{input_dir} is optional")
        result_df = getattr(MODULES[name], name)(session, str(input_dir))
        assert_same_rows(
            result_df, input_dir, load_query(MODULES[name].__package__, name)
        )

    with running_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, outcomes, name, tables):
    outcomes[request.node.name].result()
