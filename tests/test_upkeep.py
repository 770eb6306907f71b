"""Test jobs that incrementally update stored tables and published outputs."""

from datetime import date
from pathlib import Path

import pytest

from rateloom.crosscheck import load_query
from rateloom.model.dataset import Dataset
from rateloom.model.inputs import Inputs, read_side_file
from rateloom.plans import current_rates, history, publish, refresh, subsets
from rateloom.schemas import SERIES_KEY
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.conftest import Stopped
from tests.made_up import FIELDS, write_rows, write_tables

BASE_TABLES = {
    "billing_codes": [("c", "2024", "70551", "CPT")],
    "tins": [("t", "ein", "01")],
    "rates": [(f"r{amount}", "c", "m", str(amount)) for amount in range(1, 5)],
    "rate_metadata": [("m", "professional", "negotiated")],
    "npi_tin": [("1", "t"), ("1.0", "t"), ("2", "t"), ("3", "t")],
    "facilities": [("1", "Old"), ("1", "Old"), ("3", "Other")],
    "procedure_lookup": [("70551", "MRI")],
}


def write_publication_tables(
    output_dir: Path, amounts_by_day: dict[str, list[int]]
) -> str:
    """Write input tables for one plan publishing the given amounts for one TIN and service."""
    plan_files = [
        (day, "", "Payer", "", "", "", "001", "", day) for day in amounts_by_day
    ]
    links = [
        ("t", f"r{n}", day) for day, amounts in amounts_by_day.items() for n in amounts
    ]
    return write_tables(
        output_dir, BASE_TABLES | {"plan_files": plan_files, "tin_rate_file": links}
    )


def test_upsert_replaces_extends_or_keeps_rates_by_publication_date(
    spark, tmp_path, stop_once
):
    dataset = Dataset(spark, str(tmp_path / "data"))

    def upsert_publication(day: str, *amounts: int) -> tuple:
        input_dir = write_publication_tables(
            tmp_path / f"{day}-{amounts}", {day: amounts}
        )
        (counts,) = current_rates.upsert_current_rates(
            spark, input_dir, dataset.path
        ).collect()
        return *counts[1:], read_current_rates()

    def read_current_rates() -> list[int]:
        stored_df = dataset.table("current_rates").read()
        return [rate for (rate,) in collect_sorted_rows(stored_df, "negotiated_rate")]

    assert upsert_publication("2024-02-01", 1, 1) == (1, 0, 0, [1])
    assert upsert_publication("2024-02-01", 2) == (1, 0, 0, [1, 2])
    stop_once("current_rates")
    with pytest.raises(Stopped):
        upsert_publication("2024-03-01", 2, 3)
    assert read_current_rates() == [1, 2]
    assert upsert_publication("2024-03-01", 2, 3) == (1, 1, 1, [2, 3])
    assert upsert_publication("2024-05-01") == (0, 0, 2, [])
    assert upsert_publication("2024-04-01", 4) == (0, 0, 0, [])


def test_incremental_history_matches_full_rebuild(spark, tmp_path):
    amounts_by_month = {"01": [1, 3], "03": [1], "04": [], "05": [1], "06": [2]}
    amounts_by_day = {
        f"2024-{month}-15": amounts for month, amounts in amounts_by_month.items()
    }
    initial_dir = write_publication_tables(
        tmp_path / "early", dict(list(amounts_by_day.items())[:1])
    )
    full_dir = write_publication_tables(tmp_path / "whole", amounts_by_day)
    table_path = str(tmp_path / "history")
    for input_dir in (initial_dir, full_dir, full_dir):
        history.rate_history(spark, input_dir, table_path)
    stored_df = StoredTable(spark, table_path).read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        history.build_validity_periods(Inputs(spark, full_dir).bundle())
    )
    assert collect_sorted_rows(stored_df, "valid_from", "valid_to", "rate") == [
        (date(2024, 1, 1), date(2024, 4, 1), 1),
        (date(2024, 5, 1), date(2024, 6, 1), 1),
        (date(2024, 6, 1), None, 2),
    ]


def test_history_with_late_publications_matches_full_rebuild(
    spark, tmp_path, stop_once
):
    publications = {
        "first": ("A", "2024-01-15", [3]),
        "third": ("A", "2024-03-15", [3]),
        "fourth": ("A", "2024-04-15", [4]),
        "other plan": ("B", "2024-04-20", [2]),
        "reissued": ("A", "2024-04-25", [3]),
        "late": ("A", "2024-02-15", []),
    }
    plan_files = [
        (n, "", "Payer", "", "", "", plan, "", day)
        for n, (plan, day, _) in publications.items()
    ]
    links = [
        ("t", f"r{n}", name)
        for name, (*_, amounts) in publications.items()
        for n in amounts
    ]
    input_dir = write_tables(
        tmp_path / "in",
        BASE_TABLES | {"plan_files": plan_files, "tin_rate_file": links},
    )
    bundle = Inputs(spark, input_dir).bundle()
    table = StoredTable(spark, str(tmp_path / "history"))
    is_early = "id IN ('first', 'third', 'fourth')"
    early_bundle = bundle.where_files(is_early)
    late_bundle = bundle.where_files(f"NOT {is_early}")
    history.update_history(early_bundle, table)
    stop_once("merged_months")
    with pytest.raises(Stopped):
        history.update_history(late_bundle, table)
    history.update_history(late_bundle, table)
    assert collect_sorted_rows(
        table.read(), "plan_id", "valid_from", "valid_to", "rate"
    ) == [
        ("A", date(2024, 1, 1), date(2024, 2, 1), 3),
        ("A", date(2024, 3, 1), None, 3),
        ("B", date(2024, 4, 1), None, 2),
    ]
    history.update_history(early_bundle, table, rebuild=True)
    assert collect_sorted_rows(table.read(), "rate") == [(3,), (4,)]


@pytest.mark.parametrize("length", [3, 40])
def test_short_and_long_histories_list_every_change(at_scale, tmp_path, length):
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(length)]
    input_dir = write_publication_tables(
        tmp_path, {str(month): [1 + n % 2, 4] for n, month in enumerate(months)}
    )
    changes_df = history.rate_changes(Inputs(at_scale, input_dir).bundle())
    assert collect_sorted_rows(changes_df, "month", "old_rate", "new_rate") == [
        (months[n], 2 - n % 2, 1 + n % 2) for n in range(1, length)
    ]


def test_rate_changes_shuffles_by_series_key_once(spark, tmp_path):
    input_dir = write_publication_tables(
        tmp_path, {"2024-01-15": [1], "2024-02-15": [2]}
    )
    changes_df = history.rate_changes(Inputs(spark, input_dir).bundle())
    plan_lines = changes_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert (
        sum(
            "Exchange hashpartitioning" in line and "tin_id" in line
            for line in plan_lines
        )
        == 1
    )


def test_point_in_time_lookup_returns_effective_rate(spark, tmp_path):
    amounts_by_day = {"2024-01-15": [1], "2024-03-15": [], "2024-04-15": [2]}
    table_path = str(tmp_path / "history")
    output_path = str(tmp_path / "answers.csv")
    history.rate_history(
        spark, write_publication_tables(tmp_path / "in", amounts_by_day), table_path
    )
    expected = {
        None: None,
        "2023-12-31": None,
        "2024-01-01": "1",
        "2024-02-29": "1",
        "2024-03-01": None,
        "2030-01-01": "2",
    }
    series_key = ("Payer", "001", "t", "CPT", "70551", "professional")
    requests_path = write_rows(
        tmp_path / "r.csv", (*SERIES_KEY, "day"), *((*series_key, d) for d in expected)
    )
    assert collect_sorted_rows(
        history.look_up_rates(spark, table_path, requests_path, output_path)
    ) == [(6, 3)]
    assert (
        dict(collect_sorted_rows(read_side_file(spark, output_path), "day", "rate"))
        == expected
    )


def test_facility_refresh_changes_only_updated_providers(spark, tmp_path, stop_once):
    table_path = str(tmp_path / "enriched")
    refresh.store_enriched_prices(
        spark,
        write_publication_tables(tmp_path / "in", {"2024-01-01": [1]}),
        table_path,
    )
    records = [("1", "New"), ("2", "B"), ("2", "A"), ("9", "Unpriced")]
    empty_fields = [""] * (len(FIELDS["facilities"]) - 2)
    update_path = write_rows(
        tmp_path / "u.csv",
        FIELDS["facilities"],
        *([*r, *empty_fields] for r in records),
    )
    stop_once("enriched")
    with pytest.raises(Stopped):
        refresh.refresh_facility_details(spark, table_path, update_path)
    assert collect_sorted_rows(
        refresh.refresh_facility_details(spark, table_path, update_path)
    ) == [
        (1, True, 4, 2, "Old", "New"),
        (2, True, 1, 2, None, "A"),
        (3, False, 1, 1, "Other", "Other"),
    ]
    rows_before_rerun = collect_sorted_rows(StoredTable(spark, table_path).read())
    refresh.refresh_facility_details(spark, table_path, update_path)
    assert (
        collect_sorted_rows(StoredTable(spark, table_path).read()) == rows_before_rerun
    )


def test_republishing_one_month_preserves_other_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "plans")
    initial_dir = write_publication_tables(
        tmp_path / "first", {"2024-01-01": [1], "2024-02-01": [1], "NA": [1]}
    )
    updated_dir = write_publication_tables(
        tmp_path / "second", {"2024-01-01": [1, 2, 3], "2024-02-01": [1, 2]}
    )
    publish.export_plan_datasets(spark, initial_dir, output_dir)
    publish.export_plan_datasets(spark, updated_dir, output_dir, month="2024-02")
    manifest = collect_sorted_rows(
        publish.read_manifest(spark, output_dir), "plan_id", "month", "row_count"
    )
    assert manifest == [("001", date(2024, 1, 1), 6), ("001", date(2024, 2, 1), 12)]
    (dataset_dir,) = Path(output_dir).glob(
        "of_month=2024-02/datasets/of_payer=PAYER.*/of_plan=001"
    )
    assert spark.read.parquet(str(dataset_dir)).count() == 12


def test_bundle_filtering_is_idempotent(spark, tmp_path, odd_folder):
    inputs = Inputs(spark, odd_folder)
    filtered_dir = str(tmp_path / "once")
    allowlists = inputs.table("code_list"), inputs.table("npi_list")
    first_counts_df = subsets.write_filtered_bundle(
        inputs.raw_bundle(), *allowlists, filtered_dir
    )
    rerun_counts_df = subsets.write_filtered_bundle(
        Inputs(spark, filtered_dir).raw_bundle(), *allowlists, filtered_dir
    )
    assert collect_sorted_rows(rerun_counts_df) == collect_sorted_rows(
        first_counts_df, "table_name", "rows_kept", "rows_kept"
    )
    assert all(count > 0 for *_, count in collect_sorted_rows(rerun_counts_df))


def test_selected_facilities_are_partitioned_by_state(spark, tmp_path, odd_folder):
    registry_df = Inputs(spark, odd_folder).facilities()
    selected_df = subsets.write_facility_selection(registry_df, str(tmp_path / "o"))
    in_state_df = materialize(selected_df.filter("state = 'XA'"))
    npis_df = read_side_file(spark, str(tmp_path / "o" / "npi_lists" / "in_state=XA"))
    assert (
        collect_sorted_rows(npis_df, "npi")
        == collect_sorted_rows(in_state_df.selectExpr("string(npi)"))
        != []
    )
    written_df = read_side_file(
        spark, str(tmp_path / "o" / "facilities" / "in_state=XA")
    )
    refiltered_df = subsets.filter_facilities_by_specialty(written_df, ["900", "910"])
    assert collect_sorted_rows(
        refiltered_df, *selected_df.columns
    ) == collect_sorted_rows(in_state_df)


def test_provider_documents_round_trip_through_json(spark, tmp_path, odd_folder):
    inputs = Inputs(spark, odd_folder)
    publish.provider_price_documents(spark, odd_folder, str(tmp_path / "out"))
    tables = inputs.bundle(), inputs.facilities(), inputs.lookup()
    schema = publish.build_provider_documents(*tables).schema
    written_df = spark.read.json(str(tmp_path / "out"), schema)
    assert_same_rows(
        written_df, odd_folder, load_query("rateloom.plans", "provider_price_documents")
    )
