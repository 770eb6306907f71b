"""End-to-end CSV pipeline tests on a synthetic bundle small enough to verify by hand."""

from itertools import takewhile
from pathlib import Path

import pytest

from rateloom import cli
from rateloom.crosscheck import load_query
from rateloom.model.inputs import Inputs
from rateloom.plans.combine import combine_rates, query_dataset
from rateloom.plans.dedupe import dedupe_folder
from rateloom.plans.queries import final_prices
from rateloom.schemas import BUNDLE_TABLES, PRICE_COLUMNS
from rateloom.sources import files
from rateloom.sources.csv_files import read_by_header
from tests.comparing import assert_same_rows, get_optimized_plan, collect_sorted_rows
from tests.made_up import read_rows, write_rows

BUNDLE = {
    "code.csv": [
        ("c1", "2024", "70551", "CPT"),
        ("c1", "2024", "70551", "CPT"),
        ("c2", "2024", "0470", "MS-DRG"),
        ("c3", "2024", "J1100", "HCPCS"),
        ("c4", "2023", "70551", "CPT"),
    ],
    "tin.csv": [(f"t{n}", "ein", f"0{n}-000000{n}") for n in (1, 2, 3)],
    "rate.csv": [
        ("r1", "c1", "m1", "500.00"),
        ("r1", "c1", "m1", "999.00"),
        ("r2", "c4", "m1", "500.0"),
        ("r3", "c2", "m1", "$12,000"),
        ("r3", "c2", "m1", "12000.50"),
        ("r4", "c1", "m2", "80.25"),
        ("r5", "c3", "m1", "3.10"),
        ("r6", "c9", "m1", "1.00"),
        ("NA", "c1", "m1", "1"),
    ],
    "rate_metadata.csv": [
        (
            "m1",
            "institutional",
            "negotiated",
            '["21", "22"]',
            "9999-12-31",
            "two\nlines",
            "",
        ),
        ("m2", "professional", "fee schedule", '["11"]', "9999-12-31", "", '["26"]'),
    ],
    "file.csv": [
        (
            "f1",
            "a.json.gz",
            "Example Health, Inc.",
            "insurer",
            "Gold",
            "hios",
            "P-1",
            "group",
            "2024-10-05",
            "1.0.0",
            "https://example.org/a.json.gz",
        ),
    ],
    "npi_tin.csv": [
        ("1000000001", "t1"),
        ("1000000001", "t1"),
        ("1000000002", "t1"),
        ("1000000003", "t2"),
        ("", "t2"),
    ],
    "tin_rate_file.csv": [
        ("t1", "r1", "f1"),
        ("t1", "r2", "f1"),
        ("t2", "r3", "f1"),
        ("t1", "r4", "f1"),
        ("t1", "r5", "f1"),
        ("t1", "r6", "f1"),
        ("t3", "r1", "f1"),
        ("t2", "r1", "f9"),
    ],
}
FACILITIES = [
    (
        "NPI",
        "Name (U.S.)",
        "Other Provider Identifier_1",
        "Other Provider Identifier_10",
        *(f"Healthcare Provider Taxonomy Code_{n}" for n in range(1, 16)),
    ),
    ("1000000001", "Alpha Hospital", "dropped", "kept", "282N", *[""] * 13, "261Q"),
    ("1000000003", "Gamma North", "", "", "282N", *["NA"] * 14),
    ("1000000003.0", "Gamma South", "", "", "282N", "282N", *[""] * 13),
    ("", "No Key Clinic", "", "", "261Q", *[""] * 14),
]
LOOKUP = [
    ("billing_code", "plain_language_description"),
    ("70551", "Superseded name"),
    ("0470", "Joint replacement"),
    ("J1100", "Withdrawn name"),
    ("70551", "Brain MRI"),
    ("J1100", ""),
]
COMPARED_COLUMNS = (
    "procedure_name",
    "billing_code",
    "npi",
    "negotiated_rate",
    "Name (U.S.)",
    "combined_taxonomy_codes",
)
EXPECTED_FINAL_ROWS = [
    ("Brain MRI", "70551", "1000000001", "500", "Alpha Hospital", "282N, 261Q"),
    ("Brain MRI", "70551", "1000000002", "500", "", ""),
    ("Joint replacement", "0470", "1000000003", "12000.5", "Gamma North", "282N"),
    ("Joint replacement", "0470", "1000000003", "12000.5", "Gamma South", "282N, 282N"),
]


@pytest.fixture
def bundle(tmp_path) -> str:
    for table in BUNDLE_TABLES:
        header = [f"column {n}" for n in range(len(table.fields))]
        write_rows(
            tmp_path / "bundle" / table.filename, header, *BUNDLE[table.filename]
        )
    return str(tmp_path / "bundle")


@pytest.fixture
def side_files(tmp_path) -> tuple[str, str]:
    registry_path = write_rows(tmp_path / "npi.csv", *FACILITIES)
    return registry_path, write_rows(tmp_path / "names.csv", *LOOKUP)


def read_compared_columns(path: Path) -> list[tuple]:
    header, *rows = read_rows(path)
    price_columns = [name for name in PRICE_COLUMNS if name != "billing_code_modifier"]
    registry_columns = ["facility_npi", "Name (U.S.)", "Other Provider Identifier_10"]
    assert header == [
        "procedure_name",
        *price_columns,
        *registry_columns,
        "combined_taxonomy_codes",
    ]
    return sorted(
        tuple(row[header.index(name)] for name in COMPARED_COLUMNS) for row in rows
    )


def test_rejected_rows_are_saved_and_quarantined(spark, tmp_path, bundle):
    output = str(tmp_path / "rejected")
    quarantine_dir = str(tmp_path / "quarantine")
    cli.main(["quarantine-rejected-rows", bundle, quarantine_dir, "--save", output])
    assert collect_sorted_rows(
        spark.read.parquet(output), "line_no", "raw_value", "id_recovered"
    ) == [
        (5, "$12,000", True),
        (10, "NA", False),
    ]
    assert collect_sorted_rows(
        read_by_header(spark, f"{quarantine_dir}/rate.csv"), "id"
    ) == [("NA",), ("r3",)]


def test_report_runs_on_csv_files(spark, tmp_path, bundle):
    cli.main(["report", "conflicting_ids", bundle, "--save", str(tmp_path / "report")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("rates", "r1", 2, 2, 2, 3)
    ]


def test_capitalised_file_names_are_found(spark, tmp_path):
    write_rows(tmp_path / "Npi_tin.csv", ("npi", "tin_id"), ("1", "t"))
    assert collect_sorted_rows(Inputs(spark, str(tmp_path)).table("npi_tin")) == [
        ("1", "t")
    ]


def test_prices_are_unchanged_when_only_providers_exceed_broadcast_limit(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("rateloom.model.prices.fits_broadcast", lambda providers: False)
    reference_sql = load_query("rateloom.plans", "final_prices")
    assert_same_rows(final_prices(spark, odd_folder), odd_folder, reference_sql)


def test_dedupe_rewrites_only_changed_files_and_reports_unreadable_files(
    spark, tmp_path
):
    rows = ("a",), ("1",), ("1",)
    for name in ("_x.csv", "sub.csv/part.csv", "sub.csv/_SUCCESS"):
        write_rows(tmp_path / name, *rows)
    write_rows(tmp_path / "t.csv", ("a",), ("1",), ("1.0",))
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    report = collect_sorted_rows(dedupe_folder(spark, str(tmp_path)))
    assert report == [("_x.csv", None, None, None), ("t.csv", 2, 2, 0)]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == original_mtimes
    report = collect_sorted_rows(
        dedupe_folder(spark, str(tmp_path), part_folders=True, infer_types=True)
    )
    assert report[1:] == [("sub.csv", 2, 1, 1), ("t.csv", 2, 1, 1)]


def test_dedupe_preserves_header_row_order_and_literal_differences(spark, tmp_path):
    header = ["line_no", "a", "a"]
    rows = [
        ("9", "0470", "NA"),
        ("1", "470", ""),
        ("9", "0470", "null"),
        ("5", "x\ny", '"'),
        ("1", "470", ""),
    ]
    write_rows(tmp_path / "t.csv", header, *rows)
    write_rows(tmp_path / "other.CSV", header, *rows)
    (tmp_path / "empty.csv").touch()
    for counts in ((5, 3, 2), (3, 3, 0)):
        report = collect_sorted_rows(dedupe_folder(spark, str(tmp_path)))
        assert report == [("empty.csv", 0, 0, 0), ("t.csv", *counts)]
        expected_rows = [["9", "0470", ""], ["1", "470", ""], ["5", "x\ny", '"']]
        assert read_rows(tmp_path / "t.csv") == [header, *expected_rows]
    assert len(read_rows(tmp_path / "other.CSV")) == 6


def test_dedupe_interrupted_between_renames_loses_no_data(spark, tmp_path, monkeypatch):
    path = write_rows(tmp_path / "t.csv", ("a",), ("1",), ("1",))
    original_rename = files.rename

    def exit_on_final_rename(spark, source, target):
        if target.endswith(path):
            raise SystemExit
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "rename", exit_on_final_rename)
        dedupe_folder(spark, str(tmp_path))
    assert collect_sorted_rows(dedupe_folder(spark, str(tmp_path))) == [
        ("t.csv", 2, 1, 1)
    ]


def test_final_prices_plan_has_no_output_shuffle_or_python_operators(
    spark, data_dir, capsys
):
    final_prices(spark, str(data_dir / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Join")]
    for operator in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "identifier_1#",
    ):
        assert operator not in plan


def test_name_and_modifier_filters_are_pushed_below_link_join(spark, data_dir):
    plan_lines = get_optimized_plan(
        Inputs(spark, str(data_dir / "sf0.001")).final_prices().lines
    ).splitlines()
    (join_index,) = (
        i for i, line in enumerate(plan_lines) if "Join" in line and "rate_id#" in line
    )
    depth = plan_lines[join_index].index("- Join")
    join_subtree = "\n".join(
        takewhile(lambda line: line.find("- ") > depth, plan_lines[join_index + 1 :])
    )
    assert "isnull(billing_code_modifier#" in join_subtree
    assert "isnotnull(plain_language_description#" in join_subtree
