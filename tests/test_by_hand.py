"""Check reports against hand-computed values on a synthetic bundle of twelve link rows."""

from datetime import date

import pytest

from rateloom.cli import REPORTS
from tests.comparing import collect_sorted_rows
from tests.made_up import write_tables

# Only ALPHA has a valid NPI check digit, and GAMMA has no facility record.
BETA = 1_000_000_001
GAMMA = 1_000_000_002
ALPHA = 1_000_000_004
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
MRI = ("CPT", "70551", "professional")
AYR = ("XA", "Ayr")
TERMS = ("professional", "negotiated", '["11"]', "2024-02-15", None)
LINKS = {
    "jan": [("t1", "200"), ("t1", "half"), ("t3", "9000")],
    "mar": [("t1", "100"), ("t2", "200"), ("t2", "300"), ("t3", "300")],
    "q": [
        ("t1", "200"),
        ("t2", "200"),
        ("t2", "other system"),
        ("t2", "unnamed"),
        ("t2", "bad"),
    ],
}
TABLES = {
    "billing_codes": [
        ("c", "", "70551", "CPT"),
        ("x", "", "70551", "RC"),
        ("u", "", "0470", "RC"),
    ],
    "tins": [("t1", "ein", "01"), ("t2", "ein", "02"), ("t3", "ein", "03")],
    "rates": [
        *((amount, "c", "plain", amount) for amount in ("100", "200", "300", "9000")),
        ("half", "c", "modified", "50"),
        ("other system", "x", "modified", "7"),
        ("unnamed", "u", "modified", "5"),
        ("100", "c", "plain", "1"),
        ("bad", "c", "plain", "$5"),
    ],
    "rate_metadata": [("plain", *TERMS), ("modified", *TERMS, "26")],
    "plan_files": [
        (file_id, "", payer, "", "", "", "1", "", str(day))
        for file_id, payer, day in (
            ("jan", "P", JAN),
            ("mar", "P", MAR),
            ("q", "Q", MAR),
        )
    ],
    "npi_tin": [
        (str(ALPHA), "t1"),
        (str(ALPHA), "t2"),
        (str(BETA), "t2"),
        (str(GAMMA), "t3"),
    ],
    "tin_rate_file": [
        (*link, file_id) for file_id, links in LINKS.items() for link in links
    ],
    "facilities": [
        (str(npi), name, "", "Ayr", "XA", "", "(555) 010-0000", "", "900A")
        for npi, name in ((ALPHA, "Alpha"), (BETA, "Beta"))
    ],
    "procedure_lookup": [("70551", "MRI"), ("470", "Joint")],
    "code_list": [("CPT", "70551"), (None, "0470")],
    "npi_list": [(str(BETA),)],
}


def round_floats(rows: list[tuple]) -> list[list]:
    return [
        [round(cell, 6) if isinstance(cell, float) else cell for cell in row]
        for row in rows
    ]


def test_tin_aliases_match_on_normalized_type_and_digits(spark, tmp_path):
    tins = [
        ("a", "ein", "1-2"),
        ("b", "EIN", "12"),
        ("c", "ein", "1-2"),
        ("d", "npi", "12"),
        ("e", "ein", "00"),
        ("f", "ein", "00"),
    ]
    aliases_df = REPORTS["tin_aliases"](spark, write_tables(tmp_path, {"tins": tins}))
    assert collect_sorted_rows(aliases_df) == [
        (tin, "EIN", "12", "a", 3, 2) for tin in "abc"
    ]


def test_fee_schedule_similarity_threshold_is_inclusive(spark, tmp_path):
    amounts = {"t1": range(1, 11), "t2": range(1, 8), "t3": range(5, 11)}
    rates = [(str(amount), "c", "plain", str(amount)) for amount in amounts["t1"]]
    links = [(tin, str(amount), "mar") for tin in amounts for amount in amounts[tin]]
    input_dir = write_tables(
        tmp_path, TABLES | {"rates": rates, "tin_rate_file": links}
    )
    assert collect_sorted_rows(REPORTS["similar_fee_schedules"](spark, input_dir)) == [
        ("P", "t1", "t2", 7, 0.7)
    ]
