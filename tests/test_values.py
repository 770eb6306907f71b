"""Test conversion of strings to numbers, NPIs, dates, lists and folder names."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import count_distinct

from rateloom.functions.digests import content_id
from rateloom.functions.npi import has_valid_check_digit
from rateloom.functions.text import folder_name, from_json_list, plain_decimal
from rateloom.functions.values import null_if_missing, to_day, to_npi, to_number
from rateloom.session import create_small_dataframe


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def evaluate_expression(spark, expression, texts) -> dict:
    df = create_small_dataframe(spark, ((text,) for text in texts), "text string")
    return dict(df.repartition(1).select("text", expression).collect())


def test_null_if_missing_matches_only_exact_tokens(session):
    expected = {text: text for text in ("na", " ", "[]", "NA ")}
    expected |= dict.fromkeys([None, "", "NA", "#N/A N/A"])
    assert evaluate_expression(session, null_if_missing("text"), expected) == expected


def test_to_number_parses_decimals_and_nulls_invalid_input(session):
    valid_inputs = {
        "500": "500",
        " +5.e2 ": "500",
        ".5": "0.5",
        "0e99": "0",
        "1e-99": "0",
        "0.00000000005": "1e-10",
        "-0.00000000005": "-1e-10",
        "0.000000000049": "0",
        "999999999999999999.9999999999": "999999999999999999.9999999999",
    }
    invalid_inputs = (
        "1e18",
        "1e100",
        "$5",
        "1,2",
        "5\n",
        "\t5",
        "５",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "5d",
        None,
    )
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(session, to_number("text"), expected) == expected


def test_to_npi_accepts_only_integer_values(session):
    expected = dict.fromkeys(["123", "0123", "123.0", " 1.23e2 "], 123)
    expected |= {"-7": -7, "-0.0": 0, "1e2": 100}
    expected |= dict.fromkeys(
        ["123.5", "0.5", "pending", "", "1" + "0" * 18, "123\n", None]
    )
    assert evaluate_expression(session, to_npi("text"), expected) == expected


def test_to_day_accepts_only_valid_full_iso_dates(session):
    expected = {"2024-02-29": date(2024, 2, 29), "9999-12-31": date(9999, 12, 31)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024", "2024-1-5", "2024-01-05 ", "0000-01-01", None]
    )
    assert evaluate_expression(session, to_day("text"), expected) == expected


def test_plain_decimal_omits_exponent_and_trailing_zeros(session):
    expected = {
        "0.0": "0",
        "100": "100",
        "100.50": "100.5",
        "1e-10": "0.0000000001",
        "x": None,
    }
    formatted_col = plain_decimal("try_cast(text AS decimal(38, 10))")
    assert evaluate_expression(session, formatted_col, expected) == expected


def test_from_json_list_accepts_only_string_arrays(spark):
    expected = {' [ "21" ,"a\\"b"] ': ["21", 'a"b'], "[]": []}
    expected |= dict.fromkeys(
        ["11, 22", "[11]", '["11"] x', '["11",]', "['11']", '[["11"]]', "[null]"]
    )
    assert evaluate_expression(spark, from_json_list("text"), expected) == expected


def test_exactly_one_check_digit_is_valid(spark):
    candidates_df = spark.range(1234567890, 1234567900)
    valid_df = candidates_df.filter(has_valid_check_digit("id"))
    assert [row.id for row in valid_df.collect()] == [1234567893]


def test_folder_names_are_unique_ignoring_case(spark):
    texts = [
        "XA",
        "xa",
        "Xa",
        "X/A",
        "X A",
        "Peña",
        "..",
        "_x",
        "NOT-GIVEN",
        "y" * 500,
        None,
    ]
    names = evaluate_expression(spark, folder_name("text"), texts)
    assert names["XA"] == "XA"
    assert len({name.lower() for name in names.values()}) == len(texts)
    assert all(
        name.isascii() and "/" not in name and len(name) < 60 for name in names.values()
    )


def test_content_id_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("a", None)]
    df = create_small_dataframe(spark, pairs, "x string, y string")
    assert df.agg(count_distinct(content_id("x", "y"))).first()[0] == 3
