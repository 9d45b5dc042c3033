"""Tests for scalar SQL expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.functions import naming
from starloom.functions.parsing import parse_as, parse_date
from starloom.functions.sql import concat_matching_labels, literal
from tests.support import make_df, settings


def evaluate(spark, expression, inputs):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "bigint",
            {"007": 7, "+5": 5, "-" + "9" * 18: 1 - 10**18},
            ["1" * 19, "2.5", " 1", "١"],
        ),
        ("int", {"999999999": 999_999_999}, ["1000000000", "1e3", "1\n", ""]),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["1.", ".5", "1e3", "12,50", "1" * 17, "9" * 16 + ".999"],
        ),
        ("double", {"1e-3": 0.001, "-2.5E2": -250.0}, ["NaN", "inf", "1d"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2024-02-30",
                "2024-1-5",
                "2024",
                "20240105",
                "2024-01-05 ",
                "2024-01-05\n",
            ]
            + ["0000-01-01", "2024-01-05 00:00:00"],
        ),
    ],
)
def test_parse_as_converts_only_valid_strings(spark, sql_type, good, bad):
    expected = good | dict.fromkeys([*bad, None])
    assert evaluate(spark, parse_as("text", sql_type), expected) == expected


def test_parse_date_supports_custom_format(spark):
    expected = {"29.02.2024": date(2024, 2, 29), "30.02.2024": None, "29x02x2024": None}
    assert evaluate(spark, parse_date("text", "dd.MM.yyyy"), expected) == expected


def test_unsupported_conversions_raise_value_error():
    with pytest.raises(ValueError, match="must hold"):
        parse_date("text", "dd MMM yyyy")
    with pytest.raises(ValueError, match="binary"):
        parse_as("text", "binary")


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\",
        "${spark.app.name}",
        "a\nb",
        -3,
        0.1,
        date(1900, 1, 1),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_concat_matching_labels_preserves_order(spark):
    expression = concat_matching_labels(
        {"long": "length(text) > 1", "a": "text LIKE 'a%'"}
    )
    expected = {"ab": "long,a", "a": "a", "b": None, None: None}
    assert evaluate(spark, expression, expected) == expected


def test_extracts_table_and_timestamp_from_file_name(spark):
    expected = {
        "PRODUCT_20250308090000.csv": ("PRODUCT", "20250308090000"),
        "A_1_20250308090000": ("A_1", "20250308090000"),
        "A_120250308090000.csv": ("A_120250308090000", None),
        "a.b_20250308090000.csv": ("a", None),
    }
    expression = (
        f"struct({naming.get_table_name('text')}, {naming.get_file_timestamp('text')})"
    )
    assert evaluate(spark, expression, expected) == expected


def test_timestamp_formatting_ignores_session_time_zone(spark):
    dst_gap_ts = literal(datetime(2025, 3, 9, 2, 30, 0, 500))
    exprs = [
        naming.landed_name("'a.v2.txt'", dst_gap_ts),
        naming.format_lineage_timestamp(dst_gap_ts),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = spark.range(1).selectExpr(*exprs).first()
    assert actual == ("a_20250309023000.csv", "2025-03-09T02:30:00Z")
