"""Tests for extracts, staging and databases. Malformed files and credentials are synthetic."""

from datetime import date, datetime

import pytest
from starloom.model.tables import CODE_LOOKUP, ORDER_DETAILS, ORDER_HEADER
from starloom.sources.csv import (
    BACKSLASH_ESCAPES,
    DOUBLED_QUOTES,
    Dialect,
    read_csv,
    write_csv,
)
from starloom.sources.tables import read_table
from tests.support import bag, make_df, header

RUN_TIME = datetime(2025, 3, 8, 9)
EDGE_CASE_STRINGS = [
    'a,"b"',
    "ends in \\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "\t",
    "#",
    "e\u0301",
]


@pytest.mark.parametrize("dialect", [BACKSLASH_ESCAPES, DOUBLED_QUOTES, Dialect("|")])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, dialect):
    rows = [(text, text) for text in [*EDGE_CASE_STRINGS, "\U0001f600" * 50_000, None]]
    schema = {"first": "string", "last": "string"}
    write_csv(make_df(spark, schema, rows), f"{tmp_path}/out", dialect)
    assert bag(read_csv(spark, schema, f"{tmp_path}/out", dialect)) == bag(rows)


def test_reordered_columns_fail_instead_of_swapping_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, {"a": "int", "b": "int"}, f"{tmp_path}/t.csv").collect()
