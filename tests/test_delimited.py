"""Tests for delimited file parsing. All files, including the malformed ones, are synthetic."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators import delimited
from starloom.plans import deliveries, landing
from starloom.queries import files
from starloom.sources.csv import Dialect, read_records
from tests.plain_csv import read_delivered_extracts, parse_csv
from tests.support import bag, make_df, write_tables

FILE_SCHEMA = "file_path string, file_text string, delimiter string, escape string"
LINE_HEADER = (
    "ORDER_DETAIL_CODE,ORDER_NUMBER,PRODUCT_NUMBER,SHIP_DATE,"
    "QUANTITY,UNIT_COST,UNIT_PRICE,UNIT_SALE_PRICE"
)


@st.composite
def written_files(draw):
    """Generate records with special characters and serialize them in a random CSV dialect."""
    delimiter = draw(st.sampled_from([",", "|", "\t", ";", "||", "^"]))
    escape = draw(st.sampled_from('\\"'))
    line_end = draw(st.sampled_from(["\n", "\r\n", "\n\n", "\r\n\r\n"]))
    values = st.text(alphabet='a ,;|^\t"\\\n\ré\U0001f600', max_size=5)
    records = draw(
        st.lists(st.lists(values, min_size=1, max_size=3), min_size=1, max_size=6)
    )

    def format_field(value):
        if re.fullmatch(r'[^",;|^\t\r\n][^,;|^\t\r\n]*', value) and draw(st.booleans()):
            return value
        return (
            '"' + "".join(escape + c if c in ('"', escape) else c for c in value) + '"'
        )

    text = line_end.join(
        delimiter.join(map(format_field, record)) for record in records
    )
    return text + draw(st.sampled_from(["", line_end])), delimiter, escape, records


def delivered(tmp_path, text_by_path):
    rows = [
        {
            "file_path": p,
            "folder": p.split("/")[0],
            "file_name": p.split("/")[-1],
            "file_text": t,
        }
        for p, t in text_by_path.items()
    ]
    return write_tables(tmp_path, landing_files=rows)


def convert(text, kind):
    """Parse `text` as the given type, returning None if it is invalid."""
    parsers = {
        "bigint": (r"[+-]?[0-9]{1,18}", int),
        "int": (r"[+-]?[0-9]{1,9}", int),
        "double": (r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", float),
        "money": (r"[+-]?[0-9]{1,16}(\.[0-9]+)?", Decimal),
        "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    }
    pattern, parse = parsers[kind]
    try:
        value = parse(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if isinstance(value, Decimal)
        else value
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(written_files(), min_size=15, max_size=20))
def test_mixed_dialects_round_trip(spark, tmp_path_factory, csv_files):
    df = make_df(
        spark, FILE_SCHEMA, [(str(i), *file[:3]) for i, file in enumerate(csv_files)]
    )
    assert bag(delimited.records(df).drop("record")) == bag(
        (str(i), record_no, record, len(record) == len(header))
        for i, (*_, (header, *records)) in enumerate(csv_files)
        for record_no, record in enumerate(records, start=1)
    )
    raw_dir = tmp_path_factory.mktemp("raw")
    files_df = df.selectExpr(
        "*", "'T' AS file_name", "TIMESTAMP_NTZ '2025-03-11' AS modified_at"
    )
    landing_log = landing.land_files(
        files_df, str(raw_dir), 'x"', "modified_at"
    ).collect()
    assert len(landing_log) == len(csv_files)
    for path, *counts in landing_log:
        _, delimiter, escape, (header, *records) = csv_files[int(path)]
        valid = [
            [*r, 'x"', "2025-03-11T00:00:00Z"] for r in records if len(r) == len(header)
        ]
        invalid = [record for record in records if len(record) != len(header)]
        landed, *rejected = (
            f.read_bytes().decode() for f in sorted(raw_dir.glob(f"*/*/{path}/*"))
        )
        assert parse_csv(landed) == [[*header, "SOURCE_ID", "DATA_DATE"], *valid]
        assert [parse_csv(t, delimiter, escape) for t in rejected] == [
            [header, *invalid]
        ] * bool(invalid)
        assert counts == [len(valid), len(invalid)]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(written_files(), min_size=15, max_size=20))
def test_streamed_records_match_source_file(spark, tmp_path_factory, csv_files):
    folder = tmp_path_factory.mktemp("files")
    for i, (text, delimiter, escape, records) in enumerate(csv_files):
        (folder / str(i)).write_bytes(("\ufeffA\n" + "\n".join([text] * 9)).encode())
        records_df = read_records(
            spark, str(folder), str(i), Dialect(delimiter, escape)
        )
        actual = [row.fields for row in delimited.with_fields(records_df).collect()]
        assert actual == [["A"], *records * 9]


def test_parses_long_fields_and_many_records(spark):
    long_field = 'x,\\"\n' * 200_000
    text = f'a,b\n1,"{long_field}"\n' + ",\n" * 100_000
    records_df = delimited.records(
        make_df(spark, FILE_SCHEMA, [("f", text, ",", "\\")])
    )
    assert bag(records_df.selectExpr("length(fields[1])")) == {
        (800_000,): 1,
        (0,): 100_000,
    }


def test_unclosed_quote_does_not_affect_other_records(spark):
    df = make_df(spark, FILE_SCHEMA, [("f", 'a,b\n1,"open\n2,C:\\dir\n', ",", "\\")])
    fields = [row.fields for row in delimited.records(df).collect()]
    assert fields == [["1", '"open'], ["2", "C:\\dir"]]


def test_typed_scan_resolves_columns_by_name_and_counts_bad_values(spark, tmp_path):
    text = "extra,quantity,QUANTITY,Unit_Cost,SHIP_DATE\r\n"
    text += "x, 7 ,8,1.005,\r\nx,2.5,1,1e3,2024-02-30\r\n1,2"
    folder = delivered(tmp_path, {"source-sql/ORDER_DETAILS_1.csv": text})
    result_df = files.extract_typed_scan(spark, folder)
    assert result_df.select(
        "quantity", "unit_cost", "order_number", "bad_values"
    ).collect() == [
        (7, Decimal("1.01"), None, 0),
        (None, None, None, 3),
    ]


def test_typed_scan_matches_reference_parser(spark, medium_tables):
    dtypes = ["bigint"] * 3 + ["date", "int"] + ["money"] * 3
    expected = []
    for file, header, records in read_delivered_extracts(medium_tables):
        for record in records:
            if file["file_name"].startswith("ORDER_DETAILS_") and len(record) == len(
                header
            ):
                fields = dict(zip(header, record, strict=True))
                texts = [
                    fields.get(name, "").strip(" ") for name in LINE_HEADER.split(",")
                ]
                values = list(map(convert, texts, dtypes))
                expected.append(
                    (file["file_path"], *values, values.count(None) - texts.count(""))
                )
    assert any(row[-1] for row in expected)
    assert bag(files.extract_typed_scan(spark, medium_tables)) == bag(expected)


def test_product_scan_preserves_line_breaks_and_quotes(spark, medium_tables):
    expected = [
        (file["file_path"], *(value or None for value in record))
        for file, header, records in read_delivered_extracts(medium_tables)
        for record in records
        if file["file_name"].startswith("PRODUCT_") and len(record) == len(header)
    ]
    assert any("\n" in (row[2] or "") for row in expected)
    assert bag(files.product_multiline_scan(spark, medium_tables)) == bag(expected)


def test_type_inference_matches_reference_parser(spark, medium_tables):
    columns = defaultdict(list)
    for file, header, records in read_delivered_extracts(medium_tables):
        for i, name in enumerate(header):
            values = [record[i] for record in records if len(record) == len(header)]
            columns[file["file_name"].rpartition("_")[0], name] += filter(None, values)

    def infer_type(values):
        dtypes = ("bigint", "double", "date") if values else ()
        return next(
            (t for t in dtypes if None not in [convert(v, t) for v in values]), "string"
        )

    expected = [
        (*column, len(values), infer_type(values)) for column, values in columns.items()
    ]
    assert bag(files.extract_type_inference(spark, medium_tables)) == bag(expected)


def test_type_inference_scans_all_values(spark, tmp_path):
    texts = {
        "source-sql/T_1.csv": 'a,b,c,d\n"007",1,2024-01-01, 1\n',
        "source-sql/T_2.csv": "b,c,e\n1e999,,\ntoo,few\n",
        "source-sql/lonely.csv": "f",
    }
    assert sorted(
        files.extract_type_inference(spark, delivered(tmp_path, texts)).collect()
    ) == [
        ("T", "a", 1, "bigint"),
        ("T", "b", 2, "double"),
        ("T", "c", 1, "date"),
        ("T", "d", 1, "string"),
        ("T", "e", 0, "string"),
        ("lonely.csv", "f", 0, "string"),
    ]


def test_header_drift(spark):
    texts = {
        "ok": '"a",b\r\n1,2',
        "swapped": "b,a",
        "blank": "\r\na,b",
        "twice": "a,b,a",
        "x": "b,c,c",
    }
    df = make_df(spark, "file_path string, file_text string", texts.items())
    assert delimited.detect_header_drift(df, ["a", "b"]).collect() == [
        ("ok", "OK", "", ""),
        ("swapped", "REORDERED", "", ""),
        ("blank", "EMPTY", "a,b", ""),
        ("twice", "CHANGED", "", ""),
        ("x", "CHANGED", "a", "c,c"),
    ]


def test_control_file_values_are_read_as_strings(spark, tmp_path):
    text = 'table_name,file_pattern,is_active,remark\nA,A*,01,"x, y",more\n\nB,""\nC,, 1\nC,, 1'
    folder = delivered(tmp_path, {deliveries.CONTROL_PATH: text})
    assert files.control_file_scan(spark, folder).collect() == [
        ("A", "A*", "01", "x, y"),
        ("B", None, None, None),
        ("C", None, " 1", None),
        ("C", None, " 1", None),
    ]


@pytest.mark.parametrize(
    ("manifest", "expected"),
    [
        (
            '[{"name": "a", "delimiter": "\\t"}, {"name": "a"}, {}]',
            ("a", "\t", 1, "LISTED"),
        ),
        ('[{"name": "a", "delimiter": "|"', ("a", None, 1, "UNLISTED")),
        ("", ("a", None, 1, "UNLISTED")),
    ],
)
def test_manifest_entries(spark, tmp_path, manifest, expected):
    folder = delivered(
        tmp_path, {deliveries.MANIFEST_PATH: manifest, "source-file/a": ""}
    )
    assert files.manifest_coverage(spark, folder).collect() == [expected]
