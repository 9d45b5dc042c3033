"""Tests that every source record has an outcome and lineage. The small files are synthetic."""

import json
import re
from collections import Counter

import pytest

from starloom.model import tables
from starloom.queries.files import (
    LANDING_TIME,
    delivered_files_staging,
    staged_row_lineage,
)
from tests.plain_csv import parse_csv
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def delivered(medium_tables):
    """Map the path of each extract and manifest-listed lookup file to (table, header, records)."""
    sources = (tables.LANDING_FILES, tables.EXTRA_LANDING_FILES)
    files = {
        f["file_path"]: f
        for source in sources
        for f in read_table_rows(medium_tables, source)
    }
    manifest = json.loads(files.pop("source-file/config.json")["file_text"])
    delimiters = {entry["name"]: entry["delimiter"] for entry in reversed(manifest)}
    parsed = {}
    for path, file in files.items():
        name = file["file_name"]
        is_extract = file["folder"] == "source-sql"
        if is_extract or (file["folder"] == "source-file" and name in delimiters):
            escape = '"' if is_extract and name.startswith("PRODUCT_") else "\\"
            header, *records = parse_csv(
                file["file_text"], delimiters.get(name, ","), escape
            ) or [[]]
            table = tables.TABLE_BY_FILE_LABEL.get(re.match("[A-Z_]*[A-Z]", name)[0])
            parsed[path] = table, [column.upper() for column in header], records
    return parsed


def test_outcome_counts_reconcile_with_source_records_per_table(
    spark, medium_tables, delivered
):
    expected, actual = Counter(), Counter()
    for table, header, records in delivered.values():
        expected.update(
            (table and table.name, len(record) != len(header)) for record in records
        )
    counts = delivered_files_staging(spark, medium_tables).collect()
    for row in counts:
        actual[row.table_name, row.outcome == "WRONG WIDTH"] += row.row_count
    assert actual == expected
    tables_with_accepted_rows = {
        row.table_name for row in counts if row.outcome == "ACCEPTED"
    }
    assert tables_with_accepted_rows == {table.name for table in tables.RAW_TABLES}


def test_staged_row_lineage_matches_source_records(spark, medium_tables, delivered):
    rows = staged_row_lineage(spark, medium_tables).collect()
    code_list_cols = {
        name for names in tables.CODE_LIST_HEADERS.values() for name in names.values()
    }
    landed_records = {
        p: [r for r in records if len(r) == len(header)]
        for p, (_, header, records) in delivered.items()
    }
    assert len({row[:2] for row in rows}) == len(rows) and any(
        row.extra_names for row in rows
    )
    for row in rows:
        table, header, _ = delivered[row.file_path]
        fields = zip(
            header, landed_records[row.file_path][row.record_no - 1], strict=True
        )
        known_cols = {
            *table.schema,
            *(code_list_cols if table is tables.CODE_LOOKUP else ()),
        }
        extras = sorted(
            pair for pair in fields if pair[1] and pair[0].lower() not in known_cols
        )
        assert list(zip(row.extra_names, row.extra_values, strict=True)) == extras
        assert (row.table_name, row.data_date) == (table.name, LANDING_TIME.date())
        assert (row.source_id == "Internal_DB") == row.file_path.startswith(
            "source-sql/"
        )
