"""Tests for landing files from the filesystem. All file contents, including malformed ones, are synthetic."""

import csv
import io
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from starloom.plans import deliveries, landing
from starloom.plans.assembly import assemble_landed_files
from starloom.sources import folders

MORNING = datetime(2025, 3, 11, 9)
EVENING = datetime(2025, 3, 11, 21)


@pytest.fixture
def deliver(tmp_path):
    def write_files(contents_by_path):
        for path, text in contents_by_path.items():
            target = tmp_path / "in box" / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(text.encode())
        return str(tmp_path / "in box")

    return write_files


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


def read_folder_contents(folder):
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


def test_inventory_includes_empty_hidden_and_nested_files(spark, deliver):
    folder = deliver(
        {"a/b/c/d/T_20250308090000.csv": "é", "a/_empty": "", "top 100%.txt": "x"}
    )
    assert sorted(
        deliveries.build_file_inventory(
            folders.list_files(spark, f"file:{folder}")
        ).collect()
    ) == [
        ("a/_empty", "a", "_empty", 0, "_empty", None),
        (
            "a/b/c/d/T_20250308090000.csv",
            "a",
            "T_20250308090000.csv",
            2,
            "T",
            "20250308090000",
        ),
        ("top 100%.txt", "", "top 100%.txt", 1, "top 100%", None),
    ]


def test_partially_written_file_is_not_listed(spark, deliver):
    assert folders.list_files(
        spark, deliver({f"a/_1{folders.DRAFT_SUFFIX}": "A,"})
    ).isEmpty()


def test_extracts_land_with_lineage_columns_and_quoted_fields(spark, deliver, raw):
    folder = deliver(
        {
            "source-sql/x/PRODUCT_1.v2.csv": 'A,B\r\n1,"say ""hi""\\"\r\n\r\n2\r\n',
            "source-sql/y/PRODUCT_1.v2.csv": "A\n",
            "source-sql/EMPTY.csv": "",
            "control/other.csv": "A\n1\n",
        }
    )
    ledger_df = landing.land_extracts(spark, folder, str(raw), MORNING)
    assert [row[1:] for row in sorted(ledger_df.collect())] == [(0, 0), (1, 1), (0, 0)]
    name = "PRODUCT_1.v2.csv/PRODUCT_1_20250311090000.csv"
    assert read_folder_contents(raw) == {
        f"landed/2025-03-11/source-sql/x/{name}": '"A","B","SOURCE_ID","DATA_DATE"\n'
        '"1","say \\"hi\\"\\\\","Internal_DB","2025-03-11T09:00:00Z"\n',
        f"landed/2025-03-11/source-sql/y/{name}": '"A","SOURCE_ID","DATA_DATE"\n',
        f"malformed/2025-03-11/source-sql/x/{name}": "A,B\n2\n",
    }


def test_landed_files_are_never_overwritten(spark, deliver, raw):
    folder = deliver({"source-sql/T.csv": "A\nfirst"})
    landing.land_extracts(spark, folder, str(raw), MORNING)
    landing.land_extracts(spark, folder, str(raw), MORNING)
    deliver({"source-sql/T.csv": "A\nsecond"})
    with pytest.raises(PythonException, match="already exists"):
        landing.land_extracts(spark, folder, str(raw), MORNING)
    landing.land_extracts(spark, folder, str(raw), EVENING)
    records_df = landing.read_landed_records(spark, str(raw)).select(
        "landed_name", "field_values"
    )
    assert sorted(records_df.collect()) == [
        ("T_20250311090000.csv", ["first"]),
        ("T_20250311210000.csv", ["second"]),
    ]


def test_lands_only_manifest_lookups_using_configured_delimiters(spark, deliver, raw):
    delimiters = {"A.txt": "|", "B.txt": "\t", "MISSING.txt": ";"}
    manifest = json.dumps(
        [{"name": name, "delimiter": sep} for name, sep in delimiters.items()]
    )
    contents_by_path = {
        "config.json": manifest,
        "A.txt": 'K|V\n1|"a|b"',
        "s/B.txt": "K\tV\n2\t",
        "a.txt": 'K\n"a file that would fail the run if it were opened'
        + "3" * 5_000_000,
    }
    folder = deliver(
        {f"source-file/{path}": text for path, text in contents_by_path.items()}
    )
    landing.land_lookups(spark, folder, str(raw), MORNING)
    lineage = ("LKP FILE", "2025-03-11T09:00:00Z")
    assert sorted(landing.read_landed_records(spark, str(raw)).collect()) == [
        ("source-file/A.txt", "A_20250311090000.csv", ["1", "a|b"], *lineage),
        ("source-file/s/B.txt", "B_20250311090000.csv", ["2", ""], *lineage),
    ]


def test_no_lookups_land_without_manifest(spark, deliver, raw):
    landing.land_lookups(
        spark, deliver({"source-file/A.txt": "K\n1"}), str(raw), MORNING
    )
    assert not raw.exists()


@pytest.mark.parametrize(
    ("name", "quote"), [("BRANCH.csv", '\\"'), ("PRODUCT_1.csv", '""')]
)
@pytest.mark.parametrize("count", [2, 40_000], ids=["1 KB", "20 MB"])
def test_extract_lands_as_single_file_regardless_of_size(
    spark, deliver, raw, name, quote, count
):
    body = [f'{n},"{"x" * 490}{quote}\n,{quote}",5" nail\r\n' for n in range(count)]
    text = 'K,"V\nV",W\n' + "".join(body)
    ledger_df = landing.land_extracts(
        spark, deliver({f"source-sql/{name}": text}), str(raw), MORNING
    )
    assert ledger_df.collect() == [(f"source-sql/{name}", count, 0)]
    ((path, landed_text),) = read_folder_contents(raw).items()
    assert path == f"landed/2025-03-11/source-sql/{name}/{name[:-4]}_20250311090000.csv"
    assert [
        row[:3] for row in csv.reader(io.StringIO(landed_text), escapechar="\\")
    ] == [
        ["K", "V\nV", "W"],
        *([str(n), "x" * 490 + '"\n,"', '5" nail'] for n in range(count)),
    ]


def test_unterminated_quote_raises_error_with_file_name(spark, deliver, raw):
    folder = deliver(
        {"source-sql/BROKEN.csv": 'K,V\n1,"stray\n' + "2,plain\n" * 1_000_000}
    )
    with pytest.raises(Exception, match="BROKEN.csv"):
        landing.land_extracts(spark, folder, str(raw), MORNING)
    assert not list(raw.rglob("*_20250311090000.csv"))


def test_hidden_source_file_raises_error(spark, deliver, raw):
    folder = deliver({"source-sql/_T.csv": "A\n1", "source-sql/T.csv": "A\n2"})
    with pytest.raises(ValueError, match="source-sql/_T.csv is hidden"):
        landing.land_extracts(spark, folder, str(raw), MORNING)
    assert landing.read_landed_records(spark, str(raw)).count() == 1


def test_invalid_utf8_records_are_quarantined_with_original_bytes(spark, deliver, raw):
    folder = deliver({"source-sql/a+b 100%/T.csv": ""})
    latin1_record = "2,Müller\n".encode("latin-1")
    Path(folder, "source-sql/a+b 100%/T.csv").write_bytes(
        "K,V\n1,Müller\n".encode() + latin1_record
    )
    ledger_df = landing.land_extracts(spark, folder, str(raw), MORNING)
    assert ledger_df.collect() == [("source-sql/a+b 100%/T.csv", 1, 1)]
    assert landing.read_landed_records(spark, str(raw)).first().field_values == [
        "1",
        "Müller",
    ]
    assert (
        next(raw.glob("malformed/**/T_*.csv")).read_bytes() == b"K,V\n" + latin1_record
    )


def test_new_file_rejects_path_traversal(raw):
    with pytest.raises(ValueError, match="leads out"):
        with folders.new_file(fs.LocalFileSystem(), str(raw), "../out.csv"):
            pass


def test_date_without_landed_files_returns_no_records(spark, raw):
    assert landing.read_landed_records(spark, str(raw), MORNING.date()).isEmpty()
