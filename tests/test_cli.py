"""End-to-end CLI tests, from synthetic source files to dashboards."""

import json

import pytest

from starloom.cli import main
from starloom.model.dimensions import DIM_ORDER, DIM_PRODUCT
from starloom.model.tables import ORDER_DETAILS
from starloom.plans.dashboard import read_dashboard
from starloom.plans.orders import get_line_load_counts
from starloom.plans.warehouse import Warehouse
from starloom.sources.versions import VersionedTable
from tests.support import DAY1, DAY2, bag, make_df, write_tables


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*command.split(), *flags])


def write_source_files(folder, quantity, with_lookups):
    text_by_path = {
        "source-sql/ORDER_HEADER.csv": "ORDER_NUMBER,RETAILER_NAME,BRANCH_CODE,ORDER_DATE\n"
        "1,Shop,4,2025-01-15\n2,Shop,4,2025-02-15",
        "source-sql/ORDER_DETAILS.csv": "ORDER_DETAIL_CODE,ORDER_NUMBER,QUANTITY,UNIT_COST,"
        "UNIT_PRICE,UNIT_SALE_PRICE,PRODUCT_NUMBER\n"
        f"1,1,10,1,3,2,8\n2,2,{quantity},1,3,2,8\n3,2,0,1,3,2,8",
        "source-sql/PRODUCT.csv": "PRODUCT_NUMBER,INTRODUCTION_DATE,DISCONTINUED_DATE\n"
        "8,2020-01-01,2099-12-31",
    }
    lookups = {
        "PRODUCT_NAME_LOOKUP.txt": "PRODUCT_NUMBER;PRODUCT_NAME\n8;Kettle",
        "WAREHOUSE.txt": "BRANCH_CODE;CITY\n4;Oslo",
    }
    if with_lookups:
        lookups["config.json"] = json.dumps(
            [{"name": name, "delimiter": ";"} for name in lookups]
        )
        text_by_path |= {f"source-file/{name}": text for name, text in lookups.items()}
    for path, text in text_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    return folder


def test_two_daily_loads_end_to_end(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for day, quantity in ((DAY1, 12), (DAY2, 15)):
        source_dir = write_source_files(
            tmp_path / str(day), quantity, with_lookups=day == DAY1
        )
        assert (
            run("land", deliveries=source_dir, raw=raw_dir, run_time=f"{day}T09:00")
            == 0
        )
        assert (
            run("full-run", raw=raw_dir, warehouse=warehouse.folder, load_date=day) == 0
        )
    versions = bag(warehouse.stored(DIM_ORDER).read())
    late_arriving_csv = f"{','.join(ORDER_DETAILS.schema)}\n99,4,1,8,,1,1,1,1,{DAY1}"
    (raw_dir / f"ORDER_DETAILS_{DAY2:%Y%m%d}120000.csv").write_text(late_arriving_csv)
    assert run("full-run", raw=raw_dir, warehouse=warehouse.folder, load_date=DAY2) == 0
    assert bag(warehouse.stored(DIM_ORDER).read()) == versions
    assert versions.total() == 3
    assert (
        dict(
            get_line_load_counts(warehouse).select("data_date", "late_rows").collect()
        )[DAY1]
        == 1
    )
    assert warehouse.stored(DIM_PRODUCT).read().first().product_name == "Kettle"

    report_df = VersionedTable(spark, f"{warehouse.folder}/MONTHLY_REVENUE").content()
    assert bag(report_df.select("revenue", "growth")) == bag([(20, None), (30, 0.5)])
    assert (
        run(
            "publish",
            staged=f"{warehouse.folder}/Integration",
            warehouse=warehouse.folder,
        )
        == 0
    )
    assert bag(read_dashboard(spark, warehouse.folder)["monthly_revenue"]) == bag(
        report_df
    )
    fact_df = VersionedTable(spark, f"{warehouse.folder}/FACT_ORDER").content()
    assert [row.product_name for row in fact_df.collect()] == ["Kettle", "Kettle"]


def test_load_lookup_accepts_any_code_name_table(spark, tmp_path):
    rows = [(1, 5, "Post", DAY1), (2, 5, "Courier", DAY2)]
    carriers_df = make_df(
        spark, "row_id bigint, code int, name string, data_date date", rows
    )
    carriers_df.write.parquet(f"{tmp_path}/carrier.parquet")
    options = {"source_table": "carrier", "target_table": "DIM_CARRIER"}
    assert run("load-lookup", staged=tmp_path, warehouse=tmp_path, **options) == 0
    target = VersionedTable(spark, f"{tmp_path}/DIM_CARRIER")
    assert target.read("current", {"code": "int", "name": "string"}).collect() == [
        (5, "Courier")
    ]


def test_failed_load_returns_nonzero_exit_code(spark, tmp_path, capsys):
    staging_dir = write_tables(
        tmp_path / "staged", retailer_lookup=[(1, None, "Shop", 1, DAY1)]
    )
    options = {
        "staged": staging_dir,
        "warehouse": tmp_path / "warehouse",
        "load_date": DAY1,
    }
    assert run("refresh-lookups --strict", **options) == 1
    assert run("refresh-lookups", **options) == 0
    assert json.loads(capsys.readouterr().out)["rows_rejected"] == 1
    run("audit", warehouse=options["warehouse"])
    assert "BadKeysError" in capsys.readouterr().out


def test_publish_fails_without_order_lines(spark, tmp_path):
    with pytest.raises(SystemExit, match="no order lines"):
        run(
            "publish",
            staged=write_tables(tmp_path / "staged"),
            warehouse=tmp_path / "warehouse",
        )


def test_query_writes_output_and_rejects_unknown_name(spark, small_tables, tmp_path):
    run(
        "query", name="revenue_yoy_growth", source=small_tables, output=tmp_path / "out"
    )
    assert "growth" in spark.read.parquet(f"{tmp_path}/out").columns
    with pytest.raises(SystemExit, match="revenue_yoy_growth"):
        run("query", name="unknown", source=small_tables)
