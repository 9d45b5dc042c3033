"""Helpers for building test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.sql import Schema, to_ddl
from starloom.model.dimensions import ORDER_HISTORY
from starloom.model.tables import LANDING_FILES, RAW_TABLES
from starloom.sources.tables import Table

ALL_TABLES = (*RAW_TABLES, ORDER_HISTORY, LANDING_FILES)
DAY1, DAY2, DAY3, DAY4 = (date(2025, 3, day) for day in (3, 4, 5, 7))


def make_arrow_table(schema: Schema | str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table as Parquet and return the folder path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / table.file_name)
    return str(folder)


def read_table_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(Path(folder, table.file_name)).to_pylist()


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{folder}/{table.file_name}").create_view(table.name)
    return connection


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    duckdb_to_spark = {"VARCHAR": "string", "INTEGER": "int"}
    types = [
        duckdb_to_spark.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert bag(result_df) == bag(expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a module's function and return a list that collects each call's arguments."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def line(row_id: int, code: int | None, day: date = DAY1, **values: object) -> dict:
    """Build a valid order line row for order 1, with optional column overrides."""
    return {
        "row_id": row_id,
        "order_detail_code": code,
        "order_number": 1,
        "product_number": 1,
        "quantity": 5,
        "unit_cost": Decimal("1.00"),
        "unit_price": Decimal("3.00"),
        "unit_sale_price": Decimal("2.00"),
        "data_date": day,
    } | values


def header(row_id: int, day: date = DAY1, **values: object) -> dict:
    """Build a valid order header row for order 1, with optional column overrides."""
    return {
        "row_id": row_id,
        "order_number": 1,
        "retailer_name": "Shop",
        "branch_code": 1,
        "order_date": "2025-01-15",
        "data_date": day,
    } | values


def make_product(
    row_id: int, number: int | None, day: date = DAY1, **values: object
) -> dict:
    """Build a valid product row, with optional column overrides."""
    return {
        "row_id": row_id,
        "product_number": number,
        "introduction_date": date(2020, 1, 1),
        "discontinued_date": date(2099, 12, 31),
        "data_date": day,
    } | values
