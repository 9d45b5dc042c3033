"""Synthetic tables that guarantee only what the jobs need: drop dates, lookup names and unique ids.

The data has frequent key collisions, boundary values for each type and edge-case strings, and drop
dates differ between tables.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from starloom.model.dimensions import ORDER_HISTORY
from starloom.model.tables import INVENTORY_LEVELS, ORDER_DETAILS, PRODUCT, RAW_TABLES
from starloom.sources.tables import Table

EARLIER_DROPS = [date(2024, 12, 31), date(2025, 3, 3), date(2025, 3, 9)]
LAST_DROP = date(2026, 1, 1)
TYPICAL_DATES = [date(2023, 1, 1) + timedelta(30 * step) for step in range(28)]
EDGE_CASE_DATES = [
    date(1500, 6, 1),
    date(1900, 1, 1),
    date(2024, 6, 30),
    date(9999, 10, 31),
]
LOOKUP_NAMES = [
    "COUNTRY",
    "ORDER_METHOD",
    "RETURN_REASON",
    "country",
    "",
    "a/b=c",
    "007",
]

# (typical values, edge cases), looked up by column name with a fallback to SQL type.
VALUES = {
    "order_detail_code": (range(40), [-(2**63), 2**63 - 1]),
    "inventory_year": ([2024, 2025], [2**31 - 1]),
    "inventory_month": ([1, 2, 12], [0, 13]),
    "version_num": (range(1, 5), [-1]),
    "bigint": (range(8), [-1, 2**53 + 1, -(2**63), 2**63 - 1]),
    "int": ([1, 2], [0, -999_999, -(2**31), 2**31 - 1]),
    "decimal": (
        [Decimal("2.50")],
        [Decimal(0), Decimal("-3.5"), Decimal("9999999999999999.99")],
    ),
    "date": (TYPICAL_DATES, EDGE_CASE_DATES),
    "string": (
        ["", " ", "a", "A", "a ", '"', "'", "\\", "x\r\ny", "\r", "null", "${x}"],
        ["\U0001f600" * 50, "x" * 51, "x" * 101, "x" * 40_000],
    ),
}
DATE_STRINGS = (
    [day.isoformat() for day in TYPICAL_DATES + EDGE_CASE_DATES],
    ["", "2024-02-30", "2024-01-01\n", "+2024-01-01", "２024-01-01"],
)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the landing files, keyed by table name."""
    rng = random.Random(seed)
    return {table.name: _rows(table, rng) for table in (*RAW_TABLES, ORDER_HISTORY)}


def _rows(table: Table, rng: random.Random) -> list[dict]:
    num_rows = 500 if table in (ORDER_DETAILS, ORDER_HISTORY, INVENTORY_LEVELS) else 90
    drop_dates = rng.sample(EARLIER_DROPS, 2) + (
        [] if table is PRODUCT else [LAST_DROP]
    )
    rows = []
    for unique_id in rng.sample(range(-50, 10_000), num_rows):
        if table is ORDER_HISTORY:
            overrides = {
                "order_key": unique_id,
                "order_detail_code": rng.randrange(40),
                "order_number": rng.randrange(6),
                "end_effective_date": rng.choice([None, rng.choice(TYPICAL_DATES)]),
            }
        else:
            drop_date = rng.choice(drop_dates)
            lookup_name = rng.choice(LOOKUP_NAMES)
            overrides = {
                "row_id": unique_id,
                "data_date": drop_date,
                "lookup_name": lookup_name,
            }
        rows.append(
            {
                c: overrides.get(c, _random_value(c, sql_type, rng))
                for c, sql_type in table.schema.items()
            }
        )
    return rows


def _random_value(column: str, sql_type: str, rng: random.Random) -> object:
    if (column, sql_type) == ("order_date", "string"):
        typical_values, edge_cases = DATE_STRINGS
    else:
        typical_values, edge_cases = (
            VALUES.get(column) or VALUES[sql_type.partition("(")[0]]
        )
    (values,) = rng.choices([typical_values, edge_cases, [None]], weights=[82, 12, 6])
    return rng.choice(values)
