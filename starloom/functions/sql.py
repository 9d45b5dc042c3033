"""Small building blocks for Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | Decimal | date | None
Schema = Mapping[str, str]
"""An ordered mapping of column names to SQL types."""


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def join_with_commas(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def array_literal(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({join_with_commas(map(literal, values))})"


def to_columns(*expressions: str) -> list[Column]:
    """Convert expressions to Columns, for methods such as `agg` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return join_with_commas(f"{name} {sql_type}" for name, sql_type in schema.items())


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the labels of all true conditions, in order and comma-separated, or null if none."""
    labels = [
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"nullif(concat_ws({join_with_commas([literal(','), *labels])}), '')"
