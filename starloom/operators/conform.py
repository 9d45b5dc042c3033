"""Conform string columns to a target schema of names, types and length limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.parsing import parse_as
from starloom.functions.sql import concat_matching_labels


@dataclass(frozen=True)
class Field:
    """A target column populated from the string column `source`, which defaults to `name`."""

    name: str
    sql_type: str = "string"
    source: str | None = None
    max_length: int | None = None
    required: bool = False


def conform(
    rows: DataFrame, fields: Sequence[Field], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to `fields`, then append the `passthrough` columns and bad_columns.

    String fields are left unchanged; overlong values are flagged, never truncated. For other types,
    values are trimmed, empty strings become null, and unparseable values become null and are
    flagged. bad_columns lists the invalid fields, or is null if there are none.
    """
    text_exprs = []
    cast_exprs = []
    failure_conditions = {}
    for field in fields:
        source = field.source or field.name
        text_column = f"_text_{field.name}"
        normalized_expr = (
            source if field.sql_type == "string" else f"nullif(trim({source}), '')"
        )
        text_exprs.append(f"{normalized_expr} AS {text_column}")
        cast_exprs.append(f"{parse_as(text_column, field.sql_type)} AS {field.name}")
        failure_conditions[field.name] = _conversion_fails(field, text_column)
    typed_df = rows.selectExpr(*passthrough, *text_exprs).selectExpr("*", *cast_exprs)
    return typed_df.selectExpr(
        *failure_conditions,
        *passthrough,
        f"{concat_matching_labels(failure_conditions)} AS bad_columns",
    )


def _conversion_fails(field: Field, text_column: str) -> str:
    null_check = f"{field.name} IS NULL" + (
        "" if field.required else f" AND {text_column} IS NOT NULL"
    )
    return (
        null_check
        if field.max_length is None
        else f"({null_check}) OR length({text_column}) > {field.max_length}"
    )
