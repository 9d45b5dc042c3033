"""Define validation rules and tag the rows that fail them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.parsing import ISO_DATE, parse_date
from starloom.functions.sql import (
    Schema,
    all_not_null,
    concat_matching_labels,
    join_with_commas,
    literal,
)
from starloom.operators.dedupe import mark_latest
from starloom.operators.skew import HotKeys, salted_join

REJECT_REASON_COLUMN = "reject_reason"
SUPERSEDED = "SUPERSEDED"
LATE = "LATE"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that a row must satisfy, and the reject reason for rows that fail it."""

    reason: str
    condition: str

    @property
    def passes(self) -> str:
        """The SQL condition, with a null result treated as a failure."""
        return f"coalesce({self.condition}, false)"


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness constraint: only the latest row per key by `order` passes. All null keys pass."""

    reason: str
    keys: Sequence[str]
    order: Sequence[str] = ("row_id",)


@dataclass(frozen=True)
class ForeignKeyRule:
    """Foreign key constraint: `keys` must be non-null and exist in the table named `parent`."""

    reason: str
    keys: Sequence[str]
    parent: str


class BadKeysError(ValueError):
    """Raised when a table that requires unique keys has null or duplicate keys."""


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validated table; only `rejected` has a reject_reason."""

    accepted: DataFrame
    rejected: DataFrame | None = None


def primary_key(column: str) -> Rule:
    """Require a non-null primary key. Use `UniqueRule` to check uniqueness."""
    return Rule(f"PK {column.upper()} is NULL", f"{column} IS NOT NULL")


def foreign_key(column: str) -> Rule:
    """Require a non-null foreign key. Use `ForeignKeyRule` to check referential integrity."""
    return Rule(f"FK {column.upper()} is NULL", f"{column} IS NOT NULL")


def required(column: str) -> Rule:
    """Require a non-null value."""
    return Rule(f"{column.upper()} is NULL", f"{column} IS NOT NULL")


def required_text(column: str) -> Rule:
    """Require a non-null, non-empty string (CSV cannot distinguish the two). Whitespace passes."""
    return Rule(required(column).reason, f"{column} <> ''")


def positive(column: str) -> Rule:
    """Require a non-null value greater than zero."""
    return Rule(f"{column.upper()} is NULL/<=0", f"{column} > 0")


def required_date(column: str) -> Rule:
    """Require a non-null date."""
    return Rule(f"DATE {column.upper()} invalid/NULL", f"{column} IS NOT NULL")


def date_text(column: str, date_format: str = ISO_DATE) -> Rule:
    """Require a string that parses as a valid date in exactly `date_format`."""
    return Rule(
        required_date(column).reason, f"{parse_date(column, date_format)} IS NOT NULL"
    )


def max_length(column: str, limit: int) -> Rule:
    """Require a string of at most `limit` code points. Nulls pass."""
    reason = f"{column.upper()} is longer than {limit}"
    return Rule(reason, f"{column} IS NULL OR length({column}) <= {limit}")


# Supported rule kinds in the order they apply, each with builders for (typed, string) columns.
RULE_KINDS = {
    "PK": (primary_key, primary_key),
    "FK": (foreign_key, foreign_key),
    "NotNull": (required, required_text),
    "NotNullOrZeroOrNegative": (positive, positive),
    "DATE": (required_date, date_text),
}


def build_rules_from_config(
    columns_by_kind: Mapping[str, Sequence[str]], schema: Schema
) -> list[Rule]:
    """Build rules from a config such as {"PK": ["id"], "DATE": ["sold_on"]}.

    Kinds apply in RULE_KINDS order regardless of config order. Columns apply in the order listed.
    """
    configured_columns = {
        column.lower() for columns in columns_by_kind.values() for column in columns
    }
    if unknown := sorted(
        (columns_by_kind.keys() - RULE_KINDS.keys())
        | (configured_columns - schema.keys())
    ):
        raise ValueError(f"unknown rule kinds or columns: {join_with_commas(unknown)}")
    return [
        (build_string_rule if schema[column] == "string" else build_typed_rule)(column)
        for kind, (build_typed_rule, build_string_rule) in RULE_KINDS.items()
        for column in map(str.lower, columns_by_kind.get(kind, ()))
    ]


def build_valid_row_filter(rules: Sequence[Rule]) -> str:
    """Build a SQL filter for rows that pass all rules, in a form that allows predicate pushdown."""
    return " AND ".join(f"({rule.condition})" for rule in rules) or "true"


def tag_rejects(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add reject_reason from the last rule that each row fails, or null if all rules pass."""
    reason_exprs = [
        f"IF({rule.condition}, NULL, {literal(rule.reason)})"
        for rule in reversed(rules)
    ]
    return rows.selectExpr(
        "*",
        f"coalesce({join_with_commas([*reason_exprs, 'string(NULL)'])}) AS {REJECT_REASON_COLUMN}",
    )


def tag_duplicates(
    tagged_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("row_id",),
    probe: HotKeys | None = None,
) -> DataFrame:
    """Among rows not yet rejected, tag all but the latest per key by `order_by` as SUPERSEDED."""
    is_valid = f"{REJECT_REASON_COLUMN} IS NULL"
    flagged_df = mark_latest(
        tagged_rows, keys, order_by, "_latest", is_valid, probe, mostly_unique=True
    )
    reason_expr = f"coalesce({REJECT_REASON_COLUMN}, IF(_latest, NULL, '{SUPERSEDED}'))"
    return flagged_df.selectExpr(
        f"* EXCEPT (_latest, {REJECT_REASON_COLUMN})",
        f"{reason_expr} AS {REJECT_REASON_COLUMN}",
    )


def split_rejects(tagged_rows: DataFrame) -> ValidationResult:
    """Split tagged rows into accepted and rejected DataFrames. Each row appears in exactly one."""
    accepted_df = tagged_rows.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )
    return ValidationResult(
        accepted_df, tagged_rows.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")
    )


def mark_passing(
    rows: DataFrame, rule: Rule, flag_column: str = "is_good"
) -> DataFrame:
    """Add `flag_column`, true for rows that pass `rule` and false otherwise."""
    return rows.selectExpr("*", f"{rule.passes} AS {flag_column}")


def mark_primary_key(
    rows: DataFrame, keys: Sequence[str], flag_column: str = "is_good"
) -> DataFrame:
    """Add `flag_column`, true for exactly one row per non-null key: the greatest by all columns."""
    return mark_latest(rows, keys, rows.columns, flag_column)


def mark_foreign_key(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    flag_column: str = "is_good",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_column`, true when the keys exist in `parents`. Duplicate parents do not fan out."""
    parent_keys_df = (
        parents.select(*keys).distinct().selectExpr("*", f"true AS {flag_column}")
    )
    joined_df = salted_join(rows, parent_keys_df, keys, "left", probe)
    return joined_df.selectExpr(
        *rows.columns, f"{flag_column} IS NOT NULL AS {flag_column}"
    )


def add_failed_rules(
    rows: DataFrame,
    rules: Sequence[Rule | UniqueRule | ForeignKeyRule],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add failed_rules, listing each failed rule's reason in order, or null if all rules pass."""
    flagged_df, failure_conditions = rows, {}
    for index, rule in enumerate(rules):
        flag_column = f"_passes_{index}"
        if isinstance(rule, UniqueRule):
            flagged_df = mark_latest(flagged_df, rule.keys, rule.order, flag_column)
            failure_conditions[rule.reason] = (
                f"NOT {flag_column} AND {all_not_null(rule.keys)}"
            )
        elif isinstance(rule, ForeignKeyRule):
            flagged_df = mark_foreign_key(
                flagged_df, (parents or {})[rule.parent], rule.keys, flag_column, rows
            )
            failure_conditions[rule.reason] = f"NOT {flag_column}"
        else:
            failure_conditions[rule.reason] = f"NOT {rule.passes}"
    return flagged_df.selectExpr(
        *rows.columns, f"{concat_matching_labels(failure_conditions)} AS failed_rules"
    )


def require_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise BadKeysError if any key is null or duplicated."""
    keys_not_null = all_not_null(keys)
    key_counts_df = rows.groupBy(*keys).agg(expr("count(*) AS _copies"))
    null_row_count, duplicate_key_count = key_counts_df.selectExpr(
        f"coalesce(sum(IF({keys_not_null}, 0, _copies)), 0)",
        f"count_if({keys_not_null} AND _copies > 1)",
    ).first()
    if null_row_count or duplicate_key_count:
        raise BadKeysError(
            f"key ({join_with_commas(keys)}) is null in {null_row_count} rows; {duplicate_key_count} keys repeat"
        )
