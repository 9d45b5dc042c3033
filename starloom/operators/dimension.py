"""Declare a dimension's columns and their slowly changing dimension (SCD) behavior."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame

from starloom.functions.sql import Scalar, literal
from starloom.operators.rules import Rule, max_length, primary_key

ACTIVE = "end_effective_date IS NULL"
LINEAGE_SCHEMA = {"source_id": "string", "data_date": "date", "update_date": "date"}
VALIDITY_SCHEMA = {
    "begin_effective_date": "date",
    "end_effective_date": "date",
    "version_num": "int",
    "change_info": "string",
}


class ColumnRole(Enum):
    """How a load treats a column of an existing row."""

    KEY = auto()
    """Part of the business key used to match source rows to target rows."""
    OVERWRITE = auto()
    """Overwritten on the current row, even with null (SCD type 1, or pass-through)."""
    INSERT_ONLY = auto()
    """Set on insert and never updated (SCD type 0)."""
    TRACKED = auto()
    """A change expires the current row and inserts a new version (SCD type 2)."""


@dataclass(frozen=True)
class Attribute:
    """A dimension column populated from the staging column `source`, which defaults to `name`.

    During change detection, `null_marker` is a sentinel value treated as null, and `collation`
    controls string equality: UTF8_LCASE_RTRIM ignores case and trailing spaces.
    """

    name: str
    sql_type: str
    role: ColumnRole
    source: str | None = None
    max_length: int | None = None
    null_marker: Scalar = None
    collation: str | None = None

    @property
    def source_name(self) -> str:
        """The name of the source column in staging."""
        return self.source or self.name

    def differs(self, old: str, new: str) -> str:
        """Build a null-safe SQL predicate that is true when two values of this column differ."""
        return f"({self._comparable(old)} IS DISTINCT FROM {self._comparable(new)})"

    def _comparable(self, expr: str) -> str:
        if self.collation:
            expr = f"({expr} COLLATE {self.collation})"
        if self.null_marker is None:
            return expr
        return f"coalesce({expr}, {literal(self.null_marker)})"


@dataclass(frozen=True)
class Dimension:
    """A dimension table, which keeps SCD type 2 history if any attribute is tracked.

    `source_id` is set on inserted rows, and also on updated rows if `restamp_source` is true.
    With `carry_history`, a new version increments the previous version number and inherits its
    initial load date. Otherwise, every version is numbered 1 and uses its own load date.
    """

    name: str
    surrogate_key: str
    attributes: tuple[Attribute, ...]
    source_id: str
    restamp_source: bool = False
    carry_history: bool = True

    def having(self, *roles: ColumnRole) -> list[Attribute]:
        """Return the attributes with any of the given roles, in declaration order."""
        return [attribute for attribute in self.attributes if attribute.role in roles]

    def narrowed(self, names: Collection[str]) -> "Dimension":
        """Return a copy of this dimension with only the named attributes."""
        return replace(
            self, attributes=tuple(a for a in self.attributes if a.name in names)
        )

    @property
    def keys(self) -> list[str]:
        """The business key columns."""
        return [attribute.name for attribute in self.having(ColumnRole.KEY)]

    @property
    def source_keys(self) -> list[str]:
        """The staging column names of the business key."""
        return [attribute.source_name for attribute in self.having(ColumnRole.KEY)]

    @property
    def tracked(self) -> list[str]:
        """The SCD type 2 columns, where a change creates a new version."""
        return [attribute.name for attribute in self.having(ColumnRole.TRACKED)]

    @property
    def overwritten(self) -> list[str]:
        """The SCD type 1 columns, which are updated in place."""
        return [attribute.name for attribute in self.having(ColumnRole.OVERWRITE)]

    @property
    def attribute_names(self) -> list[str]:
        """The columns populated from the source."""
        return [attribute.name for attribute in self.attributes]

    @property
    def schema(self) -> dict[str, str]:
        """The full table schema, mapping column names to SQL types."""
        return {
            self.surrogate_key: "bigint",
            **{attribute.name: attribute.sql_type for attribute in self.attributes},
            **LINEAGE_SCHEMA,
            **(VALIDITY_SCHEMA if self.tracked else {}),
        }

    @property
    def source_rules(self) -> list[Rule]:
        """Validation rules for staged rows: non-null key columns and string length limits."""
        bounded_attributes = [
            attribute for attribute in self.attributes if attribute.max_length
        ]
        length_rules = [
            max_length(attribute.source_name, attribute.max_length)
            for attribute in bounded_attributes
        ]
        return [*map(primary_key, self.source_keys), *length_rules]

    def project(self, staged_df: DataFrame) -> DataFrame:
        """Rename and cast staging columns to match the dimension's attributes."""
        return staged_df.selectExpr(
            *(
                f"CAST({a.source_name} AS {a.sql_type}) AS {a.name}"
                for a in self.attributes
            )
        )

    def changes(
        self, struct_column: str, role: ColumnRole = ColumnRole.TRACKED
    ) -> dict[str, str]:
        """Map each `role` column to a predicate that is true if it differs in `struct_column`."""
        return {
            a.name: a.differs(a.name, f"{struct_column}.{a.name}")
            for a in self.having(role)
        }

    def any_change(
        self, struct_column: str, role: ColumnRole = ColumnRole.TRACKED
    ) -> str:
        """Build a SQL predicate that is true when any predicate from `changes` is true."""
        return (
            "("
            + (" OR ".join(self.changes(struct_column, role).values()) or "false")
            + ")"
        )
