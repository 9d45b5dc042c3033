"""Merge-on-read keyed state that small batches can update without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.sql import Schema
from starloom.operators.skew import estimate_task_count
from starloom.sources.parquet import write_parquet
from starloom.sources.versions import Version, VersionedTable
from starloom.streaming.buckets import (
    BUCKET_COLUMN,
    BUCKET_SCHEMA,
    TouchedKeys,
    assign_buckets,
)

SETTLED, RECENT = "settled state", "recent state"
# Compact once the delta (RECENT) plus the batch exceeds this fraction of the base (SETTLED).
MAX_RECENT_SHARE = 0.1


@dataclass(frozen=True)
class KeyedState:
    """State grouped by `keys`, where a batch replaces all rows for the keys it contains.

    A small batch, such as a few late rows, recomputes only its own keys and writes them to a delta
    (RECENT) that overrides base (SETTLED) rows with the same key. A large batch, such as a full
    extract, affects most keys anyway, so it rewrites the base and clears the delta.
    """

    schema: Schema
    keys: Sequence[str]

    def read(self, table: VersionedTable, version: Version | None = None) -> DataFrame:
        """Read the merged state at the given version, which defaults to the latest."""
        version = version or table.latest()
        settled_df, recent_df = (
            table.read(part, self.schema, version) for part in (SETTLED, RECENT)
        )
        return recent_df.unionByName(
            settled_df.join(recent_df, list(self.keys), "left_anti")
        )


class StateUpdate:
    """One batch's update to a keyed state. `stored` holds the existing rows to recompute."""

    def __init__(
        self, state: KeyedState, table: VersionedTable, base: Version, batch: DataFrame
    ) -> None:
        self._keys = list(state.keys)
        settled_df = table.read(SETTLED, {**state.schema, **BUCKET_SCHEMA}, base)
        self._recent = table.read(RECENT, state.schema, base)
        compaction_threshold = MAX_RECENT_SHARE * estimate_task_count(settled_df)
        self.is_small = (
            estimate_task_count(batch) + estimate_task_count(self._recent)
            <= compaction_threshold
        )
        self._touched = TouchedKeys.of(batch, self._keys) if self.is_small else None
        visible_df = (
            self.in_scope(settled_df)
            .drop(BUCKET_COLUMN)
            .join(self._recent, self._keys, "left_anti")
        )
        self.stored = self.in_scope(self._recent).unionByName(visible_df)

    def in_scope(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the keys being recomputed, which is all keys for a large batch."""
        return self._touched.select(rows) if self.is_small else rows

    def write(self, updated_df: DataFrame, path: str) -> dict[str, list[str]]:
        """Write the updated rows for all keys in scope and return the parts for the next version."""
        if not self.is_small:
            write_parquet(assign_buckets(updated_df, self._keys), path)
            return {SETTLED: [path], RECENT: []}
        unchanged_df = self._recent.join(self._touched.keys, self._keys, "left_anti")
        write_parquet(updated_df.unionByName(unchanged_df), path)
        return {RECENT: [path]}
