"""Hash bucketing of stream output, so a small batch reads only the buckets that contain its keys.

Rows are assigned a hash bucket by key and sorted by bucket, so scans can use Parquet statistics to
skip the files and pages of all other buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.sql import join_with_commas
from starloom.sources.scratch import materialize_with_metrics

BUCKET_COLUMN = "key_bucket"
BUCKET_SCHEMA = {BUCKET_COLUMN: "int"}
NUM_BUCKETS = 4_096


def assign_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the bucket column and cluster the rows by it for writing."""
    return cluster_by_bucket(
        rows.selectExpr("*", f"{_bucket_expr(keys)} AS {BUCKET_COLUMN}")
    )


def cluster_by_bucket(rows: DataFrame) -> DataFrame:
    """Rebalance and sort by the existing bucket column to co-locate each bucket's rows."""
    return rows.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN)


@dataclass(frozen=True)
class TouchedKeys:
    """A batch's distinct keys, materialized so Spark has size statistics, and their buckets."""

    keys: DataFrame
    buckets: Sequence[int]

    @classmethod
    def of(cls, batch: DataFrame, keys: Sequence[str]) -> "TouchedKeys":
        """Compute a batch's distinct keys and their buckets in a single pass."""
        buckets_expr = f"collect_set({_bucket_expr(keys)})"
        keys_df, metrics = materialize_with_metrics(
            batch.select(*keys).distinct(), buckets=buckets_expr
        )
        return cls(keys_df, metrics["buckets"])

    def select(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to these keys. Rows without a bucket are always scanned."""
        if BUCKET_COLUMN in stored_df.columns and len(self.buckets) < NUM_BUCKETS:
            bucket_ids = join_with_commas(map(str, [-1, *self.buckets]))
            stored_df = stored_df.filter(
                f"{BUCKET_COLUMN} IN ({bucket_ids}) OR {BUCKET_COLUMN} IS NULL"
            )
        return stored_df.drop(BUCKET_COLUMN).join(
            self.keys, self.keys.columns, "left_semi"
        )


def _bucket_expr(keys: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({join_with_commas(keys)}), {NUM_BUCKETS}))"
