"""Streaming jobs that incrementally update dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.model.dimensions import Lookup
from starloom.model.orders import OrderTables
from starloom.model.tables import ORDER_HEADER, WAREHOUSE
from starloom.operators.dimension import ColumnRole
from starloom.operators.rules import REJECT_REASON_COLUMN, split_rejects, tag_rejects
from starloom.operators.sequence import add_row_numbers
from starloom.plans.orders import catch_up_orders
from starloom.plans.warehouse import Warehouse
from starloom.session import concurrently
from starloom.sources.parquet import write_parquet
from starloom.sources.scratch import materialize_with_metrics, temporary_folder
from starloom.sources.tables import read_table
from starloom.sources.versions import Version
from starloom.streaming.job import StreamJob
from starloom.streaming.state import KeyedState, StateUpdate

ORDER_STREAM_JOB = "Order Stream"


def start_order_loads(
    lines_df: DataFrame, staging_folder: str, warehouse: Warehouse, **trigger: object
) -> StreamingQuery:
    """Start a query that merges each incoming drop of order lines into the order dimension.

    A drop is loaded when it first arrives, with its headers and warehouses from `staging_folder`.
    Lines that arrive after the load has moved past their date are quarantined as LATE. The
    dimension tracks its inputs, so a replayed batch loads only the drops it had not completed.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        staged_dfs = (
            read_table(warehouse.spark, staging_folder, t)
            for t in (ORDER_HEADER, WAREHOUSE)
        )
        catch_up_orders(
            warehouse, OrderTables(batch, *staged_dfs), job_name=ORDER_STREAM_JOB
        )

    writer = lines_df.writeStream.foreachBatch(load_batch).trigger(**trigger)
    return writer.start(
        checkpointLocation=f"{warehouse.folder}/checkpoints/order_loads"
    )


class LookupUpsertJob(StreamJob):
    """Upserts rows that may arrive out of order into a lookup dimension.

    Insert-only columns come from a key's earliest drop and overwritten columns from its latest;
    ties within a drop go to the highest row_id. Each stored row tracks both row ids, so late rows
    can be merged without retaining earlier source rows.
    """

    appended_parts = ("rejected",)

    def __init__(self, spark: SparkSession, folder: str, lookup: Lookup) -> None:
        super().__init__(spark, folder)
        self.lookup = lookup
        row_id_schema = {"first_row_id": "bigint", "last_row_id": "bigint"}
        self.state = KeyedState(
            lookup.dimension.schema | row_id_schema, lookup.dimension.keys
        )

    def dimension(self) -> DataFrame:
        """Return the current contents of the dimension."""
        return self.state.read(self.table).select(*self.lookup.dimension.schema)

    def rejected(self) -> DataFrame:
        """Return all rows rejected so far."""
        return self.table.read(
            "rejected", {**self.lookup.table.schema, REJECT_REASON_COLUMN: "string"}
        )

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Upsert the batch's accepted rows into the dimension and quarantine the rejects."""
        tagged_df = tag_rejects(
            batch.filter(self.lookup.where), self.lookup.dimension.source_rules
        )
        accepted_df, rejected_df = split_rejects(tagged_df)
        (parts, last_key), _ = concurrently(
            self.spark,
            [
                partial(self._upsert, accepted_df, base, f"{folder}/dimension"),
                partial(write_parquet, rejected_df, f"{folder}/rejected"),
            ],
        )
        return base.next(
            parts | base.appending(rejected=f"{folder}/rejected"), last_key=last_key
        )

    def _upsert(
        self, accepted_df: DataFrame, base: Version, path: str
    ) -> tuple[dict, int]:
        """Write the updated state and return its parts and the highest surrogate key assigned."""
        surrogate_key = self.lookup.dimension.surrogate_key
        last_key = base.notes.get("last_key", 0)
        incoming_df = self._as_state(accepted_df)
        update = StateUpdate(self.state, self.table, base, incoming_df)
        with temporary_folder(self.spark) as scratch:
            merged_df, metrics = materialize_with_metrics(
                self._fold(update.stored.unionByName(incoming_df)),
                scratch,
                new=f"count_if({surrogate_key} IS NULL)",
            )
            inserts_df = merged_df.filter(f"{surrogate_key} IS NULL").drop(
                surrogate_key
            )
            keyed_inserts_df = add_row_numbers(
                inserts_df, self.state.keys, surrogate_key, after=last_key
            )
            parts = update.write(
                merged_df.filter(f"{surrogate_key} IS NOT NULL").unionByName(
                    keyed_inserts_df
                ),
                path,
            )
        return parts, last_key + metrics["new"]

    def _as_state(self, rows: DataFrame) -> DataFrame:
        dimension = self.lookup.dimension
        return rows.selectExpr(
            f"bigint(NULL) AS {dimension.surrogate_key}",
            *(f"{a.source_name} AS {a.name}" for a in dimension.attributes),
            f"{literal(dimension.source_id)} AS source_id",
            "data_date",
            "data_date AS update_date",
            "row_id AS first_row_id",
            "row_id AS last_row_id",
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        dimension = self.lookup.dimension
        insert_only_cols = [
            *(a.name for a in dimension.having(ColumnRole.INSERT_ONLY)),
            "data_date",
            "first_row_id",
        ]
        overwritten_cols = [
            *dimension.overwritten,
            "source_id",
            "update_date",
            "last_row_id",
        ]
        merged_df = rows.groupBy(dimension.keys).agg(
            *to_columns(
                f"max({dimension.surrogate_key}) AS {dimension.surrogate_key}",
                f"max_by(struct({join_with_commas(insert_only_cols)}), (-unix_date(data_date), first_row_id)) AS _first",
                f"max_by(struct({join_with_commas(overwritten_cols)}), (update_date, last_row_id)) AS _last",
            )
        )
        return merged_df.selectExpr(
            dimension.surrogate_key, *dimension.keys, "_first.*", "_last.*"
        )
