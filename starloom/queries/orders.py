"""Load, inspect and maintain the SCD Type 2 order dimension. `dim_order` is its initial state."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.model.dimensions import DIM_ORDER, ORDER_HISTORY
from starloom.model.orders import OrderTables, build_order_source
from starloom.model.tables import ORDER_DETAILS, PRODUCT
from starloom.operators import history, merge
from starloom.operators.dimension import Dimension
from starloom.operators.drops import (
    list_snapshot_dates,
    get_latest_snapshot_date,
    get_latest_snapshot,
)
from starloom.plans.daily import DAILY_JOB, run_daily_load
from starloom.plans.orders import (
    catch_up_orders,
    load_orders,
    rebuild_order_history,
    repair_orders,
)
from starloom.plans.recovery import run_restart_drill
from starloom.plans.warehouse import Warehouse
from starloom.reports.quality import detect_source_deletes
from starloom.sources.audit import Run
from starloom.sources.scratch import releasing_scratch, scratch_folder
from starloom.sources.tables import read_table
from starloom.sources.versions import VersionedTable

LOAD_COUNTS = ("rows_inserted", "rows_updated", "dimension_rows")


def create_scratch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse seeded with the order dimension in `folder`."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.stored(DIM_ORDER).adopt(f"{folder}/{ORDER_HISTORY.file_name}")
    return warehouse


def order_source_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order load's source rows for each snapshot."""
    return build_order_source(OrderTables.read(spark, folder))


def dim_order_load(
    spark: SparkSession, folder: str, dimension: Dimension = DIM_ORDER
) -> DataFrame:
    """Load the latest snapshot and return the updated dimension."""
    warehouse = create_scratch_warehouse(spark, folder)
    if day := get_latest_snapshot_date(read_table(spark, folder, ORDER_DETAILS)):
        load_orders(warehouse, folder, Run(DAILY_JOB, day), dimension)
    return warehouse.stored(dimension).read()


def dim_order_load_unnumbered(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest snapshot, giving every new version number 1 and its own load date."""
    return dim_order_load(spark, folder, replace(DIM_ORDER, carry_history=False))


def dim_order_load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rows that loading the latest snapshot would close, update or insert."""
    tables = OrderTables.read(spark, folder)
    day = get_latest_snapshot_date(tables.lines) or date.today()
    merged = merge.merge(
        _read_order_history(spark, folder),
        build_order_source(tables.on(day)),
        DIM_ORDER,
        day,
    )
    return merged.filter(f"{merge.ACTION} <> 'NONE'")


def dim_order_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load two snapshots, resume from stored state to load the rest, and return the dimension."""
    initial_warehouse = create_scratch_warehouse(spark, folder)
    catch_up_orders(initial_warehouse, OrderTables.read(spark, folder), max_loads=2)
    resumed_warehouse = Warehouse(spark, initial_warehouse.folder)
    catch_up_orders(resumed_warehouse, OrderTables.read(spark, folder))
    return resumed_warehouse.stored(DIM_ORDER).read()


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for every product or order snapshot date and return the audit log."""
    warehouse = create_scratch_warehouse(spark, folder)
    for day in list_snapshot_dates(
        *(read_table(spark, folder, t) for t in (PRODUCT, ORDER_DETAILS))
    ):
        run_daily_load(spark, folder, warehouse.folder, day, run_id=f"daily-{day}")
    audit_log = warehouse.audit.read().filter(
        f"job_name = '{DAILY_JOB}' AND status = 'SUCCESS'"
    )
    return audit_log.select(
        "table_name", "load_date", "job_name", "status", *LOAD_COUNTS, "run_id"
    )


def daily_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of a daily load that is interrupted, restarted and then rerun."""
    audit_log = run_restart_drill(
        spark, folder, create_scratch_warehouse(spark, folder).folder
    )
    return audit_log.select("table_name", "attempt", "status", *LOAD_COUNTS)


def order_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active versions the latest snapshot would close, with their changed columns."""
    source = build_order_source(OrderTables.read(spark, folder).latest())
    return merge.detect_changes(_read_order_history(spark, folder), source, DIM_ORDER)


def surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a deterministic surrogate key to every order line across all snapshots."""
    lines = read_table(spark, folder, ORDER_DETAILS)
    return merge.map_surrogate_keys(
        _read_order_history(spark, folder), lines, DIM_ORDER
    )


def source_delete_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active versions whose keys are missing from the latest snapshot."""
    lines = get_latest_snapshot(read_table(spark, folder, ORDER_DETAILS))
    return detect_source_deletes(_read_order_history(spark, folder), lines)


def dim_order_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each order line."""
    return history.get_current_versions(_read_order_history(spark, folder), DIM_ORDER)


def dim_order_as_of(
    spark: SparkSession, folder: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Return the version of each order line in effect on `day`."""
    return history.get_versions_as_of(
        _read_order_history(spark, folder), DIM_ORDER, day
    )


def dim_order_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines whose version history fails integrity checks."""
    return history.check_integrity(_read_order_history(spark, folder), DIM_ORDER)


def dim_order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of each tracked column that changed between versions."""
    return history.change_log(_read_order_history(spark, folder), DIM_ORDER)


def dim_order_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair version numbers, effective periods and first load dates, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, folder)
    repair_orders(warehouse)
    return warehouse.stored(DIM_ORDER).read()


def dim_order_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive versions with no tracked changes and store the compacted history."""
    with releasing_scratch(spark):
        compacted = history.compact(
            _read_order_history(spark, folder), DIM_ORDER
        ).selectExpr(
            "order_key",
            *DIM_ORDER.attribute_names,
            history.BEGIN,
            history.END,
            "merged_rows",
        )
        return VersionedTable(spark, scratch_folder(spark, "compacted")).replace(
            compacted
        )


def dim_order_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the history using only the source snapshots."""
    rebuilt = rebuild_order_history(OrderTables.read(spark, folder))
    return VersionedTable(spark, scratch_folder(spark, "backfill")).replace(rebuilt)


def _read_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_HISTORY)
