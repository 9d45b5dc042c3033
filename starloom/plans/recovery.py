"""A restart drill that checks, on a warehouse copy, that an interrupted daily load recovers."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model.tables import ORDER_DETAILS, PRODUCT
from starloom.operators.drops import get_latest_snapshot_date
from starloom.plans.orders import load_orders
from starloom.plans.products import load_products
from starloom.plans.warehouse import LoadError, Warehouse
from starloom.sources.audit import Run, new_run_id
from starloom.sources.tables import Table, read_table

DRILL_JOB = "Restart Drill"


def run_restart_drill(
    spark: SparkSession, staging_folder: str, warehouse_folder: str
) -> DataFrame:
    """Load the latest products and orders three times and return each attempt's audit entry.

    Attempt 1 is interrupted between writing and publishing, attempt 2 is the restart, and attempt
    3 replays the same snapshot. The attempts share no state except the warehouse folder.
    """
    run_id = new_run_id()

    def run_drill(load_fn: Callable[..., dict | None], source_table: Table) -> None:
        latest_date = get_latest_snapshot_date(
            read_table(spark, staging_folder, source_table)
        )

        def run_attempt(attempt_number: int, **options) -> None:
            run = Run(DRILL_JOB, latest_date, run_id, attempt=attempt_number)
            load_fn(Warehouse(spark, warehouse_folder), staging_folder, run, **options)

        if latest_date:
            with suppress(LoadError):
                run_attempt(1, before_publish=_stop)
            run_attempt(2)
            run_attempt(3)

    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.load_independently(
        [
            partial(run_drill, load_products, PRODUCT),
            partial(run_drill, load_orders, ORDER_DETAILS),
        ]
    )
    return warehouse.audit.read().filter(
        f"job_name = '{DRILL_JOB}' AND run_id = '{run_id}'"
    )


def _stop(_unpublished: DataFrame) -> None:
    raise InterruptedError("stopped before publishing, as part of the drill")
