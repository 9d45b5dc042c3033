"""Daily jobs: the product and order dimension loads, and end-to-end pipelines from raw files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import literal
from starloom.model import tables
from starloom.model.dimensions import DIM_ORDER
from starloom.model.rules import STANDARD_RULES, RuleSet, get_rules
from starloom.operators.rules import LATE, build_valid_row_filter
from starloom.plans.facts import ORDER_FACT, publish_order_fact
from starloom.plans.lookups import refresh_lookups
from starloom.plans.orders import load_orders, read_validated_lines
from starloom.plans.products import load_products
from starloom.plans.staging import PARSES, read_raw_files, stage_raw_files
from starloom.plans.warehouse import LoadFn, Warehouse
from starloom.reports.revenue import monthly_revenue
from starloom.sources.audit import Run, new_run_id
from starloom.sources.scratch import materialize, releasing_scratch, temporary_folder
from starloom.sources.tables import Table
from starloom.sources.versions import VersionedTable

DAILY_JOB = "Daily Load"
FULL_RUN_JOB = "Full Run"
ORDER_DAY_JOB = "Order Day"
ORDER_DAY_TABLES = (
    tables.ORDER_DETAILS,
    tables.ORDER_HEADER,
    tables.WAREHOUSE,
    tables.PRODUCT_NAME,
    tables.CODE_LOOKUP,
)
PRODUCT_RETRIES = 3
RETRY_SECONDS = 60


def run_daily_load(
    spark: SparkSession,
    staging_folder: str,
    warehouse_folder: str,
    load_date: date,
    run_id: str | None = None,
    rule_set: RuleSet = STANDARD_RULES,
) -> list[dict]:
    """Load one day's products and orders concurrently, and return the audit entries.

    A failed product load is retried three times. If either load fails permanently, the other still
    finishes before LoadError is raised.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run = Run(DAILY_JOB, load_date, run_id or new_run_id())
    return warehouse.load_independently(
        _build_main_loads(warehouse, staging_folder, run, rule_set)
    )


def load_all_dimensions(
    spark: SparkSession,
    staging_folder: str,
    warehouse_folder: str,
    load_date: date,
    run_id: str | None = None,
    rule_set: RuleSet = STANDARD_RULES,
    carry_forward: bool = False,
) -> None:
    """Load one day's data into all eight dimensions. Only the product load waits for the lookups."""
    warehouse = Warehouse(spark, warehouse_folder)
    run = Run(DAILY_JOB, load_date, run_id or new_run_id(), pipeline_name=FULL_RUN_JOB)
    product_load, order_load = _build_main_loads(
        warehouse, staging_folder, run, rule_set
    )

    def load_lookups_then_products() -> dict | None:
        refresh_lookups(spark, staging_folder, warehouse_folder, load_date, run.run_id)
        return product_load()

    warehouse.load_independently(
        [load_lookups_then_products, partial(order_load, carry_forward=carry_forward)]
    )


def run_full_daily_pipeline(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    load_date: date,
    run_id: str | None = None,
    rule_set: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Stage one day's raw files, load all dimensions, and publish and return the monthly report.

    Lookup values are carried forward, so missing lookup files neither create new versions nor clear
    names. Every step overwrites or merges, so an interrupted run can safely be restarted.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run = Run(FULL_RUN_JOB, load_date, run_id or new_run_id())
    with _staged_day(
        warehouse, raw_folder, run, rule_set, tables.RAW_TABLES
    ) as staging_folder:
        load_all_dimensions(
            spark,
            staging_folder,
            warehouse_folder,
            load_date,
            run.run_id,
            rule_set,
            carry_forward=True,
        )
    with warehouse.audit.logging_failure(run, "MONTHLY_REVENUE"):
        report = monthly_revenue(warehouse.stored(DIM_ORDER).current())
        return VersionedTable(spark, f"{warehouse_folder}/MONTHLY_REVENUE").replace(
            report
        )


def run_daily_order_pipeline(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    load_date: date,
    run_id: str | None = None,
    rule_set: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Stage one day's orders and lookups, load the orders, and publish and return the order fact.

    This is the orders-only counterpart of `run_full_daily_pipeline`, and carries lookups forward in
    the same way.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run = Run(ORDER_DAY_JOB, load_date, run_id or new_run_id())
    with releasing_scratch(spark) as scratch:
        with _staged_day(
            warehouse, raw_folder, run, rule_set, ORDER_DAY_TABLES
        ) as staging_folder:
            load_result = load_orders(
                warehouse,
                staging_folder,
                run,
                rule_set=rule_set,
                carry_forward=True,
                keep_in=scratch,
            )
        with warehouse.audit.logging_failure(run, ORDER_FACT):
            # The fact always uses the standard rules, so reuse the load's lines only if it did too.
            can_reuse_lines = load_result and rule_set == STANDARD_RULES
            validated_lines = (
                read_validated_lines(spark, scratch) if can_reuse_lines else None
            )
            return publish_order_fact(
                spark, staging_folder, warehouse_folder, validated_lines
            )


@contextmanager
def _staged_day(
    warehouse: Warehouse,
    raw_folder: str,
    run: Run,
    rule_set: RuleSet,
    sources: Sequence[Table],
) -> Iterator[str]:
    """Stage one day's files, yield the staging folder, then process late-arriving order lines.

    Staging rejects are only retained until the next run, so valid late lines are forwarded to the
    order dimension's quarantine, which also distinguishes them from previously seen lines.
    """
    spark = warehouse.spark
    lines_table = tables.ORDER_DETAILS
    load_date = run.load_date
    staging_folder = f"{warehouse.folder}/Integration"
    rejects_folder = f"{warehouse.folder}/Rejected"
    with warehouse.audit.logging_failure(run, "Integration"):
        outcome_counts = stage_raw_files(
            spark,
            raw_folder,
            staging_folder,
            rejects_folder,
            rule_set,
            load_date,
            sources,
        )
    yield staging_folder
    if not outcome_counts.filter(
        f"table_name = '{lines_table.name}' AND outcome = '{LATE}'"
    ).isEmpty():
        earlier_lines = read_raw_files(
            spark, raw_folder, lines_table, load_date
        ).filter(f"data_date < {literal(load_date)}")
        valid_lines = earlier_lines.filter(
            build_valid_row_filter([*get_rules(lines_table, rule_set), PARSES])
        )
        with temporary_folder(spark) as scratch:
            late_lines = materialize(valid_lines, scratch)
            warehouse.sort_arrivals(
                DIM_ORDER, late_lines, lines_table, run.job_name, run.run_id
            )


def _build_main_loads(
    warehouse: Warehouse, staging_folder: str, run: Run, rule_set: RuleSet
) -> tuple[LoadFn, LoadFn]:
    retry_options = {"retries": PRODUCT_RETRIES, "retry_seconds": RETRY_SECONDS}
    return (
        partial(
            load_products,
            warehouse,
            staging_folder,
            run,
            rule_set=rule_set,
            **retry_options,
        ),
        partial(load_orders, warehouse, staging_folder, run, rule_set=rule_set),
    )
