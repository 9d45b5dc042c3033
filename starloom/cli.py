"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import to_columns
from starloom.model.dimensions import DIM_ORDER, DIMENSIONS, build_code_list_lookup
from starloom.model.orders import OrderTables
from starloom.model.rules import STANDARD_RULES, RuleSet
from starloom.model.tables import (
    DATABASE_TABLES,
    INVENTORY_LEVELS,
    ORDER_DETAILS,
    RAW_TABLES,
    RETURNED_ITEM,
)
from starloom.operators.drops import get_latest_snapshot
from starloom.plans import (
    assembly,
    daily,
    dashboard,
    facts,
    landing,
    lookups,
    orders,
    staging,
)
from starloom.plans.export import export_staging
from starloom.plans.extract import extract_tables
from starloom.plans.warehouse import LoadError, Warehouse
from starloom.queries.catalog import all_queries, stream_queries
from starloom.session import build_session
from starloom.sources.audit import utc_now
from starloom.sources.jdbc import Database
from starloom.sources.parquet import write_parquet
from starloom.sources.scratch import releasing_scratch
from starloom.sources.tables import Table, infer_table, read_table
from starloom.sources.versions import VersionedTable

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
TABLES_BY_NAME = {
    name: table for table in RAW_TABLES for name in (table.name, table.label)
}


def extract(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime | None = None,
    jdbc_options: dict | None = None,
    tables: Sequence[Table] = DATABASE_TABLES,
    identifier_quote: str = '"',
) -> DataFrame:
    """Extract the source tables from a JDBC URL or a directory to timestamped CSV files."""
    database = Database(source, jdbc_options or {}, identifier_quote=identifier_quote)
    data_source = database if source.startswith("jdbc:") else source
    return extract_tables(spark, data_source, tables, output, run_time or utc_now())


def land(
    spark: SparkSession, deliveries: str, raw: str, run_time: datetime | None = None
) -> DataFrame:
    """Ingest delivered extracts and lookup files, and assemble them into the daily raw batch."""
    run_time = run_time or utc_now()
    extracts = landing.land_extracts(spark, deliveries, raw, run_time)
    manifest = extracts.union(landing.land_lookups(spark, deliveries, raw, run_time))
    unusable_count = assembly.assemble_landed_files(spark, raw, run_time).count()
    totals = manifest.agg(
        *to_columns("count(*) AS files", "sum(landed_rows)", "sum(malformed_rows)")
    )
    return totals.selectExpr("*", f"{unusable_count} AS unusable_rows")


def stage(
    spark: SparkSession,
    raw: str,
    staged: str,
    rejected: str,
    rules: RuleSet = STANDARD_RULES,
    load_date: date | None = None,
) -> DataFrame:
    """Validate the raw files, staging valid rows and quarantining the rest."""
    return staging.stage_raw_files(spark, raw, staged, rejected, rules, load_date)


def export(
    spark: SparkSession, staged: str, jdbc_url: str, jdbc_options: dict | None = None
) -> DataFrame:
    """Overwrite a database's copy and staging tables with the latest accepted rows."""
    return export_staging(spark, staged, Database(jdbc_url, jdbc_options or {}))


def adopt_orders(spark: SparkSession, source: str, warehouse: str) -> None:
    """Initialize the warehouse's order dimension from an existing Parquet table."""
    Warehouse(spark, warehouse).stored(DIM_ORDER).adopt(source)


def refresh_lookups(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    load_date: date,
    run_id: str | None = None,
    strict: bool = False,
) -> list[dict]:
    """Upsert one daily batch into the six lookup dimensions."""
    return lookups.refresh_lookups(spark, staged, warehouse, load_date, run_id, strict)


def load_lookup(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    source_table: str,
    target_table: str,
    code_column: str = "code",
    name_column: str = "name",
    list_column: str | None = None,
    run_id: str | None = None,
) -> list[dict]:
    """Upsert the pending batches of any code/name table into its own lookup dimension."""
    source = TABLES_BY_NAME.get(source_table) or infer_table(
        spark, staged, source_table, code_column
    )
    lookup = build_code_list_lookup(
        source, target_table, code_column, name_column, list_column
    )
    return lookups.catch_up_lookup(
        Warehouse(spark, warehouse), staged, lookup, run_id=run_id
    )


def daily_load(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    load_date: date,
    run_id: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> list[dict]:
    """Load one daily batch into the product and order dimensions."""
    return daily.run_daily_load(spark, staged, warehouse, load_date, run_id, rules)


def catch_up(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    run_id: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> list[dict]:
    """Load all pending batches into the order dimension."""
    target = Warehouse(spark, warehouse)
    tables = OrderTables.read(spark, staged)
    return orders.catch_up_orders(target, tables, run_id=run_id, rule_set=rules)


def full_run(
    spark: SparkSession,
    raw: str,
    warehouse: str,
    load_date: date,
    run_id: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Run the full pipeline for one day, from raw files to the monthly revenue report."""
    report = daily.run_full_daily_pipeline(
        spark, raw, warehouse, load_date, run_id, rules
    )
    return report.orderBy("order_month", ascending=False)


def publish(spark: SparkSession, staged: str, warehouse: str) -> DataFrame:
    """Rebuild the fact tables and the dashboard dataset."""
    if read_table(spark, staged, ORDER_DETAILS).isEmpty():
        raise SystemExit(
            f"{staged} has no order lines; the published tables stay as they are"
        )
    order_versions = Warehouse(spark, warehouse).stored(DIM_ORDER).read()
    returns = get_latest_snapshot(read_table(spark, staged, RETURNED_ITEM))
    facts.publish_order_fact(spark, staged, warehouse)
    facts.publish_sales_fact(spark, staged, warehouse)
    facts.publish_returns_fact(returns, order_versions, warehouse)
    inventory = get_latest_snapshot(read_table(spark, staged, INVENTORY_LEVELS))
    facts.publish_inventory_fact(inventory, warehouse)
    return dashboard.refresh_dashboard(spark, staged, order_versions, warehouse)


def repair_orders(spark: SparkSession, warehouse: str) -> list[dict]:
    """Renumber the order dimension's versions and make their validity periods contiguous."""
    return [orders.repair_orders(Warehouse(spark, warehouse))]


def compact_orders(spark: SparkSession, warehouse: str) -> list[dict]:
    """Merge consecutive unchanged versions in the order dimension."""
    return [orders.compact_orders(Warehouse(spark, warehouse))]


def audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the latest entries of the audit log."""
    return (
        Warehouse(spark, warehouse).audit.read().orderBy("start_time", ascending=False)
    )


def rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the source rows rejected by dimension loads, by batch and reason."""
    dimensions = map(Warehouse(spark, warehouse).stored, DIMENSIONS)
    rejected_df = reduce(
        DataFrame.union, (dimension.rejected() for dimension in dimensions)
    )
    counts = staging.count_rows(rejected_df.drop("record"))
    return counts.orderBy("data_date", "row_count", ascending=False)


def expired(spark: SparkSession, table: str, keep: int = 7) -> list[str]:
    """List the directories of a published table that no retained version references."""
    return VersionedTable(spark, table).expired_folders(keep)


def stream(spark: SparkSession, name: str, source: str, output: str) -> DataFrame:
    """Run a streaming query on the files that have arrived since its last run."""
    return _get_by_name(stream_queries(), name)(spark, source, output)


def query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a directory of tables, and show its result or write it as Parquet."""
    result = _get_by_name(all_queries(), name)(spark, source)
    if output is None:
        return result
    write_parquet(result, output)
    return None


COMMANDS = (
    extract,
    land,
    stage,
    export,
    adopt_orders,
    refresh_lookups,
    load_lookup,
    daily_load,
    catch_up,
    full_run,
    publish,
    repair_orders,
    compact_orders,
    audit,
    rejects,
    expired,
    stream,
    query,
)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _table_list(text: str) -> list[Table]:
    """Parse comma-separated TABLE[:PARTITION_COLUMN] entries, such as SUPPLIER:SUPPLIER_CODE."""
    tables = []
    for label, _, key in (entry.strip().partition(":") for entry in text.split(",")):
        if not key and label not in TABLES_BY_NAME:
            raise argparse.ArgumentTypeError(
                f"{label} needs its partition column: {label}:COLUMN"
            )
        table = TABLES_BY_NAME.get(label) or Table(label, label, key, {})
        tables.append(replace(table, key=key or table.key))
    return tables


OPTIONS = {
    "code_column": {"help": "the source's column of codes"},
    "deliveries": {"help": "landing folder, with source-sql and source-file in it"},
    "identifier_quote": {
        "help": "the database's quote for names; empty lets it ignore their case"
    },
    "jdbc_options": {
        "type": _json_file,
        "help": "JSON file with user, password and other options",
    },
    "jdbc_url": {"help": "the database to write to"},
    "keep": {"type": int, "help": "how many versions must stay readable"},
    "list_column": {
        "help": "the column that tells lists apart, if the source holds several"
    },
    "load_date": {"type": date.fromisoformat, "help": "the drop's day, as yyyy-MM-dd"},
    "name": {"help": "a function's name in starloom.queries"},
    "name_column": {"help": "the source's column of names"},
    "output": {"help": "folder to write to"},
    "raw": {"help": "folder of the raw layer"},
    "rejected": {"help": "folder of the quarantine"},
    "rules": {
        "type": _json_file,
        "help": "JSON file of columns by table and rule kind",
    },
    "run_id": {"help": "id for the audit log; by default a new one"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "UTC time for file names; by default now",
    },
    "source": {"help": "where to read from"},
    "source_table": {"help": "a table in the staging layer, with row_id and data_date"},
    "staged": {"help": "folder of the staging layer"},
    "strict": {"action": "store_true", "help": "fail a load on a null or repeated key"},
    "table": {"help": "folder of a dimension, fact table or stream"},
    "tables": {
        "type": _table_list,
        "help": "TABLE[:PARTITION_COLUMN], comma-separated",
    },
    "target_table": {"help": "name of the dimension"},
    "warehouse": {"help": "folder of the warehouse"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a sales warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, or 1 if a load failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(
        f"starloom {command.__name__}"
    )
    try:
        with releasing_scratch(spark):
            _print_result(command(spark, **options))
    except LoadError:
        log.exception("%s failed", command.__name__)
        return 1
    return 0


def _print_result(result: DataFrame | list | None) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        for line in result or []:
            print(line if isinstance(line, str) else json.dumps(line))


def _get_by_name(
    choices: dict[str, Callable[..., DataFrame]], name: str
) -> Callable[..., DataFrame]:
    if name not in choices:
        raise SystemExit(
            f"unknown name {name!r}; choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]
