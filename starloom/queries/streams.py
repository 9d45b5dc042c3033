"""Streaming jobs, each run until it has processed all available files of its input tables.

When rerun with the same `output` folder, a stream resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import tables
from starloom.model.dimensions import DIM_ORDER, ORDER_HISTORY, RETAILER_LOOKUP
from starloom.model.rules import LINE_RULES
from starloom.plans.warehouse import Warehouse
from starloom.sources.scratch import scratch_folder
from starloom.sources.storage import Folder
from starloom.sources.tables import Table, read_table_stream
from starloom.streaming.dimensions import LookupUpsertJob, start_order_loads
from starloom.streaming.ingest import (
    FileLandingJob,
    QuarantineJob,
    ReturnDeduplicationJob,
)
from starloom.streaming.lines import (
    LineHeaderJoinJob,
    LineHistoryJob,
    MonthlyRevenueJob,
)

# Process a backlog in micro-batches of this many files to limit the work lost if a stream stops.
FILES_PER_BATCH = 10_000


def stream_file_landing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered extract once and return the ingestion ledger."""
    output = _resolve_output_folder(spark, output)
    job = FileLandingJob(spark, f"{output}/ledger", raw_folder=output)
    job.run(_read_stream(spark, folder, tables.LANDING_FILES))
    return job.ledger()


def stream_line_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return running counts of accepted and rejected order lines."""
    job = QuarantineJob(
        spark, _resolve_output_folder(spark, output), tables.ORDER_DETAILS, LINE_RULES
    )
    job.run(_read_stream(spark, folder, tables.ORDER_DETAILS))
    return job.counts()


def stream_return_dedupe(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the returned item records."""
    job = ReturnDeduplicationJob(spark, _resolve_output_folder(spark, output))
    job.run(_read_stream(spark, folder, tables.RETURNED_ITEM))
    return job.records()


def stream_retailer_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert into the retailer dimension and return it. Rows may arrive out of order."""
    job = LookupUpsertJob(spark, _resolve_output_folder(spark, output), RETAILER_LOOKUP)
    job.run(_read_stream(spark, folder, tables.RETAILER))
    return job.dimension()


def stream_order_dimension_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each snapshot into the order dimension as it arrives and return the dimension.

    `output` is a warehouse folder. A new warehouse is seeded from dim_order in `folder`, if present.
    """
    warehouse = Warehouse(spark, _resolve_output_folder(spark, output))
    order_dim = warehouse.stored(DIM_ORDER)
    history_file = ORDER_HISTORY.file_name
    if not order_dim.table.latest().number and Folder(spark, folder).has(history_file):
        order_dim.adopt(f"{folder}/{history_file}")
    # Leave the batch size unlimited, since a limit could split a snapshot across micro-batches.
    lines = read_table_stream(spark, folder, tables.ORDER_DETAILS)
    start_order_loads(lines, folder, warehouse, availableNow=True).awaitTermination()
    return order_dim.read()


def stream_line_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the version history of each order line's quantity and prices."""
    job = LineHistoryJob(spark, _resolve_output_folder(spark, output))
    job.run(_read_stream(spark, folder, tables.ORDER_DETAILS))
    return job.history()


def stream_lines_with_headers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join each valid line to every valid header with the same order number and snapshot date."""
    job = LineHeaderJoinJob(spark, _resolve_output_folder(spark, output))
    lines = _read_stream(spark, folder, tables.ORDER_DETAILS)
    job.run(job.arrivals(lines, _read_stream(spark, folder, tables.ORDER_HEADER)))
    return job.pairs()


def stream_monthly_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return revenue and month-over-month growth by ship month."""
    job = MonthlyRevenueJob(spark, _resolve_output_folder(spark, output))
    job.run(_read_stream(spark, folder, tables.ORDER_DETAILS))
    return job.report()


def _read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_table_stream(spark, folder, table, maxFilesPerTrigger=FILES_PER_BATCH)


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "stream")
