"""Streaming ingestion jobs: file landing, row validation and deduplication."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import to_columns
from starloom.model.rules import RETURN_RULES
from starloom.model.tables import RETURNED_ITEM
from starloom.operators.rules import (
    REJECT_REASON_COLUMN,
    Rule,
    ValidationResult,
    build_valid_row_filter,
    split_rejects,
    tag_rejects,
)
from starloom.plans import deliveries
from starloom.plans.landing import DATABASE_SOURCE, LEDGER_SCHEMA, land_files
from starloom.plans.staging import as_staged, count_rows, outcomes
from starloom.session import concurrently
from starloom.sources.parquet import write_parquet
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.versions import Version
from starloom.streaming.buckets import BUCKET_SCHEMA, TouchedKeys, assign_buckets
from starloom.streaming.job import StreamJob

COUNT_SCHEMA = {"data_date": "date", "outcome": "string", "row_count": "bigint"}
RETURN_SCHEMA = {
    name: sql_type
    for name, sql_type in RETURNED_ITEM.schema.items()
    if name != "data_date"
}
RETURN_KEYS = ("return_code", "order_detail_code")


class FileLandingJob(StreamJob):
    """Lands a stream of delivered files in `raw_folder` and records them in a ledger.

    Files are stamped with their delivery time, so landing is idempotent: a retry after a restart
    resolves to the same raw file.
    """

    appended_parts = ("ledger",)

    def __init__(self, spark: SparkSession, folder: str, raw_folder: str) -> None:
        super().__init__(spark, folder)
        self.raw_folder = raw_folder

    def ledger(self, version: Version | None = None) -> DataFrame:
        """Return one row per landed file, with its landed_rows and malformed_rows counts."""
        return self.table.read("ledger", LEDGER_SCHEMA, version)

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Land the batch's extract files that are not already in the ledger."""
        new_files_df = deliveries.extracts(batch)
        if base.folders("ledger"):
            ledger_df = self.table.read("ledger", LEDGER_SCHEMA | BUCKET_SCHEMA, base)
            new_files_df = new_files_df.join(
                TouchedKeys.of(new_files_df, ["file_path"]).select(ledger_df),
                "file_path",
                "left_anti",
            )
        landed_df = land_files(
            new_files_df, self.raw_folder, DATABASE_SOURCE, "modified_at"
        )
        with_empty_files_df = (
            new_files_df.select("file_path")
            .join(landed_df, "file_path", "left")
            .fillna(0)
        )
        write_parquet(
            assign_buckets(with_empty_files_df, ["file_path"]), f"{folder}/ledger"
        )
        return base.next(base.appending(ledger=f"{folder}/ledger"))


class QuarantineJob(StreamJob):
    """Validates a table's stream, writing a clean layer, a quarantine layer and row counts."""

    appended_parts = ("accepted", "rejected", "counts")

    def __init__(
        self, spark: SparkSession, folder: str, source: Table, rules: Sequence[Rule]
    ) -> None:
        super().__init__(spark, folder)
        self.source = source
        self.rules = rules

    def layers(self) -> ValidationResult:
        """Return all rows accepted and rejected so far."""
        version = self.table.latest()
        return ValidationResult(
            self.table.read("accepted", self.source.staged_schema, version),
            self.table.read(
                "rejected",
                {**self.source.schema, REJECT_REASON_COLUMN: "string"},
                version,
            ),
        )

    def counts(self) -> DataFrame:
        """Return total row counts by drop date and outcome, without rescanning the data."""
        grouped_counts = self.table.read("counts", COUNT_SCHEMA).groupBy(
            "data_date", "outcome"
        )
        return grouped_counts.agg(*to_columns("sum(row_count) AS row_count"))

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Append to the clean and quarantine layers and count the rows written."""
        paths = {part: f"{folder}/{part}" for part in self.appended_parts}
        accepted_df, rejected_df = split_rejects(tag_rejects(batch, self.rules))
        written_dfs = concurrently(
            self.spark,
            [
                partial(
                    materialize, as_staged(accepted_df, self.source), paths["accepted"]
                ),
                partial(materialize, rejected_df, paths["rejected"]),
            ],
        )
        write_parquet(
            count_rows(outcomes(ValidationResult(*written_dfs))), paths["counts"]
        )
        return base.next(base.appending(**paths))


class ReturnDeduplicationJob(StreamJob):
    """Deduplicates repeated full extracts of returns, emitting each distinct record once."""

    appended_parts = ("records",)

    def records(self, version: Version | None = None) -> DataFrame:
        """Return all records emitted so far."""
        return self.table.read("records", RETURN_SCHEMA, version)

    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Append the batch's new records, deduplicating map-side before the shuffle."""
        incoming_df = (
            batch.filter(build_valid_row_filter(RETURN_RULES))
            .select(*RETURN_SCHEMA)
            .distinct()
        )
        if base.folders("records"):
            emitted_df = self.table.read("records", RETURN_SCHEMA | BUCKET_SCHEMA, base)
            incoming_df = incoming_df.subtract(
                TouchedKeys.of(incoming_df, RETURN_KEYS).select(emitted_df)
            )
        write_parquet(assign_buckets(incoming_df, RETURN_KEYS), f"{folder}/records")
        return base.next(base.appending(records=f"{folder}/records"))
