"""Warehouse storage and the atomic, audited load shared by all dimensions.

    <warehouse>/<DIMENSION>/     published versions, with their rows and rejected records
    <warehouse>/TBL_LOAD_AUDIT/  one entry per load attempt

Each load records its input row ids, so late-arriving rows for the same or an earlier date can be
distinguished from a replay. Late rows are quarantined as LATE and never change the dimension.
"""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.operators import merge
from starloom.operators.dimension import ACTIVE, Dimension
from starloom.operators.drops import filter_by_dates
from starloom.operators.prefilter import build_bloom_splitter
from starloom.operators.rules import LATE, REJECT_REASON_COLUMN, ValidationResult
from starloom.operators.skew import bounded_tasks, estimate_task_count
from starloom.session import concurrently
from starloom.sources.audit import QUARANTINED, AuditLog, Run, utc_now
from starloom.sources.parquet import create_empty_df, read_parquet, write_parquet
from starloom.sources.scratch import (
    materialize_with_metrics,
    releasing_scratch,
    temporary_folder,
)
from starloom.sources.storage import Folder
from starloom.sources.tables import Table
from starloom.sources.versions import Version, VersionedTable

log = logging.getLogger(__name__)

# Number of backlog snapshots validated per pass, which limits the size of intermediate data.
SNAPSHOTS_PER_PASS = 7

# Parts of a stored dimension. Proposals are not read again, but are tracked so they can expire.
CURRENT = "current"
HISTORY = "history"
PROPOSALS = "proposals"
REJECTED_PREFIX = "rejected on "

ID_SCHEMA = {"row_id": "bigint"}
# Version metadata stores these row id aggregates per date. A matching fingerprint means a replay.
FINGERPRINT_PREFIX = "delivered on "
FINGERPRINT_AGGREGATES = {
    "rows_delivered": "count(row_id)",
    "checksum": "coalesce(bit_xor(nvl2(row_id, xxhash64(row_id), 0)), 0)",
}

REJECT_SCHEMA = {
    "source_table": "string",
    "data_date": "date",
    REJECT_REASON_COLUMN: "string",
    "record": "string",
}


class LoadInput(NamedTuple):
    """Accepted and rejected rows. `judged` has each source row's row_id and any reject_reason."""

    accepted: DataFrame
    rejected: DataFrame | None = None
    judged: DataFrame | None = None


ValidationFn = Callable[[str], LoadInput | ValidationResult | None]
"""Prepares input in a scratch folder scoped to the load. Returns None if there is no snapshot."""

LoadFn = Callable[[], dict | None]
"""Runs one load and returns its audit entry, or None if there was nothing to load."""

TransformFn = Callable[[DataFrame], DataFrame]
"""Takes all rows of a dimension and returns the replacement rows."""

InspectionFn = Callable[[DataFrame], object]
"""Receives the full dimension as it would be published, and may raise to abort the load."""


class LoadError(RuntimeError):
    """One or more loads failed. `causes` maps each failed table's name to its error."""

    def __init__(self, causes: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{table}: {error}" for table, error in causes.items())
        )
        self.causes = causes


class StoredDimension:
    """A dimension table in the warehouse.

    A load rewrites only the current rows. Closed versions go to a separate folder that later loads
    neither read nor write, so load cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str, dimension: Dimension) -> None:
        self.dimension = dimension
        self.table = VersionedTable(spark, path)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read all rows of `version`, which defaults to the latest published version."""
        version = version or self.table.latest()
        if version.folders(HISTORY) in ([], version.folders(CURRENT)):
            return self.table.read(CURRENT, self.dimension.schema, version)
        history_df = self.table.read(HISTORY, self.dimension.schema, version)
        return self.current(version).unionByName(history_df.filter(f"NOT ({ACTIVE})"))

    def current(self, version: Version | None = None) -> DataFrame:
        """Read the active rows."""
        df = self.table.read(CURRENT, self.dimension.schema, version)
        return df.filter(ACTIVE) if self.dimension.tracked else df

    def rejected(self) -> DataFrame:
        """Read the source rows rejected by the latest load of each date."""
        parts = self.table.latest().parts
        folders = [
            path
            for part in parts
            if part.startswith(REJECTED_PREFIX)
            for path in parts[part]
        ]
        return read_parquet(self.table.spark, REJECT_SCHEMA, *folders).filter(
            "record IS NOT NULL"
        )

    def adopt(self, path: str) -> None:
        """Initialize the dimension from plain Parquet, which is read in place and must not move."""
        path = Folder(self.table.spark, path).address
        df = read_parquet(self.table.spark, self.dimension.schema, path)
        totals = df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in self._totals.items())
        ).first()
        self.table.publish(Version().next(self._in_one_folder(path), **totals.asDict()))

    def write_change(
        self, base_version: Version, change: TransformFn
    ) -> tuple[Version, dict]:
        """Apply `change` to all rows and write the result. Removed surrogate keys are never reused.

        Returns the unpublished version and audit counts, like `write_load`.
        """
        folder = self.table.new_folder()
        transformed_df = change(self.read(base_version)).select(*self.dimension.schema)
        totals = write_parquet(transformed_df, folder, **self._totals)
        totals["last_key"] = max(
            totals["last_key"], base_version.notes.get("last_key", 0)
        )
        counts = {"rows_updated": totals["rows"], "dimension_rows": totals["rows"]}
        return base_version.next(self._in_one_folder(folder), **totals), counts

    def write_load(
        self, base_version: Version, source: LoadInput, day: date
    ) -> tuple[Version, dict]:
        """Write a day's merged rows and rejects; return the unpublished version and audit counts."""
        if day < (last_load_date := max(_get_loaded_dates(base_version), default=day)):
            raise ValueError(f"{day} cannot be loaded after {last_load_date}")
        folder = self.table.new_folder()
        write_merge = partial(
            self._write_merge, base_version, source.accepted, day, folder
        )
        receipt_path = f"{folder}/receipt"
        with bounded_tasks(self.current(base_version), source.accepted):
            if source.rejected is None and source.judged is None:
                return write_merge()
            (new_version, counts), input_metrics = concurrently(
                self.table.spark,
                [write_merge, partial(self._write_receipt, source, receipt_path)],
            )
        rejected_parts = {f"{REJECTED_PREFIX}{day}": [receipt_path]}
        if source.judged is not None:
            checksum = input_metrics.pop("checksum")
            new_version = _with_fingerprint(
                new_version, day, input_metrics["rows_delivered"], checksum
            )
        return (
            replace(new_version, parts=new_version.parts | rejected_parts),
            counts | input_metrics,
        )

    def write_late(
        self, base_version: Version, rows: DataFrame, table: Table, day: date
    ) -> tuple[Version, dict] | None:
        """Quarantine previously unseen rows for a past date. Returns None if there are none."""
        rejected_part = f"{REJECTED_PREFIX}{day}"
        receipt_path = f"{self.table.new_folder()}/receipt"
        seen_ids_df = self.table.read(rejected_part, ID_SCHEMA, base_version)
        with bounded_tasks(seen_ids_df, rows):
            if estimate_task_count(seen_ids_df) > 1:
                seen_ids_df, _ = build_bloom_splitter(
                    rows.selectExpr("bigint(row_id)"), "row_id"
                )(seen_ids_df)
            unseen_df = rows.join(seen_ids_df, "row_id", "left_anti").withColumn(
                REJECT_REASON_COLUMN, lit(LATE)
            )
            late_df, late_metrics = materialize_with_metrics(unseen_df, size="count(*)")
        if not late_metrics["size"]:
            return None
        counts = self._write_receipt(
            LoadInput(late_df.limit(0), to_quarantine_records(late_df, table), late_df),
            receipt_path,
        )
        row_count, checksum = _get_fingerprint(base_version, day) or (0, 0)
        new_version = base_version.next(
            base_version.appending(**{rejected_part: receipt_path})
        )
        new_version = _with_fingerprint(
            new_version,
            day,
            row_count + late_metrics["size"],
            checksum ^ counts.pop("checksum"),
        )
        return new_version, counts | {
            "status": QUARANTINED,
            "dimension_rows": base_version.notes.get("rows", 0),
        }

    def _write_receipt(self, source: LoadInput, path: str) -> dict:
        """Write the rejects, plus the input row ids as separate rows, and return the metrics."""
        receipt_df = create_empty_df(self.table.spark, REJECT_SCHEMA)
        metric_exprs = {"rows_rejected": "count(record)"}
        if source.rejected is not None:
            receipt_df = receipt_df.unionByName(
                source.rejected, allowMissingColumns=True
            )
        if source.judged is not None:
            ids_df = source.judged.selectExpr(
                "row_id", f"{REJECT_REASON_COLUMN} IS NULL AS is_loaded"
            )
            receipt_df = receipt_df.unionByName(ids_df, allowMissingColumns=True)
            metric_exprs |= FINGERPRINT_AGGREGATES | {
                "rows_loaded": "count_if(is_loaded)"
            }
        return write_parquet(receipt_df, path, **metric_exprs)

    def _write_merge(
        self, base_version: Version, source_df: DataFrame, day: date, folder: str
    ) -> tuple[Version, dict]:
        dimension = self.dimension
        last_key = base_version.notes.get("last_key", 0)
        action_counts = write_parquet(
            merge.match(
                self.current(base_version), dimension.project(source_df), dimension, day
            ),
            f"{folder}/matched",
            partition_by=[merge.ACTION],
            **{
                action: f"count_if({merge.ACTION} = '{action}')"
                for action in merge.ACTIONS
            },
        )

        def get_partition_paths(*actions: str) -> list[str]:
            return [
                f"{folder}/matched/{merge.ACTION}={action}"
                for action in actions
                if action_counts[action]
            ]

        current_paths = get_partition_paths("NONE", "UPDATE")
        inserted_count = 0
        if action_counts["INSERT"]:
            proposed_df, updated_df = (
                read_parquet(
                    self.table.spark, dimension.schema, *get_partition_paths(action)
                )
                for action in ("INSERT", "UPDATE")
            )
            inserts_df = merge.build_insert_rows(
                proposed_df, updated_df, dimension, day, last_key
            )
            inserted_count = write_parquet(
                inserts_df, f"{folder}/inserted", rows="count(*)"
            )["rows"]
            current_paths.append(f"{folder}/inserted")
        new_version = base_version.next(
            {
                CURRENT: current_paths,
                HISTORY: base_version.folders(HISTORY) + get_partition_paths("CLOSE"),
                PROPOSALS: get_partition_paths("INSERT"),
            },
            rows=base_version.notes.get("rows", 0) + inserted_count,
            last_key=last_key + inserted_count,
            loaded_days=sorted(
                {*base_version.notes.get("loaded_days", []), day.isoformat()}
            ),
        )
        return new_version, {
            "rows_inserted": inserted_count,
            "rows_updated": action_counts["UPDATE"] + action_counts["CLOSE"],
            "dimension_rows": new_version.notes["rows"],
        }

    @property
    def _totals(self) -> dict[str, str]:
        return {
            "rows": "count(*)",
            "last_key": f"coalesce(max({self.dimension.surrogate_key}), 0)",
        }

    def _in_one_folder(self, path: str) -> dict[str, list[str]]:
        return {CURRENT: [path], HISTORY: [path] if self.dimension.tracked else []}


class Warehouse:
    """The dimensions, quarantine and audit log stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.audit = AuditLog(spark, f"{folder}/TBL_LOAD_AUDIT")

    def stored(self, dimension: Dimension) -> StoredDimension:
        """Return a dimension's table, which is empty until its first load."""
        return StoredDimension(self.spark, f"{self.folder}/{dimension.name}", dimension)

    def waiting_days(self, dimension: Dimension, dates: Iterable[date]) -> list[date]:
        """Return the `dates` after the dimension's last load date, in ascending order."""
        last_load_date = max(
            _get_loaded_dates(self._resume(self.stored(dimension))), default=None
        )
        return sorted(
            day for day in set(dates) if last_load_date is None or day > last_load_date
        )

    def sort_arrivals(
        self,
        dimension: Dimension,
        rows: DataFrame,
        table: Table,
        job_name: str,
        run_id: str,
    ) -> list[date]:
        """Quarantine and log a table's late-arriving rows, and return the dates pending load.

        Previously received rows are skipped, so replays are idempotent.
        """
        stored_dim = self.stored(dimension)
        snapshot_stats = (
            rows.groupBy("data_date")
            .agg(*to_columns(*FINGERPRINT_AGGREGATES.values()))
            .collect()
        )
        fingerprints = {day: fingerprint for day, *fingerprint in snapshot_stats if day}
        pending_dates = self.waiting_days(dimension, fingerprints)
        base_version = stored_dim.table.latest()
        for day in sorted(fingerprints.keys() - pending_dates):
            stored_fingerprint = _get_fingerprint(base_version, day)
            # Late rows cannot be detected for a date that was loaded without row ids.
            if stored_fingerprint != fingerprints[day] and (
                stored_fingerprint or day not in _get_loaded_dates(base_version)
            ):
                write_fn = partial(
                    stored_dim.write_late,
                    rows=filter_by_dates(rows, day),
                    table=table,
                    day=day,
                )
                self._publish(stored_dim, Run(job_name, day, run_id), write_fn)
        return pending_dates

    def rewrite(self, dimension: Dimension, run: Run, change: TransformFn) -> dict:
        """Apply `change` to all rows, publish the result as the next version and log it."""
        stored_dim = self.stored(dimension)
        return self._publish(
            stored_dim, run, partial(stored_dim.write_change, change=change)
        )

    def load(
        self,
        dimension: Dimension,
        run: Run,
        validate_fn: ValidationFn,
        retries: int = 0,
        retry_seconds: float = 0,
        before_publish: InspectionFn | None = None,
    ) -> dict | None:
        """Merge one day's snapshot into a dimension, log the load and return the audit entry.

        Failed attempts are logged and change nothing. Raises LoadError if the final attempt fails.
        """
        for _ in range(retries):
            try:
                return self._attempt(
                    self.stored(dimension), run, validate_fn, before_publish
                )
            except LoadError:
                time.sleep(retry_seconds)
                run = replace(run, attempt=run.attempt + 1)
        return self._attempt(self.stored(dimension), run, validate_fn, before_publish)

    def load_backlog(
        self,
        dimension: Dimension,
        runs: Sequence[Run],
        validate_fn: Callable[[list[date], str], LoadInput],
    ) -> list[dict]:
        """Validate the snapshots for `runs` in batches and merge them sequentially."""
        audit_entries = []
        for start in range(0, len(runs), SNAPSHOTS_PER_PASS):
            batch_runs = runs[start : start + SNAPSHOTS_PER_PASS]
            with releasing_scratch(self.spark) as scratch_folder:
                with self.audit.logging_failure(batch_runs[0], dimension.name):
                    batch_input = validate_fn(
                        [run.load_date for run in batch_runs], scratch_folder
                    )
                for run in batch_runs:
                    snapshot = LoadInput(
                        *(filter_by_dates(df, run.load_date) for df in batch_input)
                    )
                    audit_entries.append(
                        self.load(
                            dimension,
                            run,
                            lambda _scratch_folder, snapshot=snapshot: snapshot,
                        )
                    )
        return audit_entries

    def load_independently(self, load_fns: Iterable[LoadFn]) -> list[dict]:
        """Run loads concurrently to completion, then raise one LoadError listing any failures."""
        causes: dict[str, Exception] = {}

        def try_load(load_fn: LoadFn) -> dict | None:
            try:
                return load_fn()
            except LoadError as error:
                causes.update(error.causes)
                return None

        audit_entries = concurrently(
            self.spark, [partial(try_load, load_fn) for load_fn in load_fns]
        )
        if causes:
            raise LoadError(causes) from next(iter(causes.values()))
        return [entry for entry in audit_entries if entry]

    def _attempt(
        self,
        stored_dim: StoredDimension,
        run: Run,
        validate_fn: ValidationFn,
        before_publish: InspectionFn | None,
    ) -> dict | None:
        def validate_and_write(base_version: Version) -> tuple[Version, dict] | None:
            with temporary_folder(self.spark) as scratch_folder:
                if source := validate_fn(scratch_folder):
                    return stored_dim.write_load(
                        base_version, LoadInput(*source), run.load_date
                    )
            log.warning(
                "%s has no drop for %s", stored_dim.dimension.name, run.load_date
            )
            return None

        return self._publish(stored_dim, run, validate_and_write, before_publish)

    def _publish(
        self,
        stored_dim: StoredDimension,
        run: Run,
        write_fn: Callable[[Version], tuple[Version, dict] | None],
        before_publish: InspectionFn | None = None,
    ) -> dict | None:
        """Call `write_fn` on the latest version, publish any result and log the outcome."""
        table_name = stored_dim.dimension.name
        start_time = utc_now()
        base_version = None
        try:
            base_version = self._resume(stored_dim)
            with releasing_scratch(self.spark):
                write_result = write_fn(base_version)
            if write_result is None:
                return None
            new_version, counts = write_result
            if before_publish:
                before_publish(stored_dim.read(new_version))
            audit_entry = run.entry(table_name, start_time, **counts)
            stored_dim.table.publish(new_version.noting(audit=audit_entry))
        except Exception as error:
            row_count = base_version.notes.get("rows", 0) if base_version else None
            self.audit.append(
                run.entry(table_name, start_time, error, dimension_rows=row_count)
            )
            raise LoadError({table_name: error}) from error
        self.audit.append(audit_entry)
        return audit_entry

    def _resume(self, stored_dim: StoredDimension) -> Version:
        """Return the latest version and log its load, in case it crashed right after publishing."""
        version = stored_dim.table.latest()
        if "audit" in version.notes:
            self.audit.append(version.notes["audit"])
        return version


def to_quarantine_records(tagged_df: DataFrame, table: Table) -> DataFrame:
    """Convert rejected rows to the quarantine schema, which stores rows of any table as JSON."""
    return tagged_df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL").selectExpr(
        f"{literal(table.name)} AS source_table",
        "data_date",
        REJECT_REASON_COLUMN,
        f"to_json(struct({join_with_commas(table.schema)})) AS record",
    )


def _get_loaded_dates(version: Version) -> list[date]:
    return [date.fromisoformat(day) for day in version.notes.get("loaded_days", [])]


def _get_fingerprint(version: Version, day: date) -> list[int] | None:
    return version.notes.get(f"{FINGERPRINT_PREFIX}{day}")


def _with_fingerprint(
    version: Version, day: date, row_count: int, checksum: int
) -> Version:
    return version.noting(**{f"{FINGERPRINT_PREFIX}{day}": [row_count, checksum]})
