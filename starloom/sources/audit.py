"""Append-only audit log for loads.

Each entry is a separate JSON file, so concurrent loads cannot conflict, entries are never
rewritten, and a failure can be logged even when no executors are available.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import to_ddl
from starloom.sources.parquet import create_empty_df
from starloom.sources.storage import Folder

SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Status of an entry that loaded nothing but quarantined late-arriving rows.
QUARANTINED = "QUARANTINED"

AUDIT_SCHEMA = {
    "audit_id": "string",
    "run_id": "string",
    "pipeline_name": "string",
    "job_name": "string",
    "table_name": "string",
    "load_date": "date",
    "attempt": "int",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "status": "string",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_rejected": "bigint",
    "rows_delivered": "bigint",
    "rows_loaded": "bigint",
    "dimension_rows": "bigint",
    "error_message": "string",
}


def new_run_id() -> str:
    """Generate a run ID for callers that do not supply one."""
    return str(uuid.uuid4())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One execution of a job for one load date. `pipeline_name` is the calling workflow."""

    job_name: str
    load_date: date
    run_id: str = field(default_factory=new_run_id)
    pipeline_name: str | None = None
    attempt: int = 1

    def entry(
        self,
        table_name: str,
        start_time: datetime,
        error: BaseException | None = None,
        **counts: int | None,
    ) -> dict:
        """Build a table's audit entry with end_time set to now, marked FAILED if `error` is given."""
        return {
            "audit_id": uuid.uuid4().hex,
            "run_id": self.run_id,
            "pipeline_name": self.pipeline_name or self.job_name,
            "job_name": self.job_name,
            "table_name": table_name,
            "load_date": self.load_date.isoformat(),
            "attempt": self.attempt,
            "start_time": start_time.isoformat(),
            "end_time": utc_now().isoformat(),
            "status": FAILED if error else SUCCESS,
            "rows_inserted": 0,
            "rows_updated": 0,
            "rows_rejected": 0,
            "error_message": f"{type(error).__name__}: {error}" if error else None,
            **counts,
        }


class AuditLog:
    """An audit log stored as a folder of JSON files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, entry: dict) -> None:
        """Append an entry unless it has already been logged."""
        file_name = f"{entry['load_date']}-{entry['audit_id']}.json"
        if not self._folder.has(file_name):
            self._folder.create(file_name, json.dumps(entry) + "\n")

    @contextmanager
    def logging_failure(self, run: Run, table_name: str) -> Iterator[None]:
        """Log any exception raised by the block as a FAILED entry, then re-raise it."""
        start_time = utc_now()
        try:
            yield
        except Exception as error:
            self.append(run.entry(table_name, start_time, error))
            raise

    def read(self) -> DataFrame:
        """Read all audit entries."""
        if not self._folder.last("*.json"):
            return create_empty_df(self._spark, AUDIT_SCHEMA)
        return self._spark.read.schema(to_ddl(AUDIT_SCHEMA)).json(self._folder.path)
