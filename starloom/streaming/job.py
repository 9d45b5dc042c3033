"""Base class for streaming jobs that commit each micro-batch exactly once."""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.parquet import write_parquet
from starloom.sources.scratch import releasing_scratch
from starloom.sources.versions import Version, VersionedTable
from starloom.streaming.buckets import BUCKET_COLUMN, cluster_by_bucket

FOLDERS_PER_MERGE = 8


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in `folder`.

    The batch id is committed atomically with the batch's output. A batch that Spark replays after
    a restart is therefore either skipped or reprocessed from the previous version.
    """

    # Parts to which every batch appends a folder. Same-named folders are compacted as they accumulate.
    appended_parts: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, folder)

    @abstractmethod
    def write_batch(self, batch: DataFrame, base: Version, folder: str) -> Version:
        """Apply a batch to version `base`, writing under `folder`, and return the next version."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write and commit one batch, skipping it if it is already committed."""
        base = self.table.latest()
        if batch_id > base.notes.get("batch_id", -1):
            with releasing_scratch(self.spark):
                next_version = self.write_batch(batch, base, self.table.new_folder())
            compacted_parts = {
                part: self._compacted(next_version.folders(part))
                for part in self.appended_parts
            }
            compacted_version = replace(
                next_version, parts=next_version.parts | compacted_parts
            )
            self.table.publish(compacted_version.noting(batch_id=batch_id))

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger such as processingTime='1 minute'."""
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.table.path}/checkpoint")

    def run(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _compacted(self, folders: list[str]) -> list[str]:
        """Run tiered compaction, merging the folders of a full level into one at the next level.

        This keeps both the folder count and write amplification logarithmic.
        """
        compaction_groups = defaultdict(list)
        for path in folders:
            level, name = re.search(r"(?:/merged-([0-9]+))?/([^/]*)$", path).groups("0")
            compaction_groups[int(level), name].append(path)
        for (level, name), paths in compaction_groups.items():
            if len(paths) >= FOLDERS_PER_MERGE:
                merged_path = f"{self.table.new_folder()}/merged-{level + 1}/{name}"
                df = self.spark.read.parquet(*paths)
                write_parquet(
                    cluster_by_bucket(df) if BUCKET_COLUMN in df.columns else df,
                    merged_path,
                )
                return self._compacted(
                    [*(path for path in folders if path not in paths), merged_path]
                )
        return folders
