"""Load the lookup dimensions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model.dimensions import LOOKUPS, Lookup
from starloom.operators.drops import filter_by_dates
from starloom.operators.rules import (
    require_unique_keys,
    split_rejects,
    tag_rejects,
    tag_duplicates,
)
from starloom.plans.warehouse import LoadInput, Warehouse, to_quarantine_records
from starloom.sources.audit import Run, new_run_id
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

LOOKUP_JOB = "Lookup Load Ad-HOC"


def refresh_lookups(
    spark: SparkSession,
    staging_folder: str,
    warehouse_folder: str,
    load_date: date,
    run_id: str | None = None,
    strict: bool = False,
    lookups: Sequence[Lookup] = LOOKUPS,
) -> list[dict]:
    """Upsert the `load_date` snapshot into each lookup that has one and return the audit entries.

    Lookups load concurrently. A failure does not stop the others; LoadError is raised at the end.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run = Run(LOOKUP_JOB, load_date, run_id or new_run_id())

    def refresh_lookup(lookup: Lookup) -> dict | None:
        def validate_snapshot(_scratch_folder: str) -> LoadInput | None:
            snapshot_df = filter_by_dates(
                read_lookup_rows(spark, staging_folder, lookup), load_date
            )
            return (
                None
                if snapshot_df.isEmpty()
                else validate_lookup(snapshot_df, lookup, strict)
            )

        return warehouse.load(lookup.dimension, run, validate_snapshot)

    return warehouse.load_independently(
        [partial(refresh_lookup, lookup) for lookup in lookups]
    )


def catch_up_lookup(
    warehouse: Warehouse,
    staging_folder: str,
    lookup: Lookup,
    until: date = date.max,
    run_id: str | None = None,
) -> list[dict]:
    """Load a lookup's pending snapshots in date order, up to and including `until`.

    Late-arriving rows are quarantined as LATE. Returns the audit entry of each load.
    """
    source_df = read_lookup_rows(warehouse.spark, staging_folder, lookup)
    run_id = run_id or new_run_id()
    pending_dates = warehouse.sort_arrivals(
        lookup.dimension, source_df, lookup.table, LOOKUP_JOB, run_id
    )
    runs = [Run(LOOKUP_JOB, day, run_id) for day in pending_dates if day <= until]
    return warehouse.load_backlog(
        lookup.dimension,
        runs,
        lambda dates, _scratch_folder: validate_lookup(
            filter_by_dates(source_df, *dates), lookup
        ),
    )


def read_lookup_rows(
    spark: SparkSession, staging_folder: str, lookup: Lookup
) -> DataFrame:
    """Read a lookup's source rows across all snapshots."""
    return read_table(spark, staging_folder, lookup.table).filter(lookup.where)


def validate_lookup(
    snapshot_df: DataFrame, lookup: Lookup, strict: bool = False
) -> LoadInput:
    """Reject null keys, overlong text and duplicates, keeping the last row per key and snapshot.

    With `strict`, no rows are rejected: a null or duplicate key raises BadKeysError instead.
    """
    keys = lookup.dimension.source_keys
    rules = lookup.dimension.source_rules
    if strict:
        require_unique_keys(snapshot_df, keys)
        return LoadInput(snapshot_df, judged=tag_rejects(snapshot_df, []))
    tagged_df = materialize(
        tag_duplicates(tag_rejects(snapshot_df, rules), ["data_date", *keys])
    )
    return LoadInput(
        split_rejects(tagged_df).accepted,
        to_quarantine_records(tagged_df, lookup.table),
        tagged_df,
    )
