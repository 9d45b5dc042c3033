"""Tests that streams match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.model import tables
from starloom.model.dimensions import DIM_ORDER, RETAILER_LOOKUP
from starloom.model.rules import LINE_RULES
from starloom.plans.landing import read_landed_records
from starloom.plans.orders import get_line_load_counts
from starloom.plans.warehouse import Warehouse
from starloom.queries import streams, streams_sql, validation_sql
from starloom.queries.orders import create_scratch_warehouse
from starloom.sources.tables import read_table_stream
from starloom.sources.versions import VersionedTable
from starloom.streaming import job, state
from starloom.streaming.dimensions import LookupUpsertJob, start_order_loads
from starloom.streaming.ingest import QuarantineJob, ReturnDeduplicationJob
from starloom.streaming.lines import MonthlyRevenueJob
from tests.plain_csv import read_delivered_extracts
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    make_arrow_table,
    assert_matches_sql,
    bag,
    make_df,
    header,
    line,
    read_table_rows,
    write_tables,
)


def shuffled(rows):
    indices = random.Random(11).sample(range(len(rows)), len(rows))
    return [rows.take(indices[start::3]) for start in range(3)]


def split_by_dates(*date_groups):
    return lambda rows: [
        rows.filter(pc.field("data_date").isin(dates)) for dates in date_groups
    ]


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Return a function that runs a stream and injects a failure just before or after its first publish."""
    original_publish = VersionedTable.publish

    def run_with_failure(run_stream, after_publishing):
        def failing_publish(table, version):
            if after_publishing:
                original_publish(table, version)
            raise InterruptedError("stopped")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "publish", failing_publish)
            run_stream()

    return run_with_failure


@pytest.fixture
def deliveries(dirty_tables, tmp_path):
    """Return a generator function that writes one batch of each table to the `in` folder per step."""

    def write_batches(sources, split):
        batches_by_table = {
            t: split(pq.read_table(Path(dirty_tables, t.file_name))) for t in sources
        }
        for step in range(3):
            for table in sources:
                folder = tmp_path / "in" / table.file_name
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    batches_by_table[table][step], folder / f"{step}.parquet"
                )
            yield step

    return write_batches


@pytest.fixture
def replay(spark, deliveries, stop_at_publish, tmp_path, monkeypatch):
    """Return a function that streams three input batches and records the result after each.

    The last two fail once and restart. The second is treated as small, so only its keys are recomputed.
    """

    def run_batches(query, *sources, split=shuffled):
        def run_stream():
            return query(spark, f"{tmp_path}/in", f"{tmp_path}/out")

        results = []
        for step in deliveries(sources, split):
            monkeypatch.setattr(state, "MAX_RECENT_SHARE", 100 if step == 1 else 0)
            if step:
                stop_at_publish(run_stream, after_publishing=step == 2)
            results.append(run_stream())
        return results

    return run_batches


def test_small_batches_do_not_rewrite_compacted_state(spark, tmp_path, monkeypatch):
    totals = state.KeyedState({"k": "int", "n": "bigint"}, ["k"])
    table = VersionedTable(spark, str(tmp_path))

    def increment_counts(keys, recent_share):
        monkeypatch.setattr(state, "MAX_RECENT_SHARE", recent_share)
        base_version = table.latest()
        batch_df = make_df(spark, totals.schema, [(key, 1) for key in keys])
        update = state.StateUpdate(totals, table, base_version, batch_df)
        summed_df = update.stored.union(batch_df).groupBy("k").sum("n").toDF("k", "n")
        table.publish(base_version.next(update.write(summed_df, table.new_folder())))
        return table.latest().folders(state.SETTLED)

    compacted_folders = increment_counts([1, 2, 3], recent_share=0)
    assert (
        increment_counts([1, 4], recent_share=100)
        == increment_counts([1, 2], recent_share=100)
        == compacted_folders
    )
    assert dict(totals.read(table).collect()) == {1: 3, 2: 2, 3: 1, 4: 1}
    assert increment_counts([3], recent_share=0) != compacted_folders
    assert not table.latest().folders(state.RECENT)
    assert sorted(totals.read(table).collect()) == [(1, 3), (2, 2), (3, 2), (4, 1)]


def test_quarantine_matches_batch_result(spark, replay, dirty_tables, tmp_path):
    counts_df = replay(streams.stream_line_quarantine, tables.ORDER_DETAILS)[-1]
    assert_matches_sql(counts_df, dirty_tables, streams_sql.STREAM_LINE_QUARANTINE)
    layers = QuarantineJob(
        spark, f"{tmp_path}/out", tables.ORDER_DETAILS, LINE_RULES
    ).layers()
    assert_matches_sql(
        layers.rejected, dirty_tables, validation_sql.ORDER_DETAILS_QUARANTINE
    )
    combined_df = layers.accepted.union(layers.rejected.drop("reject_reason"))
    assert_matches_sql(combined_df, dirty_tables, "FROM order_details")


def test_return_feed_is_append_only(replay, dirty_tables):
    snapshots = replay(streams.stream_return_dedupe, tables.RETURNED_ITEM)
    assert bag(snapshots[0]) < bag(snapshots[1]) < bag(snapshots[2])
    assert_matches_sql(snapshots[2], dirty_tables, streams_sql.STREAM_RETURN_DEDUPE)


def test_retailer_upsert_preserves_surrogate_keys(
    spark, replay, dirty_tables, tmp_path
):
    snapshots = replay(streams.stream_retailer_upsert, tables.RETAILER)
    keys = [
        set(df.select("retailer_key", "retailer_site_code").collect())
        for df in snapshots
    ]
    assert keys[0] <= keys[1] <= keys[2]
    assert sorted(key for key, _ in keys[2]) == list(range(1, len(keys[2]) + 1))
    expected_sql = (
        f"SELECT * EXCLUDE (retailer_key) FROM ({streams_sql.STREAM_RETAILER_UPSERT})"
    )
    assert_matches_sql(snapshots[2].drop("retailer_key"), dirty_tables, expected_sql)
    rejected_df = LookupUpsertJob(spark, f"{tmp_path}/out", RETAILER_LOOKUP).rejected()
    assert rejected_df.count() == sum(
        row["retailer_site_code"] is None or len(row["retailer_name"] or "") > 50
        for row in read_table_rows(dirty_tables, tables.RETAILER)
    )


@pytest.mark.parametrize(
    "split", [shuffled, split_by_dates([DAY1, DAY2], [DAY4], [DAY3])]
)
def test_line_history_matches_batch_result(replay, dirty_tables, split):
    history_df = replay(streams.stream_line_history, tables.ORDER_DETAILS, split=split)[
        -1
    ]
    assert_matches_sql(history_df, dirty_tables, streams_sql.STREAM_LINE_HISTORY)


def test_line_header_join_matches_batch_result(replay, dirty_tables):
    joined_df = replay(
        streams.stream_lines_with_headers, tables.ORDER_DETAILS, tables.ORDER_HEADER
    )[-1]
    assert_matches_sql(joined_df, dirty_tables, streams_sql.STREAM_LINES_WITH_HEADERS)


def test_monthly_revenue_matches_batch_result(replay, dirty_tables):
    report_df = replay(streams.stream_monthly_revenue, tables.ORDER_DETAILS)[-1]
    assert_matches_sql(report_df, dirty_tables, streams_sql.STREAM_MONTHLY_REVENUE)


def test_redelivered_files_land_exactly_once(spark, replay, dirty_tables, tmp_path):
    def split_with_overlap(files):
        return [files.slice(12), files.slice(8), files]

    ledger_df = replay(
        streams.stream_file_landing, tables.LANDING_FILES, split=split_with_overlap
    )[-1]
    expected_counts, expected_records = [], []
    for file, columns, records in read_delivered_extracts(dirty_tables):
        valid_records = [
            (file["file_path"], record)
            for record in records
            if len(record) == len(columns)
        ]
        expected_counts.append(
            (file["file_path"], len(valid_records), len(records) - len(valid_records))
        )
        expected_records += valid_records
    assert bag(ledger_df) == bag(expected_counts)
    landed_df = read_landed_records(spark, f"{tmp_path}/out")
    assert bag(landed_df.select("file_path", "field_values")) == bag(expected_records)


def test_order_loads_succeed_once_per_day_across_restarts(
    spark, deliveries, stop_at_publish, dirty_tables, tmp_path
):
    warehouse = create_scratch_warehouse(spark, dirty_tables)

    def run_stream():
        lines_df = read_table_stream(spark, f"{tmp_path}/in", tables.ORDER_DETAILS)
        start_order_loads(
            lines_df, dirty_tables, warehouse, availableNow=True
        ).awaitTermination()

    for step in deliveries(
        [tables.ORDER_DETAILS], split_by_dates([DAY1], [DAY2, DAY3], [DAY4])
    ):
        if step:
            stop_at_publish(run_stream, after_publishing=step == 1)
        run_stream()
    dimension_df = warehouse.stored(DIM_ORDER).read()
    assert_matches_sql(
        dimension_df, dirty_tables, streams_sql.STREAM_ORDER_DIMENSION_LOAD
    )
    successful_loads_df = (
        warehouse.audit.read().filter("status = 'SUCCESS'").select("load_date")
    )
    assert sorted(successful_loads_df.collect()) == [(DAY1,), (DAY2,), (DAY3,), (DAY4,)]


def test_order_stream_bootstraps_from_history_and_quarantines_late_lines(
    spark, tmp_path
):
    existing_row = {"order_key": 7, "order_detail_code": 9, "order_number": 9}
    source_dir = write_tables(
        tmp_path / "in", dim_order=[existing_row], order_header=[header(1)]
    )
    lines_dir = Path(source_dir, tables.ORDER_DETAILS.label)
    lines_dir.mkdir()
    for row_id in (1, 2):
        batch = make_arrow_table(tables.ORDER_DETAILS.schema, [line(row_id, row_id)])
        pq.write_table(batch, lines_dir / f"{row_id}.parquet")
        dimension_df = streams.stream_order_dimension_load(
            spark, source_dir, f"{tmp_path}/out"
        )
        assert bag(dimension_df.select("order_key", "order_detail_code")) == bag(
            [(7, 9), (8, 1)]
        )
    assert get_line_load_counts(Warehouse(spark, f"{tmp_path}/out")).collect() == [
        (DAY1, 1, 1, 0, 1, 0)
    ]


def test_appended_folders_are_compacted_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "FOLDERS_PER_MERGE", 2)
    dedupe_job = ReturnDeduplicationJob(spark, str(tmp_path))
    folder_counts = []
    for batch_id in range(5):
        returns = [
            {"return_code": code, "order_detail_code": 1} for code in (0, batch_id)
        ]
        dedupe_job.apply(make_df(spark, tables.RETURNED_ITEM.schema, returns), batch_id)
        folder_counts.append(len(dedupe_job.table.latest().folders("records")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert sorted(row.return_code for row in dedupe_job.records().collect()) == list(
        range(5)
    )


@pytest.mark.parametrize("kind", [ReturnDeduplicationJob, MonthlyRevenueJob])
def test_small_batch_avoids_full_state_scan(spark, tmp_path, monkeypatch, kind):
    def make_batch(row_count, quantity):
        values = {
            "quantity": quantity,
            "row_id": quantity,
            "order_detail_code": "xxhash64(id)",
        }
        return spark.range(row_count).selectExpr(
            *(
                f"CAST({values.get(name, repr(str(DAY1)) if sql_type == 'date' else 1)} AS {sql_type}) {name}"
                for name, sql_type in (
                    tables.RETURNED_ITEM.schema | tables.ORDER_DETAILS.schema
                ).items()
            )
        )

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    streaming_job = kind(spark, str(tmp_path))
    streaming_job.apply(make_batch(1_000_000, quantity=1), 0)
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    bytes_read_before = get_bytes_read()
    monkeypatch.setattr(state, "MAX_RECENT_SHARE", 100)
    streaming_job.apply(make_batch(1, quantity=3), 1)
    assert 0 < get_bytes_read() - bytes_read_before < stored_bytes / 5
    if kind is MonthlyRevenueJob:
        assert streaming_job.report().first()[1:3] == (1_000_000, 1_000_002)
