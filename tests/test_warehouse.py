"""Tests for warehouse loads: publishing, audit logging, failure handling and recovery."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from starloom.model import dimensions, tables
from starloom.model.dimensions import (
    DIM_ORDER,
    DIM_PRODUCT,
    DIM_RETAILER,
    RETAILER_LOOKUP,
)
from starloom.model.orders import OrderTables
from starloom.operators.rules import ValidationResult
from starloom.plans import daily, products
from starloom.plans.daily import run_daily_load, run_full_daily_pipeline
from starloom.plans.lookups import catch_up_lookup, refresh_lookups
from starloom.plans.orders import (
    catch_up_orders,
    compact_orders,
    get_line_load_counts,
    load_orders,
)
from starloom.plans.warehouse import LoadError, Warehouse
from starloom.sources.audit import AuditLog, Run
from starloom.sources.scratch import scratch_root
from starloom.sources.versions import VersionedTable
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    bag,
    make_df,
    header,
    line,
    make_product,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Stage an order line whose quantity changes over three days, plus product and lookup rows."""
    days = (DAY1, DAY2, DAY3)
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        order_details=[line(day.day, 1, day, quantity=day.day) for day in days],
        order_header=[header(day.day, day) for day in days],
        product_master=[make_product(1, 1), make_product(2, 2, discontinued_date=None)],
        retailer_lookup=[
            (1, 7, "Shop", 1, DAY1),
            (2, 7, "Shop", 2, DAY2),
            (3, 7, "Shop", 3, DAY2),
            (4, 7, "x" * 51, 4, DAY2),
            (5, None, "Nobody", 5, DAY2),
        ],
        code_lookup=[(1, "COUNTRY", 1, "Land", "L", DAY2)],
    )


def read_audit_log(warehouse, *columns):
    return (
        warehouse.audit.read()
        .orderBy("table_name", "start_time")
        .select(*columns)
        .collect()
    )


def fail(*_arguments):
    raise OSError("disk full")


def test_rerun_does_not_duplicate_quarantined_rows(spark, staged, warehouse):
    for _ in range(2):
        refresh_lookups(
            spark, staged, warehouse.folder, DAY2, "run-1", lookups=[RETAILER_LOOKUP]
        )
    row_id_expr = "get_json_object(record, '$.row_id')"
    rejected_df = (
        warehouse.stored(DIM_RETAILER)
        .rejected()
        .selectExpr(row_id_expr, "reject_reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("2", "SUPERSEDED"),
        ("4", "RETAILER_NAME is longer than 50"),
        ("5", "PK RETAILER_SITE_CODE is NULL"),
    ]
    entries = read_audit_log(
        warehouse, "run_id", "rows_inserted", "rows_updated", "rows_rejected"
    )
    assert entries == [("run-1", 1, 0, 3), ("run-1", 0, 1, 3)]
    assert all(
        start < end
        for start, end in read_audit_log(warehouse, "start_time", "end_time")
    )


def test_strict_failure_leaves_table_unchanged_while_other_lookups_load(
    spark, staged, warehouse
):
    refresh_lookups(spark, staged, warehouse.folder, DAY1, strict=True)
    rows_before = warehouse.stored(DIM_RETAILER).read().collect()
    with pytest.raises(LoadError) as exc_info:
        refresh_lookups(spark, staged, warehouse.folder, DAY2, strict=True)
    assert list(exc_info.value.causes) == [DIM_RETAILER.name]
    assert warehouse.stored(DIM_RETAILER).read().collect() == rows_before
    assert read_audit_log(warehouse, "table_name", "status", "dimension_rows") == [
        ("TBL_DIM_COUNTRY_LKP", "SUCCESS", 1),
        ("TBL_DIM_RETAILER_LKP", "SUCCESS", 1),
        ("TBL_DIM_RETAILER_LKP", "FAILED", 1),
    ]


def test_code_list_lookup_supports_custom_source_table(staged, warehouse):
    lookup = dimensions.build_code_list_lookup(
        tables.RETAILER, "SITES", code="retailer_site_code", text="retailer_name"
    )
    catch_up_lookup(warehouse, staged, lookup)
    assert warehouse.stored(lookup.dimension).read().collect() == [
        (1, 7, "x" * 51, "INTERNAL DB", DAY1, DAY2)
    ]


def test_order_load_records_reject_reason_for_every_excluded_row(
    spark, tmp_path, warehouse
):
    staging_dir = write_tables(
        tmp_path / "staged",
        order_details=[
            line(1, 1),
            line(2, 1),
            line(3, 1, quantity=0),
            line(4, 2, order_number=9),
        ],
        order_header=[
            header(1),
            header(2),
            header(3, order_number=9, order_date="soon"),
        ],
        warehouse_lookup=[{"row_id": 1, "data_date": DAY1}],
    )
    assert load_orders(warehouse, staging_dir, Run("test", DAY1))["rows_inserted"] == 1
    rejected_df = (
        warehouse.stored(DIM_ORDER).rejected().select("source_table", "reject_reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("order_details", "NO ACCEPTED HEADER"),
        ("order_details", "QUANTITY is NULL/<=0"),
        ("order_details", "SUPERSEDED"),
        ("order_header", "DATE ORDER_DATE invalid/NULL"),
        ("order_header", "SUPERSEDED"),
        ("warehouse_lookup", "PK BRANCH_CODE is NULL"),
    ]
    assert not list(Path(scratch_root(spark)).glob("temporary-*"))


def test_catch_up_resumes_after_audit_and_publish_failures(
    spark, staged, warehouse, monkeypatch
):
    order_tables = OrderTables.read(spark, staged)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AuditLog, "append", fail)
        catch_up_orders(warehouse, order_tables)
    with monkeypatch.context() as patch, pytest.raises(LoadError):
        patch.setattr(VersionedTable, "publish", fail)
        catch_up_orders(warehouse, order_tables)
    order_dim = warehouse.stored(DIM_ORDER)
    assert order_dim.read().select("quantity", "end_effective_date").collect() == [
        (3, None)
    ]

    assert len(catch_up_orders(warehouse, order_tables)) == 2
    assert catch_up_orders(warehouse, order_tables) == []
    versions_df = order_dim.read().select(
        "order_key", "version_num", "quantity", "end_effective_date"
    )
    assert sorted(versions_df.collect()) == [
        (1, 1, 3, DAY2),
        (2, 2, 4, DAY3),
        (3, 3, 5, None),
    ]
    assert read_audit_log(warehouse, "load_date", "error_message") == [
        (DAY1, None),
        (DAY2, "OSError: disk full"),
        (DAY2, None),
        (DAY3, None),
    ]
    assert order_dim.read(order_dim.table.version(1)).count() == 1


def test_late_rows_are_quarantined_once_and_replay_is_idempotent(
    spark, staged, warehouse
):
    order_tables = OrderTables.read(spark, staged)
    order_dim = warehouse.stored(DIM_ORDER)
    catch_up_orders(warehouse, order_tables.on(DAY1, DAY3))
    rows_before = bag(order_dim.read())
    late_line_df = make_df(spark, tables.ORDER_DETAILS.schema, [line(99, 2, DAY1)])
    tables_with_late_line = order_tables._replace(
        lines=order_tables.lines.union(late_line_df)
    )
    for batch in (tables_with_late_line, tables_with_late_line, order_tables):
        assert catch_up_orders(warehouse, batch) == []
    assert bag(order_dim.read()) == rows_before and order_dim.table.latest().number == 4
    rejected_df = order_dim.rejected().select("data_date", "reject_reason")
    assert bag(rejected_df) == bag([(DAY1, "LATE"), (DAY2, "LATE")])
    load_counts = sorted(get_line_load_counts(warehouse).collect())
    assert load_counts == [
        (DAY1, 1, 1, 0, 1, 0),
        (DAY2, 0, 1, 0, 0, 0),
        (DAY3, 1, 0, 0, 1, 1),
    ]


def test_late_lookup_batch_is_quarantined_and_logged(spark, staged, warehouse):
    refresh_lookups(spark, staged, warehouse.folder, DAY2, lookups=[RETAILER_LOOKUP])
    catch_up_lookup(warehouse, staged, RETAILER_LOOKUP)
    entries = read_audit_log(
        warehouse, "load_date", "status", "rows_loaded", "rows_rejected"
    )
    assert entries == [(DAY2, "SUCCESS", 1, 3), (DAY1, "QUARANTINED", 0, 1)]


def test_load_and_compaction_are_logged_and_clean_up_scratch(
    spark, staged, warehouse, as_if_large
):
    paths_before = set(Path(scratch_root(spark)).iterdir())
    load_orders(warehouse, staged, Run("test", DAY1))
    compact_orders(warehouse)
    assert read_audit_log(warehouse, "job_name", "dimension_rows") == [
        ("test", 1),
        ("Order Compaction", 1),
    ]
    assert set(Path(scratch_root(spark)).iterdir()) == paths_before


def test_task_retries_do_not_affect_surrogate_keys_or_row_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    sites_df = spark.range(1, 501, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    accepted_df = sites_df.selectExpr(
        "id AS retailer_site_code",
        "'Shop' AS retailer_name",
        "id AS retailer_contact_code",
    )
    validation_result = ValidationResult(
        accepted_df, sites_df.selectExpr("string(id) AS record")
    )
    entry = warehouse.load(
        DIM_RETAILER, Run("test", DAY1), lambda _scratch: validation_result
    )
    assert (entry["rows_inserted"], entry["rows_rejected"]) == (500, 500)
    keys_df = (
        warehouse.stored(DIM_RETAILER)
        .read()
        .select("retailer_key", "retailer_site_code")
    )
    assert bag(keys_df) == bag((key, key) for key in range(1, 501))


def test_rejects_load_date_before_last_loaded_date(spark, staged, warehouse):
    load_orders(warehouse, staged, Run("test", DAY2))
    with pytest.raises(LoadError, match="cannot be loaded after"):
        load_orders(warehouse, staged, Run("test", DAY1))
    assert warehouse.waiting_days(DIM_ORDER, [DAY3, DAY1, DAY2]) == [DAY3]


def test_products_are_retried_three_times_while_orders_load(
    spark, staged, warehouse, monkeypatch
):
    monkeypatch.setattr(products, "screen_products", fail)
    monkeypatch.setattr(daily, "RETRY_SECONDS", 0)
    with pytest.raises(LoadError, match="TBL_DIM_PRODUCT: disk full"):
        run_daily_load(spark, staged, warehouse.folder, DAY1)
    assert read_audit_log(warehouse, "table_name", "attempt", "status") == [
        ("TBL_DIM_ORDER", 1, "SUCCESS"),
        *(("TBL_DIM_PRODUCT", attempt, "FAILED") for attempt in (1, 2, 3, 4)),
    ]


def test_product_load_with_relaxed_rules_succeeds_on_retry(staged, warehouse):
    row_counts = []

    def fail_once(unpublished_df):
        row_counts.append(unpublished_df.count())
        if len(row_counts) == 1:
            fail()

    pk_only_rules = {"PRODUCT": {"PK": ["product_number"]}}
    options = {"retries": 3, "before_publish": fail_once}
    products.load_products(
        warehouse, staged, Run("test", DAY1), pk_only_rules, **options
    )
    assert row_counts == [2, 2]
    loaded_df = (
        warehouse.stored(DIM_PRODUCT).read().select("product_key", "product_name")
    )
    assert bag(loaded_df) == bag([(1, None), (2, None)])


def test_surrogate_keys_removed_by_compaction_are_not_reused(
    tmp_path, staged, warehouse
):
    business_key = {"order_detail_code": 9, "order_number": 9}
    versions = [
        business_key
        | {"order_key": 1, "begin_effective_date": DAY1, "end_effective_date": DAY2},
        business_key | {"order_key": 50, "begin_effective_date": DAY2},
    ]
    order_dim = warehouse.stored(DIM_ORDER)
    order_dim.adopt(
        write_tables(tmp_path / "old", dim_order=versions) + "/dim_order.parquet"
    )
    compact_orders(warehouse)
    assert load_orders(warehouse, staged, Run("test", DAY3))["dimension_rows"] == 2
    assert sorted(row.order_key for row in order_dim.current().collect()) == [1, 51]


def test_missing_raw_file_is_logged_as_failed_run(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="no files of ORDER_HEADER"):
        run_full_daily_pipeline(
            spark, f"{tmp_path}/nothing", warehouse.folder, DAY1, "run-9"
        )
    entries = read_audit_log(
        warehouse, "run_id", "pipeline_name", "table_name", "status"
    )
    assert entries == [("run-9", "Full Run", "Integration", "FAILED")]


def test_publish_rejects_conflicting_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    base_version = table.latest()
    table.publish(base_version.next({}, writer=1))
    with pytest.raises(FileExistsError):
        table.publish(base_version.next({}, writer=2))
    assert table.latest().notes == {"writer": 1}


def test_copied_table_is_self_contained_and_lists_expired_folders(spark, tmp_path):
    for row_count in (1, 2, 3):
        VersionedTable(spark, f"{tmp_path}/first").replace(spark.range(row_count))
    copied_table = VersionedTable(
        spark, shutil.copytree(f"{tmp_path}/first", f"{tmp_path}/copy")
    )
    assert all("/copy/" in path for path in copied_table.content().inputFiles())
    assert copied_table.expired_folders(keep=2) == copied_table.version(1).folders(
        "rows"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
