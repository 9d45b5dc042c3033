"""Tests that larger loads increase task count rather than task size and restore the session config."""

from contextlib import ExitStack

from pyspark.sql import DataFrameWriter

from starloom.model.dimensions import DIM_ORDER
from starloom.model.orders import OrderTables
from starloom.model.tables import ORDER_DETAILS
from starloom.operators import merge, skew
from starloom.plans import orders
from starloom.plans.warehouse import Warehouse
from starloom.session import tuned
from starloom.sources.parquet import write_parquet
from tests.support import DAY1, bag, make_df, header, line, settings, write_tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def record_setting_on_calls(spark, monkeypatch, target, func_name, conf_key):
    """Patch a function to record a Spark config value on each call and return the list of values."""
    values = []
    original_func = getattr(target, func_name)

    def wrapper(*args, **kwargs):
        values.append(int(spark.conf.get(conf_key)))
        return original_func(*args, **kwargs)

    monkeypatch.setattr(target, func_name, wrapper)
    return values


def set_up_single_drop(spark, folder):
    lines = [line(code, code) for code in range(300)]
    raw_dir = write_tables(
        folder / "raw", order_details=lines, order_header=[header(1)]
    )
    return Warehouse(spark, str(folder / "warehouse")), OrderTables.read(spark, raw_dir)


def test_large_load_increases_shuffle_partitions_for_validation_and_merge(
    spark, tmp_path, monkeypatch
):
    warehouse, order_tables = set_up_single_drop(spark, tmp_path)
    monkeypatch.setattr(skew, "STORED_BYTES_PER_PARTITION", 300)
    validation_partitions = record_setting_on_calls(
        spark, monkeypatch, orders, "materialize", SHUFFLE_PARTITIONS_KEY
    )
    merge_partitions = record_setting_on_calls(
        spark, monkeypatch, merge, "match", SHUFFLE_PARTITIONS_KEY
    )
    default_partitions = skew.get_shuffle_partitions(spark)
    (audit_entry,) = orders.catch_up_orders(warehouse, order_tables)
    assert audit_entry["rows_inserted"] == 300
    assert (
        min(validation_partitions) > default_partitions
        and min(merge_partitions) > default_partitions
    )
    assert skew.get_shuffle_partitions(spark) == default_partitions


def test_bounded_tasks_only_reduces_task_size(spark):
    large_df = spark.range(10_000_000)
    with skew.bounded_tasks(large_df):
        assert [
            int(spark.conf.get(name))
            for name in (SHUFFLE_PARTITIONS_KEY, MAX_PARTITION_BYTES_KEY)
        ] == [10, 16 << 20]
    with settings(
        spark, {SHUFFLE_PARTITIONS_KEY: 500, MAX_PARTITION_BYTES_KEY: "1m"}
    ), skew.bounded_tasks(large_df):
        assert [
            int(spark.conf.get(name))
            for name in (SHUFFLE_PARTITIONS_KEY, MAX_PARTITION_BYTES_KEY)
        ] == [500, 1 << 20]


def test_unknown_source_size_leaves_shuffle_partitions_unchanged(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    default_partitions = skew.get_shuffle_partitions(spark)
    with skew.bounded_tasks(unknown_size_df):
        assert skew.get_shuffle_partitions(spark) == default_partitions


def test_partitioned_write_temporarily_enables_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 60, 1, 1).selectExpr("id", "id % 12 AS part")
    path = str(tmp_path / "out")
    writer_limits = record_setting_on_calls(
        spark, monkeypatch, DataFrameWriter, "parquet", MAX_FILE_WRITERS_KEY
    )
    with settings(spark, {MAX_FILE_WRITERS_KEY: 0}):
        write_parquet(df, path, ["part"])
        assert (writer_limits, spark.conf.get(MAX_FILE_WRITERS_KEY)) == ([8], "0")
    assert bag(spark.read.parquet(path)) == bag(df)


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: 3}):
        with ExitStack() as first, ExitStack() as second:
            first.enter_context(tuned(spark, SHUFFLE_PARTITIONS_KEY, 20))
            second.enter_context(tuned(spark, SHUFFLE_PARTITIONS_KEY, 30))
            first.close()
            assert skew.get_shuffle_partitions(spark) == 30
        assert skew.get_shuffle_partitions(spark) == 3


def test_late_line_anti_join_prefilters_stored_ids(spark, tmp_path, monkeypatch):
    warehouse, order_tables = set_up_single_drop(spark, tmp_path)
    orders.catch_up_orders(warehouse, order_tables)
    stored_dim = warehouse.stored(DIM_ORDER)
    anti_join_sizes = []
    late_lines_df = make_df(spark, ORDER_DETAILS.schema, [line(7, 7), line(900, 7)])
    original_join = type(late_lines_df).join

    def join_spy(df, other, keys, how):
        if how == "left_anti":
            anti_join_sizes.append(other.count())
        return original_join(df, other, keys, how)

    monkeypatch.setattr(type(late_lines_df), "join", join_spy)
    with settings(spark, {skew.BYTES_PER_TASK: 100}):
        _, counts = stored_dim.write_late(
            stored_dim.table.latest(), late_lines_df, ORDER_DETAILS, DAY1
        )
    assert (counts["rows_delivered"], counts["rows_rejected"], anti_join_sizes) == (
        1,
        1,
        [1],
    )
