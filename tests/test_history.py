"""Tests for SCD Type 2 history operators, using randomly generated invalid histories."""

import random
from datetime import date, timedelta

import pytest

from starloom.model.dimensions import DIM_ORDER
from starloom.operators import history
from starloom.queries import orders, orders_sql
from tests.support import assert_matches_sql, bag, make_df, write_tables


def random_date(rng, days):
    """Return a random date in a range starting just before the Unix epoch, or sometimes None."""
    return (
        None
        if rng.random() < 0.1
        else date(1969, 12, 29) + timedelta(rng.randrange(days))
    )


def generate_invalid_history(days):
    rng = random.Random(days)
    return [
        {
            "order_key": key,
            "order_detail_code": 0 if key % 3 == 0 else rng.randrange(120),
            "order_number": 1,
            "quantity": rng.choice([1, None, -999_999]),
            "warehouse_city": rng.choice([None, ""]),
            "ship_date": random_date(rng, days),
            "data_date": random_date(rng, days),
            "begin_effective_date": random_date(rng, days),
            "end_effective_date": random_date(rng, days),
        }
        for key in range(450)
    ]


@pytest.mark.parametrize(
    "name", ["compaction", "repair", "integrity_check", "change_log"]
)
def test_query_matches_reference_sql_on_invalid_history(
    spark, tmp_path, either_size, name
):
    folder = write_tables(tmp_path, dim_order=generate_invalid_history(days=4))
    result_df = getattr(orders, f"dim_order_{name}")(spark, folder)
    assert_matches_sql(
        result_df, folder, getattr(orders_sql, f"DIM_ORDER_{name.upper()}")
    )


def test_repair_removes_gaps_and_overlaps_and_is_idempotent(spark):
    repaired_df = history.repair(
        make_df(spark, DIM_ORDER.schema, generate_invalid_history(30)), DIM_ORDER
    )
    violations_df = history.check_integrity(repaired_df, DIM_ORDER)
    assert violations_df.filter("gap_count + overlap_count > 0").isEmpty()
    assert bag(history.repair(repaired_df, DIM_ORDER)) == bag(repaired_df)


def test_point_in_time_join_matches_brute_force_lookup(spark, either_size):
    rng = random.Random(1)
    versions = generate_invalid_history(days=300)
    codes = [rng.choice([0, None, rng.randrange(130)]) for _ in range(900)]
    events = [(code, random_date(rng, 310)) for code in codes]

    def get_order_key_as_of(code, day):
        effective_versions = [
            (v["begin_effective_date"], v["order_key"])
            for v in versions
            if day and v["order_detail_code"] == code and v["begin_effective_date"]
            if v["begin_effective_date"] <= day < (v["end_effective_date"] or date.max)
        ]
        return max(effective_versions)[1] if effective_versions else None

    joined_df = history.point_in_time_join(
        make_df(spark, "order_detail_code bigint, day date", events),
        make_df(spark, DIM_ORDER.schema, versions),
        DIM_ORDER,
        keys=["order_detail_code"],
        day="day",
        columns=["order_key"],
    )
    assert bag(joined_df) == bag(
        (*event, get_order_key_as_of(*event)) for event in events
    )
