"""Tests for merging into SCD Type 1 and Type 2 dimensions."""

import random
from dataclasses import replace

import pytest

from starloom.operators.dimension import Attribute, Dimension, ColumnRole
from starloom.operators.history import build_history_from_snapshots
from starloom.operators.merge import ACTION, merge
from tests.support import DAY1, DAY2, DAY3, DAY4, bag, make_df

SHOPS = Dimension(
    "SHOPS",
    "shop_key",
    (
        Attribute("code", "int", ColumnRole.KEY),
        Attribute("name", "string", ColumnRole.INSERT_ONLY),
        Attribute("contact", "int", ColumnRole.OVERWRITE),
    ),
    "FILE",
)
CITY = Attribute("city", "string", ColumnRole.TRACKED)
SITES = Dimension(
    "SITES",
    "site_key",
    (
        Attribute("code", "int", ColumnRole.KEY),
        CITY,
        Attribute("phone", "int", ColumnRole.OVERWRITE),
    ),
    "DB",
)


def load(spark, dimension, drops, start=()):
    """Merge each (load date, source rows) pair and return the dimension rows sorted by surrogate key."""
    rows = list(start)
    for load_date, source_rows in drops:
        source_schema = {a.name: a.sql_type for a in dimension.attributes}
        target_df = make_df(spark, dimension.schema, rows)
        rows = (
            merge(
                target_df,
                make_df(spark, source_schema, source_rows),
                dimension,
                load_date,
            )
            .drop(ACTION)
            .collect()
        )
    return sorted(rows)


def test_upsert_overwrites_inserts_and_never_deletes(spark):
    drops = [
        (DAY1, [(5, None, 1), (3, "Kept", 2), (9, "Gone", 3)]),
        (DAY2, [(5, "Late", None), (3, "Renamed", 2), (1, "New", 4)]),
        (DAY3, []),
    ]
    assert load(spark, SHOPS, drops) == [
        (1, 3, "Kept", 2, "FILE", DAY1, DAY2),
        (2, 5, None, None, "FILE", DAY1, DAY2),
        (3, 9, "Gone", 3, "FILE", DAY1, DAY1),
        (4, 1, "New", 4, "FILE", DAY2, DAY2),
    ]


@pytest.mark.parametrize(("restamp", "source_id"), [(False, "OLD"), (True, "FILE")])
def test_source_id_is_overwritten_only_when_configured(spark, restamp, source_id):
    initial_rows = [(1, 1, "A", 1, "OLD", DAY1, DAY1)]
    (row,) = load(
        spark,
        replace(SHOPS, restamp_source=restamp),
        [(DAY2, [(1, "A", 1)])],
        initial_rows,
    )
    assert row.source_id == source_id


def test_tracked_changes_create_versions_and_others_update_in_place(spark):
    values = zip(
        [DAY1, DAY2, DAY3, DAY4], ["A", "A", "B", "A"], [1, 2, 3, 4], strict=True
    )
    assert load(
        spark, SITES, [(day, [(1, city, phone)]) for day, city, phone in values]
    ) == [
        (1, 1, "A", 2, "DB", DAY1, DAY3, DAY1, DAY3, 1, "U"),
        (2, 1, "B", 3, "DB", DAY1, DAY4, DAY3, DAY4, 2, "U"),
        (3, 1, "A", 4, "DB", DAY1, DAY4, DAY4, None, 3, "I"),
    ]


def test_version_num_and_data_date_reset_without_carry_history(spark):
    drops = [(DAY1, [(1, "A", 1)]), (DAY2, [(1, "B", 1)])]
    rows = load(spark, replace(SITES, carry_history=False), drops)
    assert [(row.version_num, row.data_date) for row in rows] == [(1, DAY1), (1, DAY2)]


def test_same_day_changes_create_zero_length_effective_period(spark):
    rows = load(spark, SITES, [(DAY1, [(1, "A", 1)]), (DAY1, [(1, "B", 1)])])
    assert [(row.begin_effective_date, row.end_effective_date) for row in rows] == [
        (DAY1, DAY1),
        (DAY1, None),
    ]


@pytest.mark.parametrize(
    ("options", "changed"),
    [
        ({}, {2, 3, 4}),
        ({"null_marker": ""}, {3, 4}),
        ({"collation": "UTF8_LCASE_RTRIM"}, {2, 4}),
    ],
)
def test_change_detection_respects_null_marker_and_collation(spark, options, changed):
    attributes = tuple(
        replace(a, **options) if a is CITY else a for a in SITES.attributes
    )
    drops = [
        (DAY1, [(1, None, 0), (2, None, 0), (3, "Oslo", 0), (4, "Oslo", 0)]),
        (DAY2, [(1, None, 0), (2, "", 0), (3, "OSLO ", 0), (4, None, 0)]),
    ]
    rows = load(spark, replace(SITES, attributes=attributes), drops)
    assert {row.code for row in rows if row.version_num == 2} == changed


def test_merge_handles_keys_with_multiple_or_no_active_versions(spark, either_size):
    def make_version(key, code, city, version_num=1, data_date=DAY2, end_date=None):
        return (
            key,
            code,
            city,
            0,
            "DB",
            data_date,
            DAY2,
            DAY2,
            end_date,
            version_num,
            "I",
        )

    all_changed = [
        make_version(key, 1, "Old", key, DAY1 if key == 4 else None)
        for key in range(1, 11)
    ]
    one_unchanged = [
        make_version(key, 2, "New" if key == 15 else "Old") for key in range(11, 21)
    ]
    only_closed = [make_version(21, 3, "New", version_num=7, end_date=DAY2)]
    drop = (DAY3, [(code, "New", 9) for code in (1, 2, 3)])
    rows = load(spark, SITES, [drop], all_changed + one_unchanged + only_closed)
    active_rows = [row for row in rows if row.end_effective_date is None]
    assert [
        (r.site_key, r.code, r.version_num, r.data_date, r.phone) for r in active_rows
    ] == [
        (15, 2, 1, DAY2, 9),
        (22, 1, 11, DAY1, 9),
        (23, 3, 1, DAY3, 9),
    ]
    assert len(rows) == 23
    assert rows[20] == only_closed[0]
    assert load(spark, SITES, [drop], rows) == rows


def test_backfill_matches_incremental_daily_loads(spark):
    rng = random.Random(3)
    drops = [
        (
            day,
            [
                (k, rng.choice(["A", "B", None]), day.day)
                for k in rng.sample(range(60), 45)
            ],
        )
        for day in (DAY1, DAY2, DAY3, DAY4)
    ]
    snapshots = [(*row, day) for day, rows in drops for row in rows]
    history_df = build_history_from_snapshots(
        make_df(spark, "code int, city string, phone int, data_date date", snapshots),
        SITES,
    )
    expected = [
        [row[name] for name in history_df.columns] for row in load(spark, SITES, drops)
    ]
    assert bag(history_df) == bag(expected)
