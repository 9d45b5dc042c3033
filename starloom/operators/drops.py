"""Select and compare a raw table's daily full snapshots (drops), identified by data_date."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from starloom.functions.sql import to_columns, join_with_commas, literal

COPIES_PER_TASK = 100_000


def list_snapshot_dates(*tables: DataFrame) -> list[date]:
    """Return the sorted snapshot dates across `tables`. Only one row per date is collected."""
    dates_df = reduce(DataFrame.union, (df.selectExpr("data_date") for df in tables))
    return sorted(day for (day,) in dates_df.distinct().collect() if day)


def get_latest_snapshot_date(rows: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if the table is empty."""
    return rows.selectExpr("max(data_date)").first()[0]


def filter_by_dates(rows: DataFrame, *days: date | None) -> DataFrame:
    """Filter to the given snapshot dates, using literals so the scan can prune other files."""
    return rows.filter(f"data_date IN ({join_with_commas(map(literal, days))})")


def get_latest_snapshot(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return filter_by_dates(rows, get_latest_snapshot_date(rows))


def multiset_difference(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return rows that occur more (change_type ADDED) or less (REMOVED) often in `new` than `old`.

    Equivalent to `exceptAll` in both directions, using a single aggregation; nulls compare equal.
    Rows with a very large count difference are expanded in chunks across multiple tasks.
    """
    signed_df = new.selectExpr("*", "1 AS _sign").unionByName(
        old.selectExpr("*", "-1 AS _sign")
    )
    net_counts_df = signed_df.groupBy(new.columns).agg(
        *to_columns("sum(_sign) AS _surplus")
    )
    chunks_df = net_counts_df.filter("_surplus <> 0").selectExpr(
        "*", f"explode(sequence(abs(_surplus), 1, -{COPIES_PER_TASK})) AS _left"
    )
    exploded_df = chunks_df.repartition(*chunks_df.columns).selectExpr(
        *new.columns,
        "IF(_surplus > 0, 'ADDED', 'REMOVED') AS change_type",
        f"explode(sequence(1, least(_left, {COPIES_PER_TASK}))) AS _copy",
    )
    return exploded_df.drop("_copy")


def diff_latest_snapshots(rows: DataFrame) -> DataFrame:
    """Return the rows added or removed between the two most recent snapshots."""
    *_, previous_date, latest_date = [None, None, *list_snapshot_dates(rows)]
    new, old = (
        filter_by_dates(rows, day).drop("data_date")
        for day in (latest_date, previous_date)
    )
    return multiset_difference(new, old)
