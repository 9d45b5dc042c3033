"""Query, validate and rewrite the version history of an SCD Type 2 dimension.

A version is valid from begin_effective_date (inclusive) to end_effective_date (exclusive).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.sql import to_columns, join_with_commas, literal
from starloom.operators.dedupe import get_latest_per_key
from starloom.operators.dimension import ACTIVE, Dimension
from starloom.operators.sequence import with_lag_lead
from starloom.operators.skew import salted_join

BEGIN = "begin_effective_date"
END = "end_effective_date"


def is_valid_on(day: str) -> str:
    """Return a SQL predicate matching versions valid on `day`, a SQL date expression."""
    return f"({BEGIN} <= {day} AND ({END} IS NULL OR {END} > {day}))"


def get_current_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest active version of each key, with the key's active_versions count."""
    columns = [dimension.surrogate_key, *dimension.attribute_names, BEGIN]
    latest_df = (
        versions.filter(ACTIVE)
        .groupBy(dimension.keys)
        .agg(
            *to_columns(
                f"max_by(struct({join_with_commas(columns)}), {dimension.surrogate_key}) AS _newest",
                "count(*) AS active_versions",
            )
        )
    )
    return latest_df.selectExpr("_newest.*", "active_versions")


def get_versions_as_of(
    versions: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Return each key's version as of `day`. Overlaps resolve to the latest begin date."""
    valid_df = versions.filter(is_valid_on(literal(day)))
    latest_df = get_latest_per_key(
        valid_df, dimension.keys, _version_sort_columns(dimension)
    )
    return latest_df.selectExpr(
        dimension.surrogate_key, *dimension.attribute_names, BEGIN, END
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    keys: Sequence[str],
    day: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the version valid on each event's `day`, or nulls if there is none.

    Overlaps resolve to the latest begin date. To avoid a many-to-many join between a key's events
    and versions, each validity period is covered with aligned blocks of 1, 2, 4, ... days. Each
    block keeps its latest version, and each day joins to the block of each size that contains it.
    """
    dated_events_df = events.selectExpr("*", f"unix_date({day}) AS _day")
    # collect_set is bounded by the number of calendar days, even for a hot key.
    event_ranges_df = (
        dated_events_df.filter("_day IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *to_columns(
                "min(_day) AS _first",
                "max(_day) + 1 AS _stop",
                "collect_set(_day) AS _days",
            )
        )
    )
    periods_df = salted_join(
        versions.filter(f"{BEGIN} IS NOT NULL"), event_ranges_df, keys
    ).selectExpr(
        *keys,
        f"struct({join_with_commas(_version_sort_columns(dimension))}, struct({join_with_commas(columns)}) AS wanted) AS _version",
        f"greatest(unix_date({BEGIN}), _first) AS _first",
        f"least(unix_date({END}), _stop) AS _stop",
    )
    block_sizes_expr = "explode(sequence(0, int(ceil(log2(_stop - _first))))) AS _size"
    first_block = "-shiftright(-_first, _size)"
    last_block = "shiftright(_stop, _size) - 1"
    block_keys = [*keys, "_size", "_block"]
    latest_version = expr("max(_version) AS _version")
    version_blocks_df = (
        periods_df.filter("_first < _stop")
        .groupBy(*keys, "_first", "_stop")
        .agg(latest_version)
        .selectExpr("*", block_sizes_expr)
        .filter(f"{first_block} <= {last_block}")
        .selectExpr(
            "*",
            f"explode(array_distinct(array({first_block}, {last_block}))) AS _block",
        )
    )
    event_days_df = event_ranges_df.selectExpr(
        *keys, "_first", "_stop", "explode(_days) AS _day"
    )
    day_blocks_df = event_days_df.selectExpr("*", block_sizes_expr).selectExpr(
        "*", "shiftright(_day, _size) AS _block"
    )
    daily_versions_df = (
        day_blocks_df.join(
            version_blocks_df.groupBy(block_keys).agg(latest_version), block_keys
        )
        .groupBy(*keys, "_day")
        .agg(latest_version)
    )
    joined_df = salted_join(dated_events_df, daily_versions_df, [*keys, "_day"], "left")
    return joined_df.selectExpr(*events.columns, "_version.wanted.*")


def build_history_from_snapshots(
    snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build SCD Type 2 history in one shuffle from at most one snapshot per key and data_date.

    A version starts at a key's first snapshot and at every tracked change. Its overwritten columns
    come from its last snapshot. Its update_date is its end date or, if still active, the date of
    that snapshot. Each window partition holds at most one row per day.
    """
    window = f"PARTITION BY {join_with_commas(dimension.keys)} ORDER BY data_date"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    snapshot_struct = (
        f"struct({join_with_commas([*dimension.overwritten, 'data_date'])})"
    )
    version_starts_df = snapshots.selectExpr(
        "*",
        f"lag(struct({join_with_commas(dimension.tracked)})) OVER ({window}) AS _previous",
        f"lag({snapshot_struct}) OVER ({window}) AS _before",
        f"last({snapshot_struct}) OVER ({window} {unbounded_frame}) AS _final",
    ).filter(f"_previous IS NULL OR {dimension.any_change('_previous')}")
    # A version's last snapshot precedes the next version's start, or is the key's final snapshot.
    versions_df = version_starts_df.selectExpr(
        "*",
        f"coalesce(lead(_before) OVER ({window}), _final) AS _last",
        f"lead(data_date) OVER ({window}) AS {END}",
        f"row_number() OVER ({window}) AS version_num",
    )
    return versions_df.selectExpr(
        *(
            f"_last.{c}" if c in dimension.overwritten else c
            for c in dimension.attribute_names
        ),
        f"coalesce({END}, _last.data_date) AS update_date",
        f"data_date AS {BEGIN}",
        END,
        "version_num",
    )


def check_integrity(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return keys without exactly one active version, or with gaps, overlaps or invalid periods."""
    keys = dimension.keys
    flagged_df = versions.selectExpr(
        "*", f"coalesce({END} < {BEGIN}, {BEGIN} IS NULL) AS _bad"
    )
    lag_lead_df = with_lag_lead(
        flagged_df, [*keys, "_bad"], _version_sort_columns(dimension), [BEGIN]
    )
    is_valid_with_next = "NOT _bad AND next IS NOT NULL"
    counts_df = lag_lead_df.groupBy(keys).agg(
        *to_columns(
            "count(*) AS version_rows",
            f"count_if({ACTIVE}) AS active_rows",
            "count_if(_bad) AS bad_periods",
            f"count_if({is_valid_with_next} AND {END} < next.{BEGIN}) AS gap_count",
            f"count_if({is_valid_with_next} AND ({ACTIVE} OR {END} > next.{BEGIN})) AS overlap_count",
        )
    )
    return counts_df.filter(
        "active_rows <> 1 OR bad_periods + gap_count + overlap_count > 0"
    )


def repair(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Renumber each key's versions, make their periods contiguous and restore the first load date.

    Versions with a null begin date cannot be ordered and are left unchanged. This is idempotent.
    """
    dated_df = versions.filter(f"{BEGIN} IS NOT NULL")
    lag_lead_df = with_lag_lead(
        dated_df, dimension.keys, _version_sort_columns(dimension), [BEGIN], "data_date"
    )
    end_date_expr = f"coalesce(next.{BEGIN}, {END})"
    repair_exprs = {
        "data_date": "least",
        END: end_date_expr,
        "version_num": "int(position)",
        "change_info": f"IF({end_date_expr} IS NULL, 'I', 'U')",
    }
    repaired_df = lag_lead_df.selectExpr(
        *(f"{repair_exprs.get(c, c)} AS {c}" for c in versions.columns)
    )
    return repaired_df.unionByName(versions.filter(f"{BEGIN} IS NULL"))


def compact(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge each run of contiguous versions with identical tracked columns into one row.

    The result is the run's first version, with the end date and overwritten columns of its last.
    merged_rows holds the number of versions in the run.
    """
    keys = dimension.keys
    order_by = _version_sort_columns(dimension)
    columns = versions.columns
    last_version_columns = [*dimension.overwritten, END, "update_date", "change_info"]
    lag_lead_df = with_lag_lead(
        versions, keys, order_by, [*dimension.tracked, BEGIN, END]
    )
    merges_with_previous = (
        f"previous.{END} = {BEGIN} AND NOT {dimension.any_change('previous')}"
    )
    merges_with_next = f"{END} = next.{BEGIN} AND NOT {dimension.any_change('next')}"
    run_boundaries_df = lag_lead_df.selectExpr(
        *columns,
        "position AS _place",
        f"({merges_with_previous}) IS NOT TRUE AS _first",
        f"({merges_with_next}) IS NOT TRUE AS _last",
    ).filter("_first OR _last")
    # Only boundary rows remain, so a run's last row directly follows its first.
    runs_df = with_lag_lead(
        run_boundaries_df,
        keys,
        order_by,
        [*last_version_columns, "_place"],
        probe=versions,
    )
    return runs_df.filter("_first").selectExpr(
        *(
            f"IF(_last, {c}, next.{c}) AS {c}" if c in last_version_columns else c
            for c in columns
        ),
        "IF(_last, 1, next._place - _place + 1) AS merged_rows",
    )


def change_log(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed tracked column, with old and new values as strings."""
    lag_lead_df = with_lag_lead(
        versions, dimension.keys, _version_sort_columns(dimension), dimension.tracked
    )
    change_structs = join_with_commas(
        f"""IF({is_changed}, named_struct('column_name', '{name}',
                                       'old_value', string(previous.{name}),
                                       'new_value', string({name})), NULL)"""
        for name, is_changed in dimension.changes("previous").items()
    )
    later_versions_df = lag_lead_df.filter("previous IS NOT NULL")
    changes_df = later_versions_df.selectExpr(
        "*", f"explode(array({change_structs})) AS _change"
    )
    return changes_df.filter("_change IS NOT NULL").selectExpr(
        dimension.surrogate_key,
        "_change.column_name",
        *dimension.keys,
        f"{BEGIN} AS changed_on",
        "_change.old_value",
        "_change.new_value",
    )


def _version_sort_columns(dimension: Dimension) -> list[str]:
    return [BEGIN, dimension.surrogate_key]
