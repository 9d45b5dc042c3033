"""Merge a source into a Type 1 or Type 2 slowly changing dimension (SCD).

A merge has two steps. `match` joins the current rows to the source once and assigns each row a
merge action. `build_insert_rows` turns the insert candidates into new rows with surrogate keys.
Sources must use the dimension's attribute names and have one row per business key. Rows are never
deleted.
"""

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.sql import (
    all_not_null,
    to_columns,
    concat_matching_labels,
    join_with_commas,
    literal,
)
from starloom.operators.dimension import ACTIVE, Dimension, ColumnRole
from starloom.operators.prefilter import Split, build_bloom_splitter
from starloom.operators.sequence import add_row_numbers
from starloom.operators.skew import salted_join, estimate_task_count
from starloom.sources.scratch import materialize

ACTION = "merge_action"
ACTIONS = ("NONE", "UPDATE", "CLOSE", "INSERT")
IS_PROPOSED = f"{ACTION} = 'INSERT'"
IS_UPDATED = f"{ACTION} = 'UPDATE'"


def merge(
    target: DataFrame, source: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Return the full dimension after merging `source` on `day`, with each row's merge_action."""
    is_current = ACTIVE if dimension.tracked else "true"
    matched_df = materialize(match(target.filter(is_current), source, dimension, day))
    inserted_df = build_insert_rows(
        matched_df.filter(IS_PROPOSED),
        matched_df.filter(IS_UPDATED),
        dimension,
        day,
        get_max_surrogate_key(target, dimension),
    )
    history_df = target.filter(f"NOT ({is_current})").select(*dimension.schema)
    return (
        matched_df.filter(f"NOT {IS_PROPOSED}")
        .unionByName(inserted_df.selectExpr("*", f"'INSERT' AS {ACTION}"))
        .unionByName(history_df.selectExpr("*", f"'NONE' AS {ACTION}"))
    )


def match(
    current: DataFrame, source: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Return the current rows after the load, plus insert candidates, tagged with merge_action.

    NONE:   the key is not in the source; the row is unchanged.
    UPDATE: no tracked column differs; the overwritten columns are replaced.
    CLOSE:  a tracked column differs; the row keeps its values and is end-dated on `day`.
    INSERT: a candidate with the source's values, for a new key or to succeed a closed row, whose
            version_num and data_date it inherits.

    Most rows in a full extract are unchanged. For a large Type 2 dimension, keys whose attributes
    all match the source are therefore updated without going through the join.
    """
    dtypes_match = set(source.select(dimension.attribute_names).dtypes) <= set(
        current.dtypes
    )
    if not (dimension.tracked and dtypes_match) or estimate_task_count(current) == 1:
        return _match_by_join(current, source, dimension, day, current)
    split = _split_changed_keys(current, source, dimension)
    (current_to_join_df, unchanged_df), (source_to_join_df, _) = split(current), split(
        source
    )
    update_exprs = _update_audit_columns(dimension, day) | {ACTION: "'UPDATE'"}
    select_exprs = [
        f"{update_exprs.get(name, name)} AS {name}"
        for name in (*dimension.schema, ACTION)
    ]
    matched_df = _match_by_join(
        current_to_join_df, source_to_join_df, dimension, day, current
    )
    return matched_df.unionByName(unchanged_df.selectExpr(*select_exprs))


def _split_changed_keys(
    current: DataFrame, source: DataFrame, dimension: Dimension
) -> Split:
    """Build a splitter for keys with a row on only one side, compared by 64-bit row hash."""
    key_hash = f"hash({join_with_commas(dimension.keys)})"
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = f"xxhash64({join_with_commas(f'{name}, isnull({name})' for name in dimension.attribute_names)})"

    def hash_rows(df: DataFrame, side_bit: int, *required_columns: str) -> DataFrame:
        side_expr = f"IF({all_not_null([*dimension.keys, *required_columns])}, {side_bit}, -1) AS side"
        return df.selectExpr(f"{key_hash} AS key", f"{row_hash} AS digest", side_expr)

    hashes_df = hash_rows(current, 1, dimension.surrogate_key).union(
        hash_rows(source, 2)
    )
    side_masks_df = hashes_df.groupBy("key", "digest").agg(
        *to_columns("bit_or(side) AS sides")
    )
    return build_bloom_splitter(
        side_masks_df.filter("sides <> 3").select("key"), key_hash
    )


def _match_by_join(
    current: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    day: date,
    probe: DataFrame,
) -> DataFrame:
    load_date = literal(day)
    audit_exprs = {"update_date": load_date}
    overwrite_exprs = {name: f"_source.{name}" for name in dimension.overwritten}
    assignments = {
        "UPDATE": _update_audit_columns(dimension, day) | overwrite_exprs,
        "CLOSE": audit_exprs | {"end_effective_date": load_date, "change_info": "'U'"},
        "INSERT": {name: f"_source.{name}" for name in _non_key_columns(dimension)},
    }
    actions_expr = f"""
        CASE WHEN _source IS NULL THEN array('NONE')
             WHEN {dimension.surrogate_key} IS NULL THEN array('INSERT')
             WHEN {dimension.any_change("_source")} THEN array('CLOSE', 'INSERT')
             ELSE array('UPDATE') END"""
    packed_source_df = _pack_source(source, dimension)
    if dimension.tracked:
        # A key can have many active rows. `build_insert_rows` drops duplicates caused by salting.
        joined_df = salted_join(
            current, packed_source_df, dimension.keys, "full", probe
        )
    else:
        joined_df = current.join(packed_source_df, dimension.keys, "full")
    actions_df = joined_df.selectExpr("*", f"explode({actions_expr}) AS {ACTION}")
    return actions_df.selectExpr(
        *(_assignment_expr(name, assignments) for name in dimension.schema), ACTION
    )


def build_insert_rows(
    candidates: DataFrame,
    still_current: DataFrame,
    dimension: Dimension,
    day: date,
    last_key: int,
) -> DataFrame:
    """Build one row per candidate key, with surrogate keys after `last_key` in business-key order.

    A key that had multiple active versions is skipped if any of them is in `still_current`.
    """
    load_date = literal(day)
    insert_exprs = {
        "source_id": literal(dimension.source_id),
        "data_date": load_date,
        "update_date": load_date,
    }
    if dimension.tracked:
        deduplicated_df = candidates.groupBy(dimension.attribute_names).agg(
            *to_columns(
                "max(version_num) AS _last_version", "min(data_date) AS _first_loaded"
            )
        )
        if estimate_task_count(still_current) > 1:
            key_hash = f"hash({join_with_commas(dimension.keys)})"
            still_current, _ = build_bloom_splitter(
                candidates.selectExpr(key_hash), key_hash
            )(still_current)
        active_keys_df = still_current.selectExpr(*dimension.keys).distinct()
        new_rows_df = deduplicated_df.join(active_keys_df, dimension.keys, "left_anti")
        insert_exprs |= {
            "begin_effective_date": load_date,
            "end_effective_date": "date(NULL)",
            "version_num": "1",
            "change_info": "'I'",
        }
        if dimension.carry_history:
            insert_exprs["version_num"] = "coalesce(_last_version, 0) + 1"
            insert_exprs["data_date"] = f"coalesce(_first_loaded, {load_date})"
    else:
        new_rows_df = candidates.drop(dimension.surrogate_key)
    keyed_df = add_row_numbers(
        new_rows_df, dimension.keys, dimension.surrogate_key, after=last_key
    )
    return keyed_df.selectExpr(
        *(f"{insert_exprs.get(name, name)} AS {name}" for name in dimension.schema)
    )


def get_max_surrogate_key(target: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate key, or 0 if the dimension is empty."""
    return target.selectExpr(f"coalesce(max({dimension.surrogate_key}), 0)").first()[0]


def map_surrogate_keys(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each business key in `source` to its highest surrogate key, or to a new one (is_new)."""
    keys = dimension.keys
    surrogate_key = dimension.surrogate_key
    source_keys_df = source.filter(all_not_null(keys)).selectExpr(
        *keys, f"bigint(NULL) AS {surrogate_key}"
    )
    all_keys_df = (
        source_keys_df.unionByName(target.select(*keys, surrogate_key))
        .groupBy(keys)
        .agg(
            *to_columns(
                f"max({surrogate_key}) AS _known",
                f"bool_or({surrogate_key} IS NULL) AS _wanted",
            )
        )
    )
    lookup_df = materialize(all_keys_df.filter("_wanted").drop("_wanted"))
    existing_keys_df = lookup_df.filter("_known IS NOT NULL").selectExpr(
        "*", f"_known AS {surrogate_key}"
    )
    last_key = get_max_surrogate_key(target, dimension)
    new_keys_df = add_row_numbers(
        lookup_df.filter("_known IS NULL"), keys, surrogate_key, after=last_key
    )
    return existing_keys_df.unionByName(new_keys_df).selectExpr(
        *keys, surrogate_key, "_known IS NULL AS is_new"
    )


def preview_upsert(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Dry-run an upsert, returning each key's merge_action and whether an update changes any value.

    Only attributes present in the source are compared.
    """
    dimension = dimension.narrowed(source.columns)
    existing_df = target.selectExpr("*", "true AS _stored")
    joined_df = existing_df.join(
        _pack_source(source, dimension), dimension.keys, "full"
    )
    is_changed = dimension.any_change("_source", ColumnRole.OVERWRITE)
    return joined_df.selectExpr(
        *dimension.keys,
        f"IF(_source IS NULL, 'NONE', IF(_stored, 'UPDATE', 'INSERT')) AS {ACTION}",
        f"IF(_stored AND _source IS NOT NULL, {is_changed}, NULL) AS is_changed",
    )


def detect_changes(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the active versions that a load would close, with their changed tracked columns."""
    joined_df = salted_join(
        target.filter(ACTIVE), _pack_source(source, dimension), dimension.keys
    )
    return joined_df.filter(dimension.any_change("_source")).selectExpr(
        dimension.surrogate_key,
        *dimension.keys,
        f"{concat_matching_labels(dimension.changes('_source'))} AS changed_columns",
    )


def _update_audit_columns(dimension: Dimension, day: date) -> dict[str, str]:
    source_id_update = (
        {"source_id": literal(dimension.source_id)} if dimension.restamp_source else {}
    )
    return {"update_date": literal(day)} | source_id_update


def _non_key_columns(dimension: Dimension) -> list[str]:
    return [name for name in dimension.attribute_names if name not in dimension.keys]


def _pack_source(source: DataFrame, dimension: Dimension) -> DataFrame:
    return source.selectExpr(
        *dimension.keys,
        f"struct({join_with_commas(_non_key_columns(dimension))}) AS _source",
    )


def _assignment_expr(column: str, assignments: dict[str, dict[str, str]]) -> str:
    when_clauses = " ".join(
        f"WHEN '{action}' THEN {column_exprs[column]}"
        for action, column_exprs in assignments.items()
        if column in column_exprs
    )
    return (
        f"CASE {ACTION} {when_clauses} ELSE {column} END AS {column}"
        if when_clauses
        else column
    )
