"""Point-in-time filtering of web captures against the blocklists and allowlists active at fetch time.

Each list is a timestamped change log, which is converted to validity intervals. For every capture
and every entry that could match its URL, an as-of join finds the interval active at fetch time.

An entry is a host with an optional path, and also matches subdomains and subpaths. Matching ignores
the scheme, user, port, query and fragment, and hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    last,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    unix_micros,
    when,
)

from starloom.llm.groups import count_group_sizes, join_skewed_groups
from starloom.llm.workspace import Workspace, store_result, workspace
from starloom.operators.sequence import with_lag_lead
from starloom.operators.skew import get_shuffle_partitions

# In ascending precedence, used to break ties between changes to an entry at the same timestamp.
ACTIONS = ("remove", "allow", "block")
# Optional scheme and user, the host or a bracketed address, an optional port, and the path.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?(?=[/?#]|\s*$)([^?#\s]*)"
)
EARLIEST, LATEST = -(2**63), 2**63 - 1


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert changes (`list_name`, `entry`, `action`, `effective_at`, `expires_at`) to intervals.

    Returns `list_name`, the normalised `entry`, `action` and the half-open interval from
    `valid_from` to `valid_to`, where null means unbounded. A block or allow is valid until it
    expires or the same list changes the entry again. A null `effective_at` means no lower bound.
    Changes are deduplicated, and those with no host or an unknown action are ignored.
    """
    host = _extract_host(col("entry"))
    change_log = (
        changes.filter(host != "")
        .select(
            "list_name",
            concat_ws("/", host, _extract_path_segments(col("entry"))).alias("entry"),
            "action",
            array_position(array(*map(lit, ACTIONS)), col("action")).alias(
                "precedence"
            ),
            col("effective_at").cast("timestamp").alias("valid_from"),
            col("expires_at").cast("timestamp").alias("expires_at"),
            col("expires_at").isNull().alias("is_lasting"),
        )
        .filter("precedence > 0")
        .distinct()
    )
    order_cols = ["valid_from", "precedence", "is_lasting", "expires_at"]
    return (
        with_lag_lead(change_log, ["list_name", "entry"], order_cols, ["valid_from"])
        .filter(
            "action != 'remove' AND (next IS NULL OR NOT next.valid_from <=> valid_from)"
        )
        .withColumn("valid_to", least("next.valid_from", "expires_at"))
        .filter("coalesce(valid_from < valid_to, true)")
        .select("list_name", "entry", "action", "valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each capture (`page_id`, `url`, `fetched_at`) with `host`, `blocked` and the reason.

    Active matching entries are ranked by longest host, then longest path, then block over allow,
    then list name descending. `list_name`, `entry`, `action` and `valid_from` come from the
    top-ranked entry, or are null if none matches. A capture with a null `fetched_at` matches only
    open-ended intervals. A capture whose host cannot be parsed has a null host and is not blocked.
    Duplicate rows are preserved, ids may be null, and empty input produces empty output.
    """
    return _with_verdict(
        captures.select("page_id", "url", "fetched_at"), intervals
    ).selectExpr(
        "row.*",
        "nullif(capture.host, '') AS host",
        "verdict.action <=> 'block' AS blocked",
        *(f"verdict.{name}" for name in ("list_name", "entry", "action", "valid_from")),
    )


def drop_blocked(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop the rows that `classify_captures` marks as blocked, preserving all input columns."""
    classified = _with_verdict(captures, intervals)
    return classified.filter("NOT verdict.action <=> 'block'").select("row.*")


def _with_verdict(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    url = col("url")
    capture_key = struct(
        _extract_host(url).alias("host"),
        _extract_path_segments(url).alias("segments"),
        _to_epoch_micros("fetched_at", LATEST - 1).alias("at"),
    )
    keyed_rows = captures.select(struct("*").alias("row"), capture_key.alias("capture"))
    with workspace(captures.sparkSession) as ws:
        distinct_captures = ws.store(
            count_group_sizes(keyed_rows, "capture").withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        active_matches = _match_active_entries(ws, distinct_captures, intervals)
        verdicts = active_matches.groupBy("serial").agg(
            F.max("verdict").alias("verdict")
        )
        classified = store_result(distinct_captures.join(verdicts, "serial", "left"))
    return join_skewed_groups(keyed_rows, classified, "capture", ["row.page_id"])


def _match_active_entries(
    ws: Workspace, captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return a `verdict` per capture `serial` for every matching entry active at fetch time."""
    num_labels = size(split(substring_index("entry", "/", 1), r"\.")).alias("labels")
    path_depth = (size(split("entry", "/")) - 1).alias("depth")
    verdict = struct(
        num_labels, path_depth, "action", "list_name", "entry", "valid_from", "valid_to"
    )
    periods, max_sizes = ws.store_measured(
        intervals.select(
            struct("entry", "list_name").alias("timeline"),
            _to_epoch_micros("valid_from", EARLIEST).alias("at"),
            verdict.alias("verdict"),
        ),
        labels=F.max("verdict.labels"),
        depth=F.max("verdict.depth"),
    )
    candidates = ws.store(
        _generate_candidate_entries(captures, max_sizes["labels"], max_sizes["depth"])
    )
    listed_entries = periods.select("timeline", "timeline.entry").distinct()
    probes = join_skewed_groups(
        candidates,
        listed_entries,
        "entry",
        ["serial"],
        sizes=count_group_sizes(candidates, "entry"),
    )
    matched = _as_of_join(ws, ws.store(probes.drop("entry")), periods)
    return matched.filter(col("at") < _to_epoch_micros("verdict.valid_to", LATEST))


def _generate_candidate_entries(
    captures: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Generate every `entry` that could match a capture, up to the longest listed host and path."""
    label_counts_sql = (
        f"sequence(1, greatest(1, least({max_labels}, size(split(host, '[.]')))))"
    )
    return (
        captures.select("serial", "capture.*")
        .filter("host != ''")
        .withColumn("labels", expr(f"explode({label_counts_sql})"))
        .withColumn(
            "depth", expr(f"explode(sequence(0, least({max_depth}, size(segments))))")
        )
        .selectExpr(
            "serial",
            "at",
            "concat_ws('/', substring_index(host, '.', -labels), slice(segments, 1, depth)) entry",
        )
    )


def _as_of_join(ws: Workspace, probes: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each probe to the `verdict` of the latest period on its `timeline` as of the probe time.

    The inputs are unioned and range-partitioned into equal-sized blocks, regardless of timeline
    boundaries. This spreads a hot host or frequently changed entry across many tasks and avoids a
    many-to-many join. The last period of the preceding blocks is carried forward into each block.
    """
    block_count = get_shuffle_partitions(probes.sparkSession)
    # Periods have a null serial, so they sort before probes with the same timestamp.
    order_cols = ["timeline", "at", "serial"]
    period = when(col("serial").isNull(), struct("timeline", "at", "verdict"))
    blocks = ws.store(
        probes.unionByName(periods, allowMissingColumns=True)
        .repartitionByRange(block_count, *order_cols)
        .select(
            *order_cols, period.alias("period"), spark_partition_id().alias("block")
        )
    )
    # The unpartitioned window and the broadcast are safe because they hold only one row per block.
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_periods = blocks.groupBy("block").agg(F.max("period").alias("period"))
    carryover = last_periods.select(
        "block", F.max("period").over(preceding_blocks).alias("inherited")
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.repartitionById(block_count, "block")
        .withColumn("latest", last("period", ignorenulls=True).over(running_window))
        .join(broadcast(carryover), "block")
        .withColumn("latest", coalesce("latest", "inherited"))
        .filter("serial IS NOT NULL AND latest.timeline = timeline")
        .select("serial", "at", "latest.verdict")
    )


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _to_epoch_micros(timestamp_col: str, default: int) -> Column:
    return coalesce(unix_micros(col(timestamp_col).cast("timestamp")), lit(default))
