"""Time-series measures: period-over-period growth, running balances and seasonal forecasts."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from starloom.functions.sql import array_literal, to_columns, join_with_commas, literal


def with_growth(
    totals: DataFrame,
    measure: str,
    period: str,
    next_period_expr: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add previous_<measure> and growth to `totals`, which has one row per `by` group and period.

    `next_period_expr` is the SQL expression for the later period that is compared with a row's own,
    such as add_months(month, 1). Gaps are not skipped: both columns are null if the previous period
    is missing, and growth is also null if the previous value is zero. Null group keys match.
    """
    # Emit each row under both its own period and the next. Unlike a self-join, this computes
    # `totals` only once, and unlike a window, it avoids a single-partition sort.
    exploded_df = totals.selectExpr(
        *by,
        "struct(*) AS _row",
        f"posexplode(array({period}, {next_period_expr})) AS (_ahead, _period)",
    )
    previous_column = f"previous_{measure}"
    paired_df = exploded_df.groupBy(*by, "_period").agg(
        *to_columns(
            "any_value(_row) FILTER (WHERE _ahead = 0) AS _row",
            f"any_value(_row.{measure}) FILTER (WHERE _ahead = 1) AS {previous_column}",
        )
    )
    growth_expr = f"try_divide(double(_row.{measure} - {previous_column}), double({previous_column}))"
    return paired_df.filter("_row IS NOT NULL").selectExpr(
        "_row.*", previous_column, f"{growth_expr} AS growth"
    )


def count_open_items_per_day(
    items: DataFrame, by: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return open_items and open_value per group and `day` in the inclusive date range.

    Each item has a `value` and is open from `opened` (inclusive) to `closed` (exclusive, null if
    still open). Balances are running sums over one open and one close event per item, which avoids
    exploding items into a row per day. Days with no open items are omitted.
    """
    end_exclusive = literal(end_date + timedelta(days=1))
    intervals_df = items.selectExpr(
        *by,
        "value",
        f"greatest(opened, {literal(start_date)}) AS _in",
        f"least(closed, {end_exclusive}) AS _out",
    ).filter("_in < _out")
    events_df = intervals_df.selectExpr(
        *by, "value", "stack(2, _in, 1, _out, -1) AS (day, _sign)"
    )
    daily_deltas_df = events_df.groupBy(*by, "day").agg(
        *to_columns("sum(_sign) AS items", "sum(_sign * value) AS value")
    )
    window = f"OVER (PARTITION BY {join_with_commas(by)} ORDER BY day)"
    balances_df = daily_deltas_df.selectExpr(
        *by,
        "day",
        f"lead(day) {window} AS _until",
        f"sum(items) {window} AS open_items",
        f"sum(value) {window} AS open_value",
    )
    return balances_df.filter("open_items > 0").selectExpr(
        *by,
        "explode(transform(sequence(0, datediff(_until, day) - 1), n -> date_add(day, n))) AS day",
        "open_items",
        "open_value",
    )


def seasonal_forecast(
    monthly_totals: DataFrame,
    by: Sequence[str],
    as_of_date: date | None,
    history_months: int = 36,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast each group's `value` for `horizon_months`, starting with the month of `as_of_date`.

    Fits a linear trend and an annual sinusoid by least squares to the preceding `history_months`,
    treating a missing `month` as zero. All groups share one design matrix, so each forecast and the
    monthly `trend` is a fixed weighted sum of a group's values, and one aggregation fits them all.
    """
    month_offsets = np.arange(-history_months, horizon_months)
    angles = 2 * np.pi * month_offsets / 12
    design_matrix = np.column_stack(
        [np.ones(len(month_offsets)), month_offsets, np.sin(angles), np.cos(angles)]
    )
    pseudoinverse = np.linalg.pinv(design_matrix[:history_months])

    def build_weighted_sum(weights: np.ndarray) -> str:
        return f"coalesce(sum(get({array_literal(weights)}, _slot) * double(value)), 0)"

    start_month = f"trunc(date({literal(as_of_date)}), 'MM')"
    indexed_df = monthly_totals.selectExpr(
        "*", f"{history_months} + int(months_between(month, {start_month})) AS _slot"
    )
    fitted_df = indexed_df.groupBy(*by).agg(
        *to_columns(
            f"array({join_with_commas(map(build_weighted_sum, design_matrix[history_months:] @ pseudoinverse))}) AS _values",
            f"{build_weighted_sum(pseudoinverse[1])} AS trend",
        )
    )
    forecasts_df = fitted_df.selectExpr("*", "posexplode(_values) AS (_step, forecast)")
    return forecasts_df.selectExpr(
        *by, f"add_months({start_month}, _step) AS month", "forecast", "trend"
    )
