"""Lag and rolling-window features for daily time series.

Each operator adds columns to a gap-free series with no nulls. All share the same window partitioning and ordering, so
chaining them costs one sort and at most one shuffle. Trailing frames exclude the current day and are partial near the
start of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.feature_names import (
    CHANGE_DAYS,
    MIN_MAX_DAYS,
    LAG_DAYS,
    MEAN_DAYS,
    STD_DAYS,
    WEEKS_BACK,
)
from tidebook.functions.money import mean_ignoring_nulls, relative_change
from tidebook.functions.sql import to_select_exprs, over
from tidebook.schemas import TARGET_COLUMNS


def _earlier(series: DataFrame, column: str, days: int, keys: Sequence[str]) -> str:
    """Return an expression for `column` lagged by `days`, reusing an existing lag column if present."""
    lag_column = f"{column}_lag_{days}"
    return (
        lag_column
        if lag_column in series.columns
        else f"lag({column}, {days}) {over(keys)}"
    )


def _trailing_window(days: int, keys: Sequence[str]) -> str:
    return over(keys, f"ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING")


def _prepare_rolling_sums(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str], days: Sequence[int]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the series with running totals, and expressions that derive the `add_rolling_sums` columns from them.

    The expressions share no intermediate column. Spark would compute such a column in a separate projection, and
    every projection of a wide row decodes and re-encodes all of its decimals.
    """
    running_exprs = {"day_number": f"row_number() {over(keys)}"}
    rolling_exprs = {f"days_{n}": f"least(day_number - 1, {n})" for n in days}
    for column in columns:
        for offset in (0, *days):
            frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {offset + 1} PRECEDING"
            running_exprs[f"{column}_before_{offset}"] = (
                f"sum({column}) {over(keys, frame)}"
            )
        rolling_exprs |= {
            f"{column}_sum_{n}": f"{column}_before_0 - coalesce({column}_before_{n}, 0)"
            for n in days
        }
    return series.selectExpr("*", *to_select_exprs(running_exprs)), rolling_exprs


def _mean(total: str, days: str) -> str:
    return f"try_divide(double({total}), {days})"


def lag_features(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Add `<column>_lag_<n>`: the value n days earlier, null before the series starts."""
    lag_exprs = {
        f"{column}_lag_{n}": _earlier(series, column, n, keys)
        for column in columns
        for n in days
    }
    return series.selectExpr("*", *to_select_exprs(lag_exprs))


def add_rolling_sums(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = MEAN_DAYS,
) -> DataFrame:
    """Add `<column>_sum_<n>`, the exact sum of the previous n days, and `days_<n>`, the number of days in the frame.

    Spark recomputes a sliding frame for every row but updates a running total incrementally. Decimal subtraction is
    exact, so the difference of two running totals gives the same sum.
    """
    totals, rolling_exprs = _prepare_rolling_sums(series, keys, columns, days)
    return totals.selectExpr(*series.columns, *to_select_exprs(rolling_exprs))


def rolling_mean_exprs(columns: Sequence[str], days: Sequence[int]) -> list[str]:
    """Return select expressions that derive `<column>_mean_<n>` from the `add_rolling_sums` columns."""
    return to_select_exprs(
        {
            f"{c}_mean_{n}": _mean(f"{c}_sum_{n}", f"days_{n}")
            for c in columns
            for n in days
        }
    )


def rolling_mean(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = MEAN_DAYS,
) -> DataFrame:
    """Add `<column>_mean_<n>`: the mean of the previous n days."""
    totals, rolling_exprs = _prepare_rolling_sums(series, keys, columns, days)
    mean_exprs = {
        f"{c}_mean_{n}": _mean(
            rolling_exprs[f"{c}_sum_{n}"], rolling_exprs[f"days_{n}"]
        )
        for c in columns
        for n in days
    }
    return totals.selectExpr(*series.columns, *to_select_exprs(mean_exprs))


def rolling_std(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = STD_DAYS,
) -> DataFrame:
    """Add `<column>_std_<n>`: the population standard deviation of the previous n days."""
    std_exprs = {
        f"{column}_std_{n}": f"stddev_pop(double({column})) {_trailing_window(n, keys)}"
        for column in columns
        for n in days
    }
    return series.selectExpr("*", *to_select_exprs(std_exprs))


def rolling_extremes(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = MIN_MAX_DAYS,
) -> DataFrame:
    """Add `<column>_max_<n>` and `<column>_min_<n>` over the previous n days."""
    min_max_exprs = {
        f"{column}_{agg_func}_{n}": f"{agg_func}({column}) {_trailing_window(n, keys)}"
        for column in columns
        for n in days
        for agg_func in ("max", "min")
    }
    return series.selectExpr("*", *to_select_exprs(min_max_exprs))


def same_weekday(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    weeks: Sequence[int] = WEEKS_BACK,
) -> DataFrame:
    """Add `<column>_weekday_<k>`, the value k weeks earlier, and `<column>_weekday_mean`, their mean ignoring nulls."""
    lag_exprs = {
        f"{column}_weekday_{k}": _earlier(series, column, 7 * k, keys)
        for column in columns
        for k in weeks
    }
    mean_exprs = {
        f"{column}_weekday_mean": mean_ignoring_nulls(
            [f"{column}_weekday_{k}" for k in weeks]
        )
        for column in columns
    }
    return series.selectExpr("*", *to_select_exprs(lag_exprs)).selectExpr(
        "*", *to_select_exprs(mean_exprs)
    )


def change_rates(
    series: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = TARGET_COLUMNS,
    days: Sequence[int] = CHANGE_DAYS,
) -> DataFrame:
    """Add `<column>_change_<n>`: the relative change from n days earlier, or 0 unless the earlier value is positive."""
    change_exprs = {
        f"{column}_change_{n}": relative_change(
            column, _earlier(series, column, n, keys)
        )
        for column in columns
        for n in days
    }
    return series.selectExpr("*", *to_select_exprs(change_exprs))
