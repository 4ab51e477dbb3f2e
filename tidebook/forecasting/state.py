"""Initial forecast state (one row per series with its last 30 days) and exogenous features known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.feature_names import (
    CALENDAR_FEATURES,
    HOLIDAY_FEATURES,
    LOOKBACK_DAYS,
    MARKET_FEATURES,
    STRUCTURE_FEATURES,
)
from tidebook.functions.dates import date_between, date_literal
from tidebook.functions.sql import to_agg_columns, to_select_exprs, struct_of
from tidebook.operators.day_features import add_calendar_features, add_holiday_features
from tidebook.operators.joins import join_date_range
from tidebook.operators.series import get_lookback_start, select_recent_rows
from tidebook.operators.training import impute_feature_expr
from tidebook.schemas import USER_KEYS, DATE, TARGET_COLUMNS
from tidebook.sources.calendars import build_date_spine

HISTORY_COLUMNS = tuple(f"{target}_history" for target in TARGET_COLUMNS)
# Unknown for future dates, so they are forward-filled from the last observed day.
FORWARD_FILLED_FEATURES = MARKET_FEATURES + STRUCTURE_FEATURES
# Days to or since a holiday when the horizon has no holiday in that direction.
DEFAULT_HOLIDAY_DISTANCE = 30


def build_history_state(
    df: DataFrame,
    keys: Sequence[str],
    as_of: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one row per series with `first_date`, `last_date`, `as_of` and each target's 30 values up to `as_of`.

    Values are ordered oldest first. Days before the series' first row are null; later days with no row or amount
    are 0. Exact duplicate rows do not affect the result. `as_of` is a SQL expression over the keys and defaults to
    each series' last date. If it is given, no row may be dated after it, and only the 30 days ending on it are
    shuffled. `extra_columns` are taken from the latest row.
    """
    entry_expr = f"struct({DATE}, {struct_of(TARGET_COLUMNS)})"
    if as_of is not None:
        entry_expr = (
            f"IF(datediff({as_of}, {DATE}) < {LOOKBACK_DAYS}, {entry_expr}, NULL)"
        )
    agg_columns = to_agg_columns(
        first_date=f"min({DATE})",
        last_date=f"max({DATE})",
        days=f"map_from_entries(collect_set({entry_expr}))",
        **{name: f"max_by({name}, {DATE})" for name in extra_columns},
    )
    series_df = df.groupBy(*keys).agg(*agg_columns).filter("first_date IS NOT NULL")
    history_exprs = {
        f"{target}_history": (
            f"transform(sequence({LOOKBACK_DAYS - 1}, 0, -1), age -> "
            f"IF(date_sub(as_of, age) < first_date, NULL, coalesce(days[date_sub(as_of, age)].{target}, 0)))"
        )
        for target in TARGET_COLUMNS
    }
    as_of_df = series_df.selectExpr("*", f"{as_of or 'last_date'} AS as_of")
    return as_of_df.selectExpr(
        *keys,
        "first_date",
        "last_date",
        "as_of",
        *to_select_exprs(history_exprs),
        *extra_columns,
    )


def get_lookback_rows(
    series: DataFrame,
    keys: Sequence[str],
    timeline: Timeline,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows in the lookback window, with both targets and `extra_columns` imputed as model inputs."""
    recent_df = series.filter(
        date_between(get_lookback_start(timeline.forecast_start), timeline.history_end)
    )
    return recent_df.selectExpr(
        *keys,
        DATE,
        *to_select_exprs(
            {
                name: impute_feature_expr(name)
                for name in (*TARGET_COLUMNS, *extra_columns)
            }
        ),
    )


def build_end_of_history_state(
    series: DataFrame,
    keys: Sequence[str],
    timeline: Timeline,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the state as of `history_end` from gap-free series, dropping any series that ends earlier."""
    end_date_expr = date_literal(timeline.history_end)
    lookback_df = get_lookback_rows(series, keys, timeline, extra_columns)
    return build_history_state(lookback_df, keys, end_date_expr, extra_columns).filter(
        f"last_date = {end_date_expr}"
    )


def build_active_account_state(ledger_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Build the state as of `history_end` for every account with a ledger row in the validation period."""
    start_date = min(timeline.valid_start, get_lookback_start(timeline.forecast_start))
    recent_df = select_recent_rows(ledger_df, timeline, start_date)
    imputed_df = recent_df.selectExpr(
        *USER_KEYS,
        DATE,
        *to_select_exprs(
            {target: impute_feature_expr(target) for target in TARGET_COLUMNS}
        ),
    )
    state_df = build_history_state(
        imputed_df, USER_KEYS, date_literal(timeline.history_end)
    )
    return state_df.filter(f"last_date >= {date_literal(timeline.valid_start)}")


def build_horizon_calendar(
    holidays_df: DataFrame, timeline: Timeline, causal: bool = False
) -> DataFrame:
    """Build the calendar and holiday features for the forecast horizon.

    By default, only holidays within the horizon are used and null distances are filled with 30. A `causal` forecast
    matches training: all holidays are used and null distances are filled with 0.
    """
    start = timeline.forecast_start
    end = timeline.forecast_end
    selected_holidays_df = (
        holidays_df
        if causal
        else holidays_df.filter(date_between(start, end, "holiday_date"))
    )
    calendar_df = add_holiday_features(
        add_calendar_features(build_date_spine(holidays_df.sparkSession, start, end)),
        selected_holidays_df,
    )
    return calendar_df.fillna(
        0 if causal else DEFAULT_HOLIDAY_DISTANCE, list(HOLIDAY_FEATURES)
    )


def build_exogenous_features(
    training_df: DataFrame,
    holidays_df: DataFrame,
    keys: Sequence[str],
    timeline: Timeline,
) -> DataFrame:
    """Build the 32 features that do not depend on earlier predictions, for each series and forecast day."""
    last_day_df = training_df.filter(f"{DATE} = {date_literal(timeline.history_end)}")
    imputed_df = last_day_df.selectExpr(
        *keys,
        DATE,
        *to_select_exprs(
            {name: impute_feature_expr(name) for name in FORWARD_FILLED_FEATURES}
        ),
    )
    steps_df = imputed_df.selectExpr(
        "*", f"explode(sequence(1, {timeline.horizon_days})) AS step"
    )
    horizon_df = steps_df.selectExpr(
        *keys, f"date_add({DATE}, step) AS {DATE}", *FORWARD_FILLED_FEATURES
    )
    joined_df = join_date_range(
        horizon_df,
        build_horizon_calendar(holidays_df, timeline),
        timeline.forecast_start,
        timeline.forecast_end,
    )
    return joined_df.selectExpr(
        *keys, DATE, *CALENDAR_FEATURES, *HOLIDAY_FEATURES, *FORWARD_FILLED_FEATURES
    )
