"""Assembly of the training table and the model inputs derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.feature_names import (
    FEATURES,
    LAG_DAYS,
    MODEL_INPUTS,
    SAME_DAY_FEATURES,
    WEEKS_BACK,
    get_target_features,
)
from tidebook.functions.dates import date_between, date_literal
from tidebook.functions.sql import to_select_exprs, array_of, over, stack_rows
from tidebook.operators import windows
from tidebook.operators.day_features import (
    add_calendar_features,
    add_holiday_features,
    add_market_features,
)
from tidebook.operators.joins import join_date_range
from tidebook.operators.series import build_daily_series, build_recent_segment_series
from tidebook.operators.structure import (
    FEATURE_MEASURES,
    add_flow_ratio,
    add_structure_features,
)
from tidebook.schemas import CATEGORY_COLUMNS, DATE, TARGET_COLUMNS
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.tables import FundTables

IS_TRAIN = "split = 'train'"
IS_VALID = "split = 'valid'"

# Array column -> the numbered feature columns that `pack_feature_arrays` packs into it.
_ARRAY_FEATURE_GROUPS = {
    **{
        f"{target}_lags": [f"{target}_lag_{days}" for days in LAG_DAYS]
        for target in TARGET_COLUMNS
    },
    **{
        f"{target}_weekdays": [f"{target}_weekday_{weeks}" for weeks in WEEKS_BACK]
        for target in TARGET_COLUMNS
    },
    "categories": list(CATEGORY_COLUMNS),
}


def assemble_training_table(
    series: DataFrame, day_features: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Assemble both targets and all 77 features for each series and date.

    `series` must be gap-free, and `day_features` holds the calendar, holiday and market columns for each date. The
    other five feature families are computed in one pass over the series, so the only join is with that small table.
    """
    features = add_flow_ratio(add_structure_features(series))
    for add_features in (
        windows.rolling_std,
        windows.rolling_extremes,
        windows.lag_features,
        windows.rolling_mean,
        windows.change_rates,
        windows.same_weekday,
    ):
        features = add_features(features, keys)
    with_day_features = join_date_range(
        features, day_features, timeline.history_start, timeline.history_end
    )
    return with_day_features.selectExpr(*keys, DATE, *TARGET_COLUMNS, *FEATURES)


def build_history_day_features(tables: FundTables, timeline: Timeline) -> DataFrame:
    """Build the calendar, holiday and market features for every date in the history period."""
    holidays = tables.holidays
    date_spine = build_date_spine(
        holidays.sparkSession, timeline.history_start, timeline.history_end
    )
    market_features = add_market_features(
        date_spine, tables.fund_yield, tables.interbank_rate
    )
    return add_calendar_features(add_holiday_features(market_features, holidays))


def build_training_table_from_inputs(
    tables: FundTables, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Build the training table directly from the input tables in a single query plan."""
    series = build_daily_series(tables, keys, timeline, FEATURE_MEASURES)
    return assemble_training_table(
        series, build_history_day_features(tables, timeline), keys, timeline
    )


def build_last_day_features(
    tables: FundTables, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Build each profile segment's market and structure features for the last history date from that day's amounts."""
    last_day = timeline.history_end
    totals = build_recent_segment_series(
        tables, keys, timeline, last_day, FEATURE_MEASURES
    )
    market_features = add_market_features(
        build_date_spine(totals.sparkSession, last_day, last_day),
        tables.fund_yield,
        tables.interbank_rate,
    )
    return join_date_range(
        add_structure_features(totals), market_features, last_day, last_day
    )


def lag_same_day_features(training: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lag the 18 same-day features by one day to prevent target leakage."""
    lag_exprs = {
        name: f"lag({name}) {over(keys)}" if name in SAME_DAY_FEATURES else name
        for name in training.columns
    }
    return training.selectExpr(*to_select_exprs(lag_exprs))


def pack_feature_arrays(table: DataFrame) -> DataFrame:
    """Pack the lag, same-weekday and category columns into five arrays for a narrower, more readable view."""
    column_to_array = {
        column: name
        for name, columns in _ARRAY_FEATURE_GROUPS.items()
        for column in columns
    }
    output_columns = dict.fromkeys(
        column_to_array.get(column, column) for column in table.columns
    )
    pack_exprs = {
        name: (
            array_of(_ARRAY_FEATURE_GROUPS[name])
            if name in _ARRAY_FEATURE_GROUPS
            else name
        )
        for name in output_columns
    }
    return table.selectExpr(*to_select_exprs(pack_exprs))


def add_time_split(training: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep the dates from the end of the warm-up to the end of history, and add `split`: 'train' or 'valid'."""
    split_expr = (
        f"IF({DATE} < {date_literal(timeline.valid_start)}, 'train', 'valid') AS split"
    )
    return training.filter(
        date_between(timeline.train_start, timeline.history_end)
    ).selectExpr("*", split_expr)


def impute_feature_expr(column: str) -> str:
    """Build SQL that casts a feature to double and imputes nulls with 0 for use as a model input."""
    return f"coalesce(double({column}), 0D)"


def impute_features(training: DataFrame) -> DataFrame:
    """Apply `impute_feature_expr` to every feature. Doubles are also much cheaper to store than decimals."""
    impute_exprs = {
        name: impute_feature_expr(name) if name in FEATURES else name
        for name in training.columns
    }
    return training.selectExpr(*to_select_exprs(impute_exprs))


def examples(
    training: DataFrame,
    passthrough_columns: Sequence[str],
    timeline: Timeline,
    targets: Sequence[str] = TARGET_COLUMNS,
) -> DataFrame:
    """Build long-format examples for model fitting and scoring, with one row per series, date and target.

    Each row has `passthrough_columns`, the date, `target`, `split`, `label` and the 55 model inputs as `features`.
    """
    exprs_by_target = {
        target: {
            "label": impute_feature_expr(target),
            "features": array_of(get_target_features(target).values()),
        }
        for target in targets
    }
    with_split = add_time_split(impute_features(training), timeline)
    unpivoted = with_split.selectExpr(
        *passthrough_columns, DATE, "split", stack_rows("target", exprs_by_target)
    )
    return unpivoted.selectExpr(
        *passthrough_columns, DATE, "target", "split", "label", "features"
    )


def build_design_matrix(
    training: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Build the examples with the `features` array expanded into one named column per model input."""
    input_exprs = {
        name: f"features[{index}]" for index, name in enumerate(MODEL_INPUTS)
    }
    return examples(training, keys, timeline).selectExpr(
        "* EXCEPT (features)", *to_select_exprs(input_exprs)
    )
