"""Queries for feature families, training tables and model input.

Training tables are stored with flat columns and returned with lags, same-weekday values and categories as arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE
from tidebook.feature_names import (
    FEATURES,
    LAG_FEATURES,
    ROLLING_FEATURES,
    STRUCTURE_FEATURES,
    TREND_FEATURES,
    WEEKDAY_FEATURES,
)
from tidebook.functions.sql import to_select_exprs
from tidebook.models.moments import standardize
from tidebook.operators import day_features, training, windows
from tidebook.operators.ledger import deduplicate_ledger, filter_to_history
from tidebook.operators.rollup import aggregate_by_segment
from tidebook.operators.series import build_account_series
from tidebook.operators.structure import (
    FEATURE_MEASURES,
    add_flow_ratio,
    add_structure_features,
)
from tidebook.plans.features import run_features, store_training_table
from tidebook.queries.common import (
    load_flow_series,
    materialize_training_table,
    training_rows,
)
from tidebook.schemas import CITY_KEYS, USER_KEYS, DATE, TARGET_COLUMNS, USER_ID
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute date parts, calendar flags and holiday distances for each day of the history and forecast periods."""
    calendar_df = day_features.add_calendar_features(
        build_date_spine(spark, TIMELINE.history_start, TIMELINE.forecast_end)
    )
    return day_features.add_holiday_features(
        calendar_df, FundTables.in_folder(spark, folder).holidays
    )


def market_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published yields and interbank rates as of each day of the history and forecast periods."""
    tables = FundTables.in_folder(spark, folder)
    date_spine = build_date_spine(spark, TIMELINE.history_start, TIMELINE.forecast_end)
    return day_features.add_market_features(
        date_spine, tables.fund_yield, tables.interbank_rate
    )


def ledger_asof_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Join each deduplicated ledger row to the yields and interbank rates as of its report date."""
    tables = FundTables.in_folder(spark, folder)
    ledger_df = deduplicate_ledger(tables.ledger.select(USER_ID, DATE, *TARGET_COLUMNS))
    return day_features.join_rates_asof(
        ledger_df, tables.fund_yield, tables.interbank_rate
    )


def segment_structure_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute channel shares, per-user amounts and shares of transacting users by sex, zodiac sign and day."""
    tables = FundTables.in_folder(spark, folder)
    keys = ("sex", "constellation")
    totals = aggregate_by_segment(
        filter_to_history(tables.ledger, TIMELINE),
        tables.profile,
        keys,
        FEATURE_MEASURES,
    )
    return add_structure_features(totals).selectExpr(*keys, DATE, *STRUCTURE_FEATURES)


def user_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily series with eight lags of both targets; `has_row` is 0 on gap-filled days."""
    series = build_account_series(
        FundTables.in_folder(spark, folder).ledger,
        TIMELINE,
        (*TARGET_COLUMNS, "active_users"),
    )
    lagged_df = windows.lag_features(series, USER_KEYS)
    return lagged_df.selectExpr(
        USER_ID, DATE, "int(active_users) AS has_row", *TARGET_COLUMNS, *LAG_FEATURES
    )


def user_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing mean, standard deviation, minimum and maximum of each account's flows."""
    series = load_flow_series(spark, folder, USER_KEYS)
    for add_features in (
        windows.rolling_std,
        windows.rolling_mean,
        windows.rolling_extremes,
    ):
        series = add_features(series, USER_KEYS)
    return series.selectExpr(USER_ID, DATE, *ROLLING_FEATURES)


def user_same_weekday_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's same-weekday flows for the previous four weeks, along with their mean."""
    return windows.same_weekday(
        load_flow_series(spark, folder, USER_KEYS), USER_KEYS
    ).selectExpr(USER_ID, DATE, *WEEKDAY_FEATURES)


def user_trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's day-over-day and week-over-week change rates and purchase-to-redemption ratio."""
    change_rates_df = windows.change_rates(
        load_flow_series(spark, folder, USER_KEYS), USER_KEYS
    )
    return add_flow_ratio(change_rates_df).selectExpr(USER_ID, DATE, *TREND_FEATURES)


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job for the fund-level series and return its training table."""
    result = run_features(
        FundTables.in_folder(spark, folder), Warehouse.scratch(spark, "features")
    )
    return training.pack_feature_arrays(result.training)


def city_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the city-level training table."""
    warehouse = Warehouse.scratch(spark, "features")
    return training.pack_feature_arrays(
        store_training_table(FundTables.in_folder(spark, folder), warehouse, CITY_KEYS)
    )


def user_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the account-level training table."""
    warehouse = Warehouse.scratch(spark, "features")
    return training.pack_feature_arrays(
        store_training_table(FundTables.in_folder(spark, folder), warehouse, USER_KEYS)
    )


def causal_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the city-level training table with same-day features lagged to prevent target leakage."""
    causal_df = training.lag_same_day_features(
        training_rows(spark, folder, CITY_KEYS), CITY_KEYS
    )
    return training.pack_feature_arrays(
        Warehouse.scratch(spark, "features").write("causal_training", causal_df)
    )


def city_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix per city, day and target: split, label and 55 features with nulls imputed as 0."""
    return training.build_design_matrix(
        training_rows(spark, folder, CITY_KEYS), CITY_KEYS, TIMELINE
    )


def city_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the 77 city-level features to z-scores using statistics from the training split only."""
    split_df = training.add_time_split(
        materialize_training_table(spark, folder, CITY_KEYS), TIMELINE
    )
    imputed_df = split_df.selectExpr(
        *CITY_KEYS,
        DATE,
        "split",
        *to_select_exprs(
            {name: training.impute_feature_expr(name) for name in FEATURES}
        ),
    )
    return training.pack_feature_arrays(
        standardize(imputed_df, FEATURES, fit_on=training.IS_TRAIN)
    )
