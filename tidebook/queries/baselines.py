"""Scoring and forecast queries for the baseline models, which require no training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE
from tidebook.forecasting.baselines import (
    tuned_baseline_forecast,
    predict_validation_baselines,
    weekday_average_forecast,
)
from tidebook.forecasting.forecasters import BaselineBlend
from tidebook.forecasting.recursion import next_day_features, recursive_forecast
from tidebook.forecasting.state import build_active_account_state
from tidebook.functions.dates import date_between
from tidebook.operators import blending
from tidebook.operators.insights import compare_period_means
from tidebook.operators.series import (
    build_active_account_series,
    get_lookback_start,
    build_recent_segment_series,
)
from tidebook.plans.backtest import (
    baseline_backtest,
    baseline_error_by_step,
    monthly_origins,
)
from tidebook.plans.resumable import ResumableForecast
from tidebook.queries.common import load_flow_series
from tidebook.schemas import CITY_KEYS, USER_KEYS, DATE
from tidebook.sources.forecast_files import format_forecast, write_forecast
from tidebook.sources.scratch import materialize
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse


def baseline_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error and score of the same-weekday mean per city and day, excluding the warm-up period."""
    predictions = blending.predict_baselines(
        load_flow_series(spark, folder, CITY_KEYS), CITY_KEYS
    )
    eval_df = predictions.filter(
        date_between(TIMELINE.train_start, TIMELINE.history_end)
    )
    return blending.add_daily_scores(
        eval_df.selectExpr(
            *CITY_KEYS, DATE, "target", "actual", "weekday_mean AS predicted"
        )
    )


def baseline_member_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each of the three baselines per city on the validation month."""
    predictions = predict_validation_baselines(
        _build_recent_city_series(spark, folder), CITY_KEYS, TIMELINE
    )
    return blending.score_members(
        predictions, CITY_KEYS, {name: name for name in blending.BASELINES}
    )


def blend_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank all 30 weight combinations of the three baselines per city on the validation month."""
    predictions = predict_validation_baselines(
        _build_recent_city_series(spark, folder), CITY_KEYS, TIMELINE
    )
    return blending.score_weight_grid(predictions, CITY_KEYS, blending.BASELINES)


def user_best_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Select the baseline weights with the best validation score for each active account."""
    series = build_active_account_series(
        FundTables.in_folder(spark, folder).ledger, TIMELINE
    )
    return blending.select_best_weights(
        predict_validation_baselines(series, USER_KEYS, TIMELINE),
        USER_KEYS,
        blending.BASELINES,
    )


def user_baseline_r_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R-squared of the trailing 7-day mean per account, using only days with a full week of history."""
    predictions = blending.predict_baselines(
        load_flow_series(spark, folder, USER_KEYS), USER_KEYS
    )
    eval_df = predictions.filter("lag_7 IS NOT NULL").withColumnRenamed(
        "mean_7", "predicted"
    )
    return blending.compute_regression_metrics(eval_df, [*USER_KEYS, "target"])


def user_next_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 45 history-based features for each active account's first forecast day."""
    return next_day_features(
        build_active_account_state(
            FundTables.in_folder(spark, folder).ledger, TIMELINE
        ),
        USER_KEYS,
    )


def user_recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a recursive 30-day baseline forecast for each active account."""
    state = build_active_account_state(
        FundTables.in_folder(spark, folder).ledger, TIMELINE
    )
    return recursive_forecast(
        state, USER_KEYS, BaselineBlend(), TIMELINE.horizon_days
    ).drop("step")


def city_tuned_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a recursive 30-day baseline forecast with blend weights tuned per city."""
    return tuned_baseline_forecast(
        materialize(_build_recent_city_series(spark, folder), "city_series"),
        CITY_KEYS,
        TIMELINE,
    )


def resume_city_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the per-city baseline forecast in two runs, with the second resuming from persisted state only."""
    warehouse = Warehouse.scratch(spark, "resumable_forecast")
    first_run = ResumableForecast(warehouse, CITY_KEYS)
    first_run.start(_build_recent_city_series(spark, folder))
    first_run.advance(until_step=TIMELINE.horizon_days // 2)
    return ResumableForecast(warehouse, CITY_KEYS).advance()


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the recursive baseline per city, using the start of each of the last 12 months as a forecast origin."""
    origins = monthly_origins(TIMELINE, 12)
    return baseline_backtest(
        _materialize_city_series(spark, folder),
        CITY_KEYS,
        origins,
        TIMELINE.horizon_days,
    )


def forecast_error_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recursive baseline's error and bias per forecast step over the 12-month backtest."""
    origins = monthly_origins(TIMELINE, 12)
    return baseline_error_by_step(
        _materialize_city_series(spark, folder),
        CITY_KEYS,
        origins,
        TIMELINE.horizon_days,
    )


def export_forecast_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekday-average forecast to one CSV file per city and return the exported rows."""
    forecast = format_forecast(
        weekday_average_forecast(
            _build_recent_city_series(spark, folder), CITY_KEYS, TIMELINE
        )
    )
    return write_forecast(
        forecast, Warehouse.scratch(spark, "export"), CITY_KEYS, file_per_series=True
    )


def forecast_vs_last_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's forecast daily means with those of the last observed month as a sanity check."""
    series = materialize(_build_recent_city_series(spark, folder), "city_series")
    forecast = format_forecast(weekday_average_forecast(series, CITY_KEYS, TIMELINE))
    return compare_period_means(series, forecast, CITY_KEYS, TIMELINE)


def _build_recent_city_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-city series for the validation month and its lookback window."""
    tables = FundTables.in_folder(spark, folder)
    return build_recent_segment_series(
        tables, CITY_KEYS, TIMELINE, since=get_lookback_start(TIMELINE.valid_start)
    )


def _materialize_city_series(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(load_flow_series(spark, folder, CITY_KEYS), "city_series")
