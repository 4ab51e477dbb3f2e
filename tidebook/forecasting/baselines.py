"""Baseline forecasts that require no fitted model, used to benchmark the ensemble."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.forecasting.forecasters import BaselineBlend
from tidebook.forecasting.recursion import recursive_forecast
from tidebook.forecasting.state import build_end_of_history_state
from tidebook.functions.dates import date_between, date_literal
from tidebook.functions.sql import to_agg_columns
from tidebook.operators.blending import (
    BASELINES,
    WEIGHT_COLUMNS,
    predict_baselines,
    select_best_weights,
)
from tidebook.operators.joins import join_null_safe
from tidebook.schemas import DATE, TARGET_COLUMNS


def weekday_average_forecast(
    series: DataFrame, keys: Sequence[str], timeline: Timeline, weeks: int = 4
) -> DataFrame:
    """Forecast each day as the exact mean of the same weekday over the last `weeks` weeks of history."""
    start = date_literal(timeline.forecast_start)
    recent_df = series.filter(
        date_between(
            timeline.forecast_start - timedelta(weeks=weeks), timeline.history_end
        )
    )
    weekday_avg_df = (
        recent_df.selectExpr("*", f"pmod(datediff({DATE}, {start}), 7) AS first_offset")
        .filter(f"first_offset < {timeline.horizon_days}")
        .groupBy(*keys, "first_offset")
        .agg(*to_agg_columns(**{target: f"avg({target})" for target in TARGET_COLUMNS}))
    )
    horizon_df = weekday_avg_df.selectExpr(
        "*", f"explode(sequence(first_offset, {timeline.horizon_days - 1}, 7)) AS ahead"
    )
    return horizon_df.selectExpr(
        *keys, f"date_add({start}, ahead) AS {DATE}", *TARGET_COLUMNS
    )


def predict_validation_baselines(
    series: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Compute baseline predictions for the validation period from actuals, using 0 where history is insufficient."""
    predictions_df = predict_baselines(series, keys).filter(
        date_between(timeline.valid_start, timeline.history_end)
    )
    return predictions_df.fillna(0.0, list(BASELINES))


def tuned_baseline_forecast(
    series: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Forecast each series with the baseline weights that scored best in its validation. Scans `series` twice."""
    weights_df = select_best_weights(
        predict_validation_baselines(series, keys, timeline), keys, BASELINES
    )
    state_df = join_null_safe(
        build_end_of_history_state(series, keys, timeline),
        weights_df.select(*keys, *WEIGHT_COLUMNS),
        keys,
    )
    forecast_df = recursive_forecast(
        state_df,
        [*keys, *WEIGHT_COLUMNS],
        BaselineBlend(weights=None),
        timeline.horizon_days,
    )
    return forecast_df.select(*keys, DATE, *WEIGHT_COLUMNS, *TARGET_COLUMNS)
