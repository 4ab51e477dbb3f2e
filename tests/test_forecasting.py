"""Test forecast scoring, blend weights, horizon features, baselines and checkpoint recovery."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_column, day
from tidebook.config import TIMELINE
from tidebook.forecasting.baselines import (
    tuned_baseline_forecast,
    weekday_average_forecast,
)
from tidebook.forecasting.state import build_horizon_calendar
from tidebook.operators import blending
from tidebook.operators.training import lag_same_day_features
from tidebook.plans.resumable import ResumableForecast
from tidebook.queries.common import load_flow_series
from tidebook.schemas import CITY_KEYS
from tidebook.session import create_local_dataframe
from tidebook.sources.calendars import build_holiday_table
from tidebook.sources.scratch import materialize
from tidebook.sources.warehouse import Warehouse


def test_daily_scores(spark):
    pairs = [(100, 100), (100, 115), (100, 130), (100, 500), (0, 0.15), (-100, -70)]
    rows = [
        {"n": n, "actual": actual, "predicted": predicted}
        for n, (actual, predicted) in enumerate(pairs)
    ]
    scored_df = blending.add_daily_scores(
        create_local_dataframe(spark, rows, "n int, actual double, predicted double")
    )
    assert collect_column(scored_df, "score", ["n"]) == pytest.approx(
        [10, 5, 0, 0, 5, 20]
    )


def test_selects_best_weights_and_breaks_ties_by_smallest_weights(spark):
    rows = [
        {"city": city, "target": target, "actual": 100, "a": a, "b": b, "c": c}
        for city, (a, b, c) in {
            1: (100, 100, 100),
            2: (100, 120, 110),
            None: (110, 105, 200),
        }.items()
        for target in ("purchase", "redeem")
    ]
    predictions_df = create_local_dataframe(
        spark,
        rows,
        "city int, target string, actual double, a double, b double, c double",
    )
    best_by_city = {
        row.city: row
        for row in blending.select_best_weights(
            predictions_df, CITY_KEYS, ["a", "b", "c"]
        ).collect()
    }
    assert len(blending.WEIGHT_GRID) == 30
    assert {city: row[1:4] for city, row in best_by_city.items()} == {
        1: (1, 1, 8),
        2: (7, 1, 2),
        None: (5, 4, 1),
    }
    assert best_by_city[1].total_score == pytest.approx(10)


def test_horizon_calendar_ignores_holidays_outside_horizon_unless_causal(spark):
    default_df, causal_df = (
        build_horizon_calendar(build_holiday_table(spark), TIMELINE, is_causal)
        for is_causal in (False, True)
    )
    assert collect_column(default_df, "days_since_holiday")[:9] == [
        30,
        30,
        30,
        30,
        30,
        0,
        0,
        0,
        1,
    ]
    assert collect_column(default_df, "days_to_holiday")[:9] == [
        5,
        4,
        3,
        2,
        1,
        0,
        0,
        0,
        30,
    ]
    assert (
        collect_column(causal_df, "days_since_holiday")[0],
        collect_column(causal_df, "days_to_holiday")[8],
    ) == (91, 0)


def test_baselines_support_series_without_grouping_keys(spark, odd_folder):
    city_series_df = materialize(
        load_flow_series(spark, odd_folder, CITY_KEYS), "series"
    )
    for forecast_fn in (tuned_baseline_forecast, weekday_average_forecast):
        expected_df = (
            forecast_fn(city_series_df, CITY_KEYS, TIMELINE)
            .filter("city = 10")
            .drop("city")
        )
        assert_same_rows(
            forecast_fn(city_series_df.filter("city = 10").drop("city"), (), TIMELINE),
            expected_df,
        )


def test_forecast_resumes_from_last_committed_checkpoint(
    spark, odd_folder, warehouse, tmp_path
):
    series_df = load_flow_series(spark, odd_folder, CITY_KEYS)
    uninterrupted_run = ResumableForecast(
        Warehouse(spark, str(tmp_path / "unbroken")), CITY_KEYS, days_per_commit=30
    )
    uninterrupted_run.start(series_df)
    interrupted_run = ResumableForecast(warehouse, CITY_KEYS)
    interrupted_run.start(series_df)
    partial_forecast_df = interrupted_run.advance(until_step=4)
    # Simulate an uncommitted checkpoint by writing it without a _SUCCESS marker.
    uncommitted_writer = partial_forecast_df.drop("step").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(warehouse.path("through_step_19"))

    resumed_run = ResumableForecast(warehouse, CITY_KEYS)
    resumed_run.start(series_df.filter("assert_true(purchase IS NULL) IS NULL"))
    assert resumed_run.finished_steps() == 4
    assert_same_rows(resumed_run.advance(), uninterrupted_run.advance(), tolerance=0)
