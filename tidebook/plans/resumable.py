"""A recursive baseline forecast that checkpoints its progress so it can resume after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tidebook.config import TIMELINE, Timeline
from tidebook.forecasting.forecasters import BaselineBlend
from tidebook.forecasting.recursion import recursive_forecast
from tidebook.forecasting.state import build_end_of_history_state, get_lookback_rows
from tidebook.functions.dates import date_literal
from tidebook.operators.joins import union_all
from tidebook.schemas import DATE, TARGET_COLUMNS
from tidebook.sources.warehouse import Warehouse

_OBSERVED_TABLE = "observed_days"
_CHECKPOINT_TABLE_PREFIX = "through_step_"


@dataclass(frozen=True)
class ResumableForecast:
    """A forecast stored as the observed lookback rows plus one checkpoint table per batch of forecast days.

    Forecasts are stored unrounded, so they serve directly as history for the next batch. A batch is committed only
    once its table is fully written.
    """

    warehouse: Warehouse
    keys: Sequence[str]
    timeline: Timeline = TIMELINE
    days_per_commit: int = 15

    def start(self, series: DataFrame) -> None:
        """Write the lookback rows of the gap-free `series`, unless they are already stored."""
        if not self.warehouse.has(_OBSERVED_TABLE):
            self.warehouse.write(
                _OBSERVED_TABLE, get_lookback_rows(series, self.keys, self.timeline)
            )

    def advance(self, until_step: int | None = None) -> DataFrame:
        """Forecast the remaining days up to `until_step` (default: the full horizon) and return all completed days."""
        horizon = self.timeline.horizon_days
        target_step = horizon if until_step is None else min(until_step, horizon)
        while (completed_steps := self.finished_steps()) < target_step:
            batch_days = min(self.days_per_commit, target_step - completed_steps)
            batch_timeline = self.timeline.ending(
                self.timeline.history_end + timedelta(days=completed_steps)
            )
            state = build_end_of_history_state(
                self._stored_days(), self.keys, batch_timeline
            )
            forecast = recursive_forecast(state, self.keys, BaselineBlend(), batch_days)
            self.warehouse.write(
                f"{_CHECKPOINT_TABLE_PREFIX}{completed_steps + batch_days}",
                forecast.select(*self.keys, DATE, *TARGET_COLUMNS),
            )
        step_expr = (
            f"datediff({DATE}, {date_literal(self.timeline.history_end)}) AS step"
        )
        return (
            self._stored_days()
            .selectExpr(*self.keys, DATE, step_expr, *TARGET_COLUMNS)
            .filter("step > 0")
        )

    def finished_steps(self) -> int:
        return max(
            (
                int(name.removeprefix(_CHECKPOINT_TABLE_PREFIX))
                for name in self._stretches()
            ),
            default=0,
        )

    def _stretches(self) -> list[str]:
        return [
            name
            for name in self.warehouse.names()
            if name.startswith(_CHECKPOINT_TABLE_PREFIX)
        ]

    def _stored_days(self) -> DataFrame:
        observed = self.warehouse.read(_OBSERVED_TABLE)
        return union_all(
            [
                observed,
                *(
                    self.warehouse.read(name, observed.schema)
                    for name in self._stretches()
                ),
            ]
        )
