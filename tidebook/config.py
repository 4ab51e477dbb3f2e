"""Job configuration: date ranges and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Timeline:
    """Date boundaries of the warm-up, training, validation and forecast periods.

    Days before `train_start` are only used to compute lag features. `history_end` is the last observed day.
    """

    history_start: date = date(2013, 7, 1)
    train_start: date = date(2013, 8, 1)
    valid_start: date = date(2014, 8, 1)
    history_end: date = date(2014, 8, 31)
    horizon_days: int = 30

    def __post_init__(self) -> None:
        if (
            not self.history_start
            <= self.train_start
            < self.valid_start
            <= self.history_end
        ):
            raise ValueError(
                f"expected history_start <= train_start < valid_start <= history_end, got {self}"
            )
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")

    @property
    def forecast_start(self) -> date:
        return self.history_end + timedelta(days=1)

    @property
    def forecast_end(self) -> date:
        return self.history_end + timedelta(days=self.horizon_days)

    def opening(self, days: int) -> Timeline:
        """Return a timeline of the first `days` days (at least two), whose features do not depend on later days."""
        last_day = self.history_start + timedelta(days=days - 1)
        return replace(
            self,
            train_start=self.history_start,
            valid_start=last_day,
            history_end=last_day,
        )

    def ending(self, end_date: date) -> Timeline:
        """Return the timeline as of `end_date`, with a validation period of the same length."""
        return replace(
            self,
            history_end=end_date,
            valid_start=end_date - (self.history_end - self.valid_start),
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree model with squared loss.

    The splits of `trees_per_pass` trees are chosen together from the same residuals, which reduces the number of data
    passes by that factor. With a value of 1, each tree's splits use the residuals left by the previous tree.
    """

    max_depth: int
    row_fraction: float = 1.0
    feature_fraction: float = 0.8
    learning_rate: float = 0.05
    min_leaf_rows: int = 10
    max_bins: int = 128
    trees_per_pass: int = 20
    seed: int = 42


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the three ensemble members.

    Member a is limited to 32 leaves by its depth and trains on all rows; member b is deeper and subsamples rows.
    Boosting stops early after `patience` trees without a better validation error, or at `round_limit` trees.
    """

    member_a: TreeSettings = TreeSettings(max_depth=5)
    member_b: TreeSettings = TreeSettings(max_depth=6, row_fraction=0.8)
    round_limit: int = 2000
    patience: int = 100
    ridge_penalty: float = 100.0

    def __post_init__(self) -> None:
        if self.round_limit < 1 or self.patience < 1 or self.ridge_penalty <= 0:
            raise ValueError("round_limit, patience and ridge_penalty must be positive")

    @property
    def tree_members(self) -> dict[str, TreeSettings]:
        return {"a": self.member_a, "b": self.member_b}


TIMELINE = Timeline()
MODEL_SETTINGS = ModelSettings()
