"""Naive reference implementations for validating Spark job logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
from pyspark.sql import Row

from tests.support import run_duckdb_query
from tidebook.queries import features_sql

TARGETS = ("purchase", "redeem")
GRID = [
    (a, b, 10 - a - b)
    for a in range(1, 8)
    for b in range(1, 8)
    if a + b <= 8 or (a, b) in ((5, 4), (6, 3))
]
_TRAINING_SQL = {
    "fund": features_sql.BUILD_TRAINING_TABLE,
    "city": features_sql.CITY_TRAINING_TABLE,
    "causal": features_sql.CAUSAL_TRAINING_TABLE,
    "user": features_sql.USER_TRAINING_TABLE,
}
_LAGS = (1, 2, 3, 7, 14, 21, 28, 30)
_OWN_FAMILIES = ("lag", "mean", "std", "max", "min", "weekday", "change")


def add_series_id(df: pd.DataFrame) -> pd.DataFrame:
    """Add a non-null `series` key and sort by series, then by date and target where present."""
    key_col = next((name for name in ("city", "user_id") if name in df), None)
    keyed_df = df.assign(
        series=df[key_col].fillna(-1).astype("int64") if key_col else 0
    )
    return keyed_df.sort_values(
        [name for name in ("series", "report_date", "target") if name in keyed_df],
        ignore_index=True,
    )


def load_training_data(data_dir: str, grain: str) -> pd.DataFrame:
    """Load the DuckDB training table, flatten arrays to double columns, fill nulls with 0 and drop the warm-up period."""
    raw_df = run_duckdb_query(data_dir, _TRAINING_SQL[grain]).to_pandas()
    array_cols = {"categories": [f"category{n}" for n in (1, 2, 3, 4)]}
    array_cols |= {f"{t}_lags": [f"{t}_lag_{n}" for n in _LAGS] for t in TARGETS}
    array_cols |= {
        f"{t}_weekdays": [f"{t}_weekday_{n}" for n in (1, 2, 3, 4)] for t in TARGETS
    }
    flat_df = pd.concat(
        [
            raw_df,
            *(
                pd.DataFrame(raw_df[name].tolist(), columns=array_cols[name])
                for name in array_cols
            ),
        ],
        axis=1,
    )
    numeric_df = flat_df[[*TARGETS, *features_sql.FEATURES]].astype(float).fillna(0.0)
    training_df = add_series_id(
        pd.concat(
            [flat_df.iloc[:, : flat_df.columns.get_loc("purchase")], numeric_df], axis=1
        )
    )
    training_df["day"] = training_df.report_date.astype(str)
    return training_df[training_df.day >= "2013-08-01"].reset_index(drop=True)


def get_input_features(target: str) -> list[str]:
    other_target = TARGETS[1 - TARGETS.index(target)]
    excluded_prefixes = tuple(f"{other_target}_{family}_" for family in _OWN_FAMILIES)
    return [
        name for name in features_sql.FEATURES if not name.startswith(excluded_prefixes)
    ]


class ReferenceRidge:
    """Ridge regression solved as ordinary least squares, augmented with one penalty row per coefficient."""

    def __init__(self, days: pd.DataFrame, target: str) -> None:
        self.inputs = get_input_features(target)
        x = days[self.inputs].to_numpy()
        y = days[target].to_numpy()
        self.mean = x.mean(axis=0)
        self.intercept = y.mean()
        self.deviation = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 0)
        x_augmented = np.vstack([self._scaled(x), 10 * np.eye(x.shape[1])])
        self.coefficients = np.linalg.lstsq(
            x_augmented, np.append(y - y.mean(), np.zeros(x.shape[1]))
        )[0]

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / np.where(self.deviation > 0, self.deviation, np.inf)

    def predict(self, days: pd.DataFrame | dict[str, float]) -> np.ndarray:
        return (
            self._scaled(np.array([days[name] for name in self.inputs]).T)
            @ self.coefficients
            + self.intercept
        )


def predict_from_stored_trees(model_row: Row, features: dict[str, float]) -> float:
    """Compute a stored model's prediction by traversing each tree and summing the leaf values."""
    prediction, trees = 0.0, model_row.trees
    for tree in range(model_row.rounds):
        node = 0
        while trees.left[tree][node] != node:
            goes_left = (
                features[model_row.features[trees.feature[tree][node]]]
                <= trees.threshold[tree][node]
            )
            node = (trees.left if goes_left else trees.right)[tree][node]
        prediction += trees.value[tree][node]
    return prediction


def sum_daily_scores(actual: Sequence[float], predicted: Sequence[float]) -> float:
    return sum(
        max(0.0, 10 * (1 - abs(a - p) / (a or 1) / 0.3))
        for a, p in zip(actual, predicted, strict=True)
    )


def total_score(
    df: pd.DataFrame, predict: Callable[[pd.DataFrame], Sequence[float]]
) -> float:
    purchase_score, redeem_score = (
        sum_daily_scores(group.label, predict(group))
        for group in (df[df.target == t] for t in TARGETS)
    )
    return 0.45 * purchase_score + 0.55 * redeem_score


def r_squared(actual: pd.Series, predicted: np.ndarray) -> float:
    return (
        1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
        if np.ptp(actual)
        else np.nan
    )


def forecast_day_features(
    history: dict[str, list[float]], causal: bool
) -> dict[str, float]:
    """Compute the next day's lag, rolling-window and ratio features from a single series' history."""

    def get_lag(target: str, days: int) -> float:
        return history[target][-days] if days <= len(history[target]) else 0.0

    def safe_divide(numerator: float, denominator: float) -> float:
        if causal:
            return numerator / denominator if denominator > 0 else 0.0
        return numerator / denominator if denominator >= 1 else numerator

    features = {
        "purchase_redeem_ratio": safe_divide(
            get_lag("purchase", 1), get_lag("redeem", 1)
        )
    }
    for t, values in history.items():
        same_weekday_values = [
            value for value in values[-7:-29:-7] if causal or value > 0
        ]
        prev_week_value = get_lag(t, 8 if causal else 7)
        features |= {f"{t}_lag_{n}": get_lag(t, n) for n in _LAGS}
        features |= {f"{t}_weekday_{k}": get_lag(t, 7 * k) for k in (1, 2, 3, 4)}
        features |= {f"{t}_mean_{n}": fmean(values[-n:]) for n in (7, 14, 30)}
        features |= {f"{t}_std_{n}": pstdev(values[-n:]) for n in (7, 30)}
        features |= {f"{t}_max_7": max(values[-7:]), f"{t}_min_7": min(values[-7:])}
        features[f"{t}_weekday_mean"] = fmean(same_weekday_values or [0])
        features[f"{t}_change_1"] = safe_divide(
            get_lag(t, 1) - get_lag(t, 2), get_lag(t, 2)
        )
        features[f"{t}_change_7"] = safe_divide(
            get_lag(t, 1) - prev_week_value, prev_week_value
        )
    return features
