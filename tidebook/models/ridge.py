"""Ridge regression on standardized features, with an unpenalized intercept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.feature_names import MODEL_INPUTS
from tidebook.models.arrays import equality_mask, to_matrix, to_vector
from tidebook.models.moments import Moments, compute_grouped_moments
from tidebook.schemas import DATE, TARGET_COLUMNS

# Target -> split -> moments of the features, with the label as the last column.
ExampleMoments = Mapping[str, Mapping[str, Moments]]


def _safe_reciprocal(stddev: np.ndarray) -> np.ndarray:
    return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)


@dataclass(frozen=True)
class Ridge:
    """A fitted ridge model. Coefficients apply to standardized features; `deviation` is 0 for constant features."""

    mean: np.ndarray
    deviation: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def solve(cls, moments: Moments | None, penalty: float) -> Ridge:
        """Minimize the sum of squared errors plus `penalty` times the sum of squared coefficients.

        The label is the last column of `moments`. If `moments` is None (no rows), the model predicts 0.
        """
        if moments is None:
            return cls(*np.zeros((3, len(MODEL_INPUTS))), intercept=0.0)
        stddev = moments.deviation[:-1]
        scale = _safe_reciprocal(stddev)
        gram = moments.products[:-1, :-1] * np.outer(scale, scale)
        coefficients = np.linalg.solve(
            gram + penalty * np.eye(len(scale)), moments.products[:-1, -1] * scale
        )
        return cls(
            moments.mean[:-1],
            stddev,
            np.where(stddev > 0, coefficients, 0.0),
            float(moments.mean[-1]),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        # Sum row by row, because rounding in a matrix product can depend on a row's position in the batch.
        return (
            np.ascontiguousarray((features - self.mean) * self._slopes).sum(axis=1)
            + self.intercept
        )

    def r_squared(self, moments: Moments | None) -> float | None:
        """Return R-squared on the training data, or None if it is empty or its label is constant."""
        if moments is None or moments.deviation[-1] == 0:
            return None
        residual_weights = np.append(-self._slopes, 1.0)
        return float(
            1
            - residual_weights
            @ moments.products
            @ residual_weights
            / moments.products[-1, -1]
        )

    @property
    def _slopes(self) -> np.ndarray:
        return self.coefficients * _safe_reciprocal(self.deviation)


def example_moments(examples: DataFrame) -> ExampleMoments:
    """Compute ridge's sufficient statistics per target and split in one pass, for both the fit and the refit."""
    moments_by_group = compute_grouped_moments(
        examples, "concat(target, '/', split)", "array_append(features, label)"
    )
    moments: dict[str, dict[str, Moments]] = {target: {} for target in TARGET_COLUMNS}
    for group, group_moments in moments_by_group.items():
        target, split = group.split("/")
        moments[target][split] = group_moments
    return moments


def fit_ridge(
    moments: ExampleMoments, splits: Sequence[str], penalty: float
) -> dict[str, Ridge]:
    """Fit one model per target on the given splits, pooling all series."""
    models = {}
    for target, by_split in moments.items():
        split_moments = [by_split[split] for split in splits if split in by_split]
        models[target] = Ridge.solve(
            reduce(Moments.merge, split_moments) if split_moments else None, penalty
        )
    return models


def fit_predict_ridge_per_series(
    examples: DataFrame, keys: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a separate model to the training rows of each series and target, and replace `features` with `predicted`.

    Each group has one row per day, so task memory is bounded by the date range.
    """

    def fit_predict_series(table: pa.Table) -> pa.Table:
        table = table.sort_by(DATE)
        features = to_matrix(table["features"])
        train_matrix = np.column_stack([features, to_vector(table["label"])])[
            equality_mask(table["split"], "train")
        ]
        model = Ridge.solve(
            Moments.of(train_matrix) if len(train_matrix) else None, penalty
        )
        return table.drop_columns("features").append_column(
            "predicted", pa.array(model.predict(features))
        )

    schema = (
        examples.drop("features").selectExpr("*", "double(NULL) AS predicted").schema
    )
    return examples.groupBy(*keys, "target").applyInArrow(fit_predict_series, schema)
