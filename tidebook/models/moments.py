"""Column means, standard deviations and cross products, computed in one distributed pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.functions.sql import to_select_exprs, array_of
from tidebook.models.arrays import equality_mask, to_matrix

# Number of tasks per group that merge per-partition moments. This bounds the rows collected to the driver.
_MERGE_TASKS = 64
_MOMENTS_SCHEMA = "part string, count bigint, mean array<double>, low array<double>, high array<double>, products array<double>"


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics for the columns of a matrix.

    `products` sums the cross products of the centred columns. Centring each batch before multiplying avoids the
    precision loss that raw sums of squares suffer on large values.
    """

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            centred.T @ centred,
        )

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        other_weight = other.count / count
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.count * other_weight)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(count, self.mean + delta * other_weight, low, high, products)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns."""
        return np.where(
            self.low < self.high, np.sqrt(np.diag(self.products) / self.count), 0.0
        )


def compute_grouped_moments(
    df: DataFrame, group_expr: str, values_expr: str
) -> dict[str, Moments]:
    """Compute the moments of the array `values_expr`, grouped by the low-cardinality string `group_expr`."""
    partial_df = df.selectExpr(
        f"{group_expr} AS part", f"{values_expr} AS vector"
    ).mapInArrow(_summarize_partition, _MOMENTS_SCHEMA)
    merged_df = (
        partial_df.selectExpr(
            "*",
            "spark_partition_id() AS source",
            f"spark_partition_id() % {_MERGE_TASKS} AS task",
        )
        .groupBy("part", "task")
        .applyInArrow(_merge_partitions, f"{_MOMENTS_SCHEMA}, task int")
    )
    return _merge_rows(sorted(merged_df.collect(), key=lambda row: row["task"]))


def standardize(df: DataFrame, columns: Sequence[str], fit_on: str) -> DataFrame:
    """Replace non-null double columns with z-scores, using statistics from the rows matching the predicate `fit_on`.

    A column that is constant on those rows becomes 0.
    """
    moments = compute_grouped_moments(
        df.filter(fit_on), "'fit'", array_of(columns)
    ).get("fit")
    scaled_exprs = dict.fromkeys(columns, "0D")
    if moments is not None:
        for name, mean, stddev in zip(
            columns, moments.mean.tolist(), moments.deviation.tolist(), strict=True
        ):
            if stddev > 0:
                scaled_exprs[name] = f"({name} - ({mean!r}D)) / {stddev!r}D"
    return df.selectExpr(
        *to_select_exprs({name: scaled_exprs.get(name, name) for name in df.columns})
    )


def _accumulate_moments(
    moments_by_group: dict[str, Moments], group: str, moments: Moments
) -> None:
    moments_by_group[group] = (
        moments_by_group[group].merge(moments) if group in moments_by_group else moments
    )


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments_by_group: dict[str, Moments] = {}
    for batch in batches:
        matrix = to_matrix(batch["vector"])
        for group in batch["part"].unique().to_pylist():
            _accumulate_moments(
                moments_by_group,
                group,
                Moments.of(matrix[equality_mask(batch["part"], group)]),
            )
    if moments_by_group:
        yield from _to_arrow_table(moments_by_group).to_batches()


def _merge_partitions(partials: pa.Table) -> pa.Table:
    merged = _to_arrow_table(_merge_rows(partials.sort_by("source").to_pylist()))
    return merged.append_column("task", partials["task"][:1])


def _merge_rows(rows: Sequence[Mapping[str, Any]]) -> dict[str, Moments]:
    """Merge partial moments by group. Callers must sort `rows` for reproducible floating-point results."""
    moments_by_group: dict[str, Moments] = {}
    for row in rows:
        mean, low, high, products = (
            np.array(row[name]) for name in ("mean", "low", "high", "products")
        )
        _accumulate_moments(
            moments_by_group,
            row["part"],
            Moments(row["count"], mean, low, high, products.reshape(len(mean), -1)),
        )
    return moments_by_group


def _to_arrow_table(moments_by_group: Mapping[str, Moments]) -> pa.Table:
    rows = [
        {"part": group, **vars(moments), "products": moments.products.ravel()}
        for group, moments in moments_by_group.items()
    ]
    return pa.Table.from_pylist(rows)
