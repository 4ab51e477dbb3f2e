"""Prediction scoring and weight selection for a three-member blend.

Predictions are in long format: one row per series, day and `target`, with an `actual` column and a column per member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidebook.functions.scoring import (
    mean_absolute_error,
    mean_squared_error,
    r_squared,
    relative_error,
    tolerance_score,
    weighted_score,
)
from tidebook.functions.sql import (
    to_agg_columns,
    array_of,
    over,
    stack_targets,
    stack_rows,
)
from tidebook.operators import windows
from tidebook.operators.training import IS_TRAIN, IS_VALID
from tidebook.schemas import DATE, TARGET_COLUMNS

Weights = tuple[int, int, int]

WEIGHT_COLUMNS = ("w1", "w2", "w3")
SCORE_COLUMNS = ("purchase_score", "redeem_score", "total_score")
BASELINES = ("lag_7", "mean_7", "weekday_mean")

# The 30 candidate weight combinations, in tenths. w1 and w2 are each at least 1 and, except for two extra pairs,
# sum to at most 8; w3 is the remainder.
_WEIGHT_PAIRS = [
    (w1, w2) for w1 in range(1, 8) for w2 in range(1, 8) if w1 + w2 <= 8
] + [(5, 4), (6, 3)]
WEIGHT_GRID: tuple[Weights, ...] = tuple(
    sorted((w1, w2, 10 - w1 - w2) for w1, w2 in _WEIGHT_PAIRS)
)


def predict_baselines(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute three baselines that need no training: 7-day lag, 7-day rolling mean and same-weekday mean."""
    series_df = windows.rolling_mean(
        windows.lag_features(series_df, keys, days=(7,)), keys, days=(7,)
    )
    baseline_exprs = {name: f"double({{target}}_{name})" for name in BASELINES}
    return windows.same_weekday(series_df, keys).selectExpr(
        *keys, DATE, stack_targets(actual="{target}", **baseline_exprs)
    )


def weight_literals(weights: Weights) -> list[str]:
    """Return the weights as SQL literals aliased to w1, w2 and w3."""
    return [
        f"{weight} AS {name}"
        for name, weight in zip(WEIGHT_COLUMNS, weights, strict=True)
    ]


def blend(member_columns: Sequence[str]) -> str:
    """Build a SQL expression for the mean of three prediction columns weighted by w1, w2 and w3. It is not floored."""
    terms = (
        f"{weight} * {column}"
        for weight, column in zip(WEIGHT_COLUMNS, member_columns, strict=True)
    )
    return f"(({' + '.join(terms)}) / 10)"


def add_daily_scores(predictions_df: DataFrame) -> DataFrame:
    """Add the relative `error` and tolerance `score` of the `predicted` column."""
    error = relative_error("actual", "predicted")
    score = tolerance_score("actual", "predicted")
    return predictions_df.selectExpr("*", f"{error} AS error", f"{score} AS score")


def compute_total_scores(
    predictions_df: DataFrame, group_columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Sum the daily scores of `predicted` per group and target, and add the weighted total across targets."""
    scored_df = predictions_df.selectExpr(
        "*", f"{tolerance_score('actual', 'predicted')} AS score"
    )
    score_aggs = {
        f"{target}_score": f"coalesce(sum(score) FILTER (WHERE target = '{target}'), 0)"
        for target in TARGET_COLUMNS
    }
    totals_df = scored_df.groupBy(*group_columns).agg(
        *to_agg_columns(**score_aggs, **extra_aggs)
    )
    return totals_df.selectExpr(
        *group_columns, *score_aggs, f"{weighted_score()} AS total_score", *extra_aggs
    )


def score_members(
    predictions_df: DataFrame, keys: Sequence[str], member_columns: Mapping[str, str]
) -> DataFrame:
    """Run `compute_total_scores` for each member. `member_columns` maps member names to prediction columns."""
    unpivot_expr = stack_rows(
        "member",
        {name: {"predicted": column} for name, column in member_columns.items()},
    )
    return compute_total_scores(
        predictions_df.selectExpr(*keys, "target", "actual", unpivot_expr),
        [*keys, "member"],
    )


def score_weight_grid(
    predictions_df: DataFrame,
    keys: Sequence[str],
    member_columns: Sequence[str],
    grid: Sequence[Weights] = WEIGHT_GRID,
) -> DataFrame:
    """Rank weight combinations within each series by `compute_total_scores`. Both targets use the same weights.

    Rows are exploded per combination just before partial aggregation, so the exploded rows are never shuffled. Scores
    are compared at six decimals so floating-point noise cannot break ties; ties go to the smaller w1, then w2.
    """
    grid_expr = array_of(
        f"struct({', '.join(weight_literals(weights))})" for weights in grid
    )
    projected_df = predictions_df.selectExpr(
        *keys, "target", "double(actual) AS actual", *member_columns
    )
    blended_df = projected_df.selectExpr("*", f"inline({grid_expr})").selectExpr(
        "*", f"{blend(member_columns)} AS predicted"
    )
    rank_expr = f"row_number() {over(keys, order='round(total_score, 6) DESC, w1, w2')} AS score_rank"
    return compute_total_scores(blended_df, [*keys, *WEIGHT_COLUMNS]).selectExpr(
        "*", rank_expr
    )


def select_best_weights(
    predictions_df: DataFrame, keys: Sequence[str], member_columns: Sequence[str]
) -> DataFrame:
    """Return the top-ranked weights and their scores for each series."""
    return (
        score_weight_grid(predictions_df, keys, member_columns)
        .filter("score_rank = 1")
        .drop("score_rank")
    )


def compute_regression_metrics(
    predictions_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the mean squared error and R-squared of the `predicted` column per group."""
    metrics = to_agg_columns(
        day_count="int(count(*))",
        mse=mean_squared_error("actual", "predicted"),
        r_squared=r_squared("actual", "predicted"),
    )
    return (
        predictions_df.selectExpr(
            *group_columns, "double(actual) AS actual", "predicted"
        )
        .groupBy(*group_columns)
        .agg(*metrics)
    )


def evaluate_fit(predictions_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute training and validation metrics of `predicted` against `label` per group."""
    train_label, valid_label = (
        f"IF({split}, label, NULL)" for split in (IS_TRAIN, IS_VALID)
    )
    metrics = to_agg_columns(
        train_r_squared=r_squared(train_label, "predicted"),
        valid_r_squared=r_squared(valid_label, "predicted"),
        valid_mae=mean_absolute_error(valid_label, "predicted"),
        valid_score=f"sum(IF({IS_VALID}, {tolerance_score('label', 'predicted')}, 0))",
    )
    return predictions_df.groupBy(*group_columns).agg(*metrics)
