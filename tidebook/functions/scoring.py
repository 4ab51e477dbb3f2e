"""SQL expressions for forecast evaluation metrics."""

from __future__ import annotations

# An exact prediction scores FULL_SCORE, decreasing linearly to 0 at a relative error of ERROR_CUTOFF.
FULL_SCORE = 10
ERROR_CUTOFF = 0.3
# Weight of each target in the total score.
TARGET_WEIGHTS = {"purchase": 0.45, "redeem": 0.55}


def relative_error(actual: str, predicted: str) -> str:
    """Return the absolute error divided by the actual (by 1 if the actual is 0). A negative actual flips the sign."""
    return f"(double(abs({actual} - {predicted})) / IF({actual} = 0, 1D, double({actual})))"


def tolerance_score(actual: str, predicted: str, cutoff: float = ERROR_CUTOFF) -> str:
    """Score a single day's prediction based on its relative error."""
    return f"greatest(0D, {FULL_SCORE} * (1 - {relative_error(actual, predicted)} / {cutoff}D))"


def error_reaches_cutoff(
    actual: str, predicted: str, cutoff: float = ERROR_CUTOFF
) -> str:
    """Check whether the relative error of two decimal amounts is at least `cutoff`, using exact arithmetic."""
    return f"({actual} >= 0 AND abs({actual} - {predicted}) >= {cutoff}BD * IF({actual} = 0, 1, {actual}))"


def weighted_score() -> str:
    """Return the weighted sum of the `purchase_score` and `redeem_score` columns."""
    return " + ".join(
        f"{weight}D * {target}_score" for target, weight in TARGET_WEIGHTS.items()
    )


def mean_squared_error(actual: str, predicted: str) -> str:
    return f"avg(({actual} - {predicted}) * ({actual} - {predicted}))"


def mean_absolute_error(actual: str, predicted: str) -> str:
    return f"avg(abs({actual} - {predicted}))"


def r_squared(actual: str, predicted: str) -> str:
    """Return a group's coefficient of determination, or null if the actuals are constant."""
    r2_expr = (
        f"1 - try_divide({mean_squared_error(actual, predicted)}, var_pop({actual}))"
    )
    return f"IF(min({actual}) < max({actual}), {r2_expr}, NULL)"
