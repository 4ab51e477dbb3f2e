"""Names of the 77 training table features, grouped by family, and the 55 model inputs used for each target."""

from __future__ import annotations

from collections.abc import Sequence

from tidebook.schemas import CATEGORY_COLUMNS, TARGET_COLUMNS

# Lag offsets and window sizes for the history-based features.
LAG_DAYS = (1, 2, 3, 7, 14, 21, 28, 30)
MEAN_DAYS = (7, 14, 30)
STD_DAYS = (7, 30)
MIN_MAX_DAYS = (7,)
WEEKS_BACK = (1, 2, 3, 4)
CHANGE_DAYS = (1, 7)
LOOKBACK_DAYS = max(
    *LAG_DAYS, *MEAN_DAYS, *STD_DAYS, *MIN_MAX_DAYS, 7 * max(WEEKS_BACK)
)


def _prefix_with_targets(suffixes: Sequence[str]) -> tuple[str, ...]:
    return tuple(
        f"{target}_{suffix}" for target in TARGET_COLUMNS for suffix in suffixes
    )


CALENDAR_FEATURES = (
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "quarter",
    "week_of_month",
    "is_month_start",
    "is_month_end",
    "is_quarter_end",
    "is_payday",
)
HOLIDAY_FEATURES = ("is_holiday", "days_to_holiday", "days_since_holiday")
LAG_FEATURES = _prefix_with_targets([f"lag_{days}" for days in LAG_DAYS])
ROLLING_FEATURES = _prefix_with_targets(
    [f"mean_{days}" for days in MEAN_DAYS]
    + [f"std_{days}" for days in STD_DAYS]
    + [f"{stat}_{days}" for days in MIN_MAX_DAYS for stat in ("max", "min")]
)
WEEKDAY_FEATURES = _prefix_with_targets(
    [f"weekday_{weeks}" for weeks in WEEKS_BACK] + ["weekday_mean"]
)
YIELD_FEATURES = ("yield_per_10k", "yield_7d")
RATE_FEATURES = ("rate_on", "rate_1w", "rate_1m", "rate_3m")
MARKET_FEATURES = YIELD_FEATURES + RATE_FEATURES
STRUCTURE_FEATURES = (
    "direct_share",
    "bank_share",
    "consume_share",
    "to_card_share",
    "to_balance_share",
    *_prefix_with_targets(["per_user"]),
    *_prefix_with_targets(["user_share"]),
    *CATEGORY_COLUMNS,
)
CHANGE_FEATURES = _prefix_with_targets([f"change_{days}" for days in CHANGE_DAYS])
FLOW_RATIO = "purchase_redeem_ratio"
TREND_FEATURES = (*CHANGE_FEATURES, FLOW_RATIO)

FAMILIES = {
    "calendar": CALENDAR_FEATURES,
    "holiday": HOLIDAY_FEATURES,
    "lag": LAG_FEATURES,
    "rolling": ROLLING_FEATURES,
    "weekday": WEEKDAY_FEATURES,
    "market": MARKET_FEATURES,
    "structure": STRUCTURE_FEATURES,
    "trend": TREND_FEATURES,
}
FEATURES = tuple(name for family in FAMILIES.values() for name in family)

# Computed from same-day ledger rows, so they cause target leakage in training.
SAME_DAY_FEATURES = STRUCTURE_FEATURES + TREND_FEATURES

_SINGLE_TARGET_FEATURES = frozenset(
    LAG_FEATURES + ROLLING_FEATURES + WEEKDAY_FEATURES + CHANGE_FEATURES
)


def get_target_features(target: str) -> dict[str, str]:
    """Map model input names to training columns for the given target.

    The target's own lag, rolling, weekday and change columns have their prefix stripped and the other target's are
    excluded, so that both targets have the same 55 input names.
    """
    inputs = {}
    for column in FEATURES:
        if column not in _SINGLE_TARGET_FEATURES:
            inputs[column] = column
        elif column.startswith(f"{target}_"):
            inputs[column.removeprefix(f"{target}_")] = column
    return inputs


MODEL_INPUTS = tuple(get_target_features(TARGET_COLUMNS[0]))
