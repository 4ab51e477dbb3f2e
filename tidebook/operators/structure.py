"""Features describing the composition of daily cash flows. Each ratio is 0 unless its denominator is positive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.feature_names import FLOW_RATIO
from tidebook.functions.money import safe_divide
from tidebook.functions.sql import to_select_exprs
from tidebook.schemas import CATEGORY_COLUMNS, TARGET_COLUMNS

# Feature -> (channel column, total flow column).
_CHANNEL_SHARES = {
    "direct_share": ("direct_purchase", "purchase"),
    "bank_share": ("purchase_from_bank", "purchase"),
    "consume_share": ("consume", "redeem"),
    "to_card_share": ("transfer_to_card", "redeem"),
    "to_balance_share": ("transfer_to_balance", "redeem"),
}

# The daily measures required to derive all features of a series.
FEATURE_MEASURES = (
    *TARGET_COLUMNS,
    *(channel for channel, _ in _CHANNEL_SHARES.values()),
    *CATEGORY_COLUMNS,
    "active_users",
    *(f"{target}_users" for target in TARGET_COLUMNS),
)


def add_channel_shares(daily: DataFrame) -> DataFrame:
    """Add each payment channel's share of total purchases or redemptions."""
    return daily.selectExpr(
        "*",
        *to_select_exprs(
            {
                name: safe_divide(channel, total)
                for name, (channel, total) in _CHANNEL_SHARES.items()
            }
        ),
    )


def add_per_user_metrics(daily: DataFrame) -> DataFrame:
    """Add the average amount per purchasing and per redeeming user, and each group's share of active users."""
    per_user_exprs = {
        f"{target}_per_user": safe_divide(target, f"{target}_users")
        for target in TARGET_COLUMNS
    }
    share_exprs = {
        f"{target}_user_share": safe_divide(f"{target}_users", "active_users")
        for target in TARGET_COLUMNS
    }
    return daily.selectExpr("*", *to_select_exprs(per_user_exprs | share_exprs))


def add_structure_features(daily: DataFrame) -> DataFrame:
    """Add the nine ratios that, with the four category sums, make up the structure feature family."""
    return add_per_user_metrics(add_channel_shares(daily))


def add_flow_ratio(daily: DataFrame) -> DataFrame:
    """Add the daily purchase-to-redemption ratio."""
    return daily.selectExpr("*", f"{safe_divide('purchase', 'redeem')} AS {FLOW_RATIO}")
