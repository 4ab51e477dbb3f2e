"""Operators for applying late-arriving and corrected ledger rows.

An update is a full replacement row for one user and date. The latest `received_at` takes precedence, with ties broken
by the highest `update_id`, and any update overrides the original row. Merging is therefore order-independent and
idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.functions.money import exact_sum
from tidebook.functions.sql import to_agg_columns, over, struct_of
from tidebook.operators import windows
from tidebook.operators.series import fill_missing_dates
from tidebook.schemas import USER_KEYS, DATE, LEDGER, TARGET_COLUMNS, USER_ID

KEY = list(LEDGER.key)
KEY_NOT_NULL = f"{USER_ID} IS NOT NULL AND {DATE} IS NOT NULL"

_LAG_DAYS = (1, 7)
_MEAN_DAYS = (7, 30)
TRACKED_AMOUNTS = (
    *TARGET_COLUMNS,
    *(f"{target}_lag_{days}" for target in TARGET_COLUMNS for days in _LAG_DAYS),
)
TRACKED_MEANS = tuple(
    f"{target}_mean_{days}" for target in TARGET_COLUMNS for days in _MEAN_DAYS
)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null user ID or date."""
    return updates.filter(f"NOT ({KEY_NOT_NULL})").distinct()


def winning_updates(updates: DataFrame, **merged: str) -> DataFrame:
    """Return the latest update for each user and date, treating a null `received_at` as oldest.

    Columns in `merged` are aggregated over all rows for the key instead of being taken from the latest row.
    """
    row_struct = struct_of(
        name for name in updates.columns if name not in (*KEY, *merged)
    )
    agg_columns = to_agg_columns(
        winner=f"max_by({row_struct}, struct(received_at, update_id))", **merged
    )
    return (
        updates.filter(KEY_NOT_NULL)
        .groupBy(*KEY)
        .agg(*agg_columns)
        .select(*KEY, "winner.*", *merged)
    )


def compute_segment_deltas(
    flows: DataFrame, latest_updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change in each segment's daily flows and user count: the updates minus the rows they replace.

    `flows` must have one row per user and date, and `latest_updates` must include the segment columns `keys`.
    """
    joined = latest_updates.join(
        flows.selectExpr(*KEY, f"{struct_of(TARGET_COLUMNS)} AS replaced"), KEY, "left"
    )
    deltas = {
        target: f"{exact_sum(target)} - {exact_sum(f'replaced.{target}')}"
        for target in TARGET_COLUMNS
    }
    return joined.groupBy(*keys, DATE).agg(
        *to_agg_columns(**deltas, users="count_if(replaced IS NULL)")
    )


def add_tracked_features(series: DataFrame) -> DataFrame:
    """Add the lags and rolling means that are maintained incrementally for account series."""
    return windows.rolling_mean(
        windows.lag_features(series, USER_KEYS, days=_LAG_DAYS),
        USER_KEYS,
        days=_MEAN_DAYS,
    )


def changed_features(
    stored: DataFrame, latest_updates: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the `add_tracked_features` rows to 'insert' or 'update' for `latest_updates`, with their new values.

    `stored` holds the full series of every updated account, so the ledger is not read. Each row carries its delta
    from the stored value, which lets the same window pass detect exactly which features change without joining old
    and new rows. Accounts are repartitioned into exactly `num_partitions` partitions.
    """
    corrected = latest_updates.selectExpr(*KEY, *TARGET_COLUMNS, "0 AS was_stored")
    versions = stored.selectExpr(*KEY, *TARGET_COLUMNS, "1 AS was_stored").unionByName(
        corrected
    )
    aggs = {"was_stored": "max(was_stored)"}
    for target in TARGET_COLUMNS:
        aggs[target] = f"coalesce(min_by({target}, was_stored), 0)"
        aggs[f"{target}_delta"] = (
            f"{aggs[target]} - coalesce(max({target}) FILTER (WHERE was_stored = 1), 0)"
        )
    series = fill_missing_dates(
        versions.repartition(num_partitions, USER_ID)
        .groupBy(*KEY)
        .agg(*to_agg_columns(**aggs)),
        USER_KEYS,
    )
    sum_columns = [
        *TARGET_COLUMNS,
        *(f"{target}_delta" for target in TARGET_COLUMNS),
        "was_stored",
    ]
    windowed = windows.add_rolling_sums(
        windows.lag_features(series, USER_KEYS, days=_LAG_DAYS),
        USER_KEYS,
        sum_columns,
        _MEAN_DAYS,
    )
    changed = windowed.selectExpr(
        "*", f"{_any_feature_changed_expr()} AS changed"
    ).filter("changed")
    action_expr = "IF(was_stored = 1, 'update', 'insert') AS action"
    return changed.selectExpr(
        *KEY,
        action_expr,
        *TRACKED_AMOUNTS,
        *windows.rolling_mean_exprs(TARGET_COLUMNS, _MEAN_DAYS),
    )


def _any_feature_changed_expr() -> str:
    day_changed = " OR ".join(
        ["was_stored = 0", *(f"{target}_delta != 0" for target in TARGET_COLUMNS)]
    )
    conditions = [
        day_changed,
        *(f"lag({day_changed}, {n}) {over(USER_KEYS)}" for n in _LAG_DAYS),
    ]
    for n in _MEAN_DAYS:
        added_days = f"(days_{n} - was_stored_sum_{n})"
        for target in TARGET_COLUMNS:
            # The mean is unchanged if the change in the window's sum equals the mean times the number of added days.
            total = f"{target}_sum_{n}"
            delta = f"{target}_delta_sum_{n}"
            conditions.append(
                f"IF({added_days} = 0, {delta} != 0, {delta} * days_{n} != {total} * {added_days})"
            )
    return " OR ".join(conditions)
