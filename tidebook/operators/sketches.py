"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.functions.dates import month_start
from tidebook.functions.money import abs_at_least
from tidebook.functions.sql import (
    to_agg_columns,
    to_select_exprs,
    array_of,
    over,
    stack_targets,
)
from tidebook.operators.joins import join_date_range, join_null_safe
from tidebook.operators.ledger import deduplicate_and_join_profile, filter_to_history
from tidebook.operators.series import fill_history_dates
from tidebook.schemas import AMOUNT_TYPE, DATE, TARGET_COLUMNS, USER_ID
from tidebook.sources.calendars import build_date_spine

# A theta sketch keeps the 2^14 smallest hashes of a set. It is exact up to that many users, has a standard error
# of 0.8% beyond that, and is unaffected by input order or duplicates.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# The quantile sketch stores doubles, which are accurate to the cent only below this amount.
_DOUBLE_PRECISION_LIMIT = 10**13


def approx_daily_users(ledger: DataFrame, timeline: Timeline) -> DataFrame:
    """Estimate daily active, purchasing and redeeming users without a shuffle to deduplicate the ledger."""
    user_exprs = {
        "active_users": USER_ID,
        **{
            f"{target}_users": f"IF({target} > 0, {USER_ID}, NULL)"
            for target in TARGET_COLUMNS
        },
    }
    count_aggs = {
        name: f"theta_sketch_estimate(theta_sketch_agg({expr}, {SKETCH_BITS}))"
        for name, expr in user_exprs.items()
    }
    per_day = (
        filter_to_history(ledger, timeline)
        .groupBy(DATE)
        .agg(*to_agg_columns(**count_aggs))
    )
    start = timeline.history_start
    end = timeline.history_end
    series = join_date_range(
        build_date_spine(ledger.sparkSession, start, end), per_day, start, end
    )
    return series.selectExpr(
        DATE, *to_select_exprs({name: f"coalesce({name}, 0)" for name in user_exprs})
    )


def approx_rolling_users(
    ledger: DataFrame,
    profile: DataFrame,
    keys: Sequence[str],
    timeline: Timeline,
    window_days: Sequence[int] = (7, 30),
) -> DataFrame:
    """Estimate `users_<n>`, each segment's distinct user count over the n days before each date.

    Each ledger row is added to one daily sketch; only the sketches are replicated across the rolling windows.
    A sketch is also emitted, but not counted, for its own date, to retain segments with rows on the last day only.
    """
    user_days = deduplicate_and_join_profile(
        filter_to_history(ledger, timeline).select(USER_ID, DATE),
        profile.select(USER_ID, *keys),
    )
    sketches = user_days.groupBy(*keys, DATE).agg(
        *to_agg_columns(users=f"theta_sketch_agg({USER_ID}, {SKETCH_BITS})")
    )
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days)})) AS age"
    )
    window_sketches = filter_to_history(
        exploded.selectExpr(*keys, f"date_add({DATE}, age) AS {DATE}", "age", "users"),
        timeline,
    )
    union_exprs = {
        n: f"theta_union_agg(users, {SKETCH_BITS}) FILTER (WHERE age BETWEEN 1 AND {n})"
        for n in window_days
    }
    count_aggs = {
        f"users_{n}": f"theta_sketch_estimate({expr})"
        for n, expr in union_exprs.items()
    }
    return fill_history_dates(
        window_sketches.groupBy(*keys, DATE).agg(*to_agg_columns(**count_aggs)),
        keys,
        timeline,
    )


def approx_amount_quantiles(
    ledger: DataFrame,
    profile: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles of the positive daily amounts per segment, month and target, without interpolation.

    A quantile at or above the sketch's precision limit is computed exactly by ranking only the amounts in that tail.
    """
    group_columns = [*keys, "month_start", "target"]
    amounts = ledger.select(USER_ID, DATE, *TARGET_COLUMNS)
    segments = profile.select(USER_ID, *keys)
    probabilities = array_of(f"{probability}D" for probability in quantiles.values())
    percentile_expr = f"percentile_approx(least(double(amount), {_DOUBLE_PRECISION_LIMIT}D), {probabilities}, {QUANTILE_ACCURACY})"
    per_group = (
        _unpivot_positive_amounts(amounts, segments)
        .groupBy(*group_columns)
        .agg(*to_agg_columns(amount_count="count(*)", found=percentile_expr))
    )
    quantile_exprs = {
        name: f"cast(found[{index}] AS {AMOUNT_TYPE})"
        for index, name in enumerate(quantiles)
    }
    estimates = per_group.selectExpr(
        *group_columns, "amount_count", *to_select_exprs(quantile_exprs)
    )

    oversized = amounts.filter(
        " OR ".join(
            abs_at_least(target, _DOUBLE_PRECISION_LIMIT) for target in TARGET_COLUMNS
        )
    )
    if not oversized.count():
        return estimates
    tail_amounts = _unpivot_positive_amounts(oversized, segments).filter(
        f"amount >= {_DOUBLE_PRECISION_LIMIT}"
    )
    return _resolve_tail_quantiles(estimates, tail_amounts, group_columns, quantiles)


def _unpivot_positive_amounts(amounts: DataFrame, segments: DataFrame) -> DataFrame:
    with_month = deduplicate_and_join_profile(amounts, segments).selectExpr(
        "*", f"{month_start()} AS month_start"
    )
    return with_month.selectExpr("*", stack_targets(amount="{target}")).filter(
        "amount > 0"
    )


def _resolve_tail_quantiles(
    estimates: DataFrame,
    tail_amounts: DataFrame,
    group_columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    counts = tail_amounts.groupBy(*group_columns, "amount").count()
    ranked = counts.selectExpr(
        "*",
        f"sum(count) {over(group_columns, order='amount DESC')} - count AS larger_amounts",
    )
    quantile_aggs = {}
    for name, probability in quantiles.items():
        reaches_quantile = (
            f"amount_count - larger_amounts >= {probability}D * amount_count"
        )
        quantile_aggs[name] = (
            f"min(CASE WHEN {name} < {_DOUBLE_PRECISION_LIMIT} THEN {name} WHEN {reaches_quantile} THEN amount END)"
        )
    return (
        join_null_safe(estimates, ranked, group_columns, "left")
        .groupBy(*group_columns, "amount_count")
        .agg(*to_agg_columns(**quantile_aggs))
    )
