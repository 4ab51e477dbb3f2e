"""Daily and monthly aggregations of ledger rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.functions.dates import month_start
from tidebook.functions.money import exact_sum
from tidebook.functions.sql import to_agg_columns
from tidebook.operators.ledger import deduplicate_and_join_profile, deduplicate_ledger
from tidebook.schemas import AMOUNT_COLUMNS, DATE, TARGET_COLUMNS, USER_ID

_BALANCE_COLUMNS = ("balance_today", "balance_yesterday")
FLOWS = (
    *TARGET_COLUMNS,
    *(name for name in AMOUNT_COLUMNS if name not in TARGET_COLUMNS + _BALANCE_COLUMNS),
)
USER_COUNTS = ("active_users", "purchase_users", "redeem_users")
TOTAL_BALANCE = "total_balance"
DAILY_MEASURES = (*FLOWS, *USER_COUNTS, TOTAL_BALANCE)

# Measure -> the ledger column that it sums, or whose positive values it counts.
_SUM_SOURCE_COLUMNS = {**{name: name for name in FLOWS}, TOTAL_BALANCE: "balance_today"}
_COUNT_SOURCE_COLUMNS = {f"{target}_users": target for target in TARGET_COLUMNS}


def select_measure_inputs(ledger: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the ledger's key columns and only the amount columns required by `measures`."""
    source_columns = _SUM_SOURCE_COLUMNS | _COUNT_SOURCE_COLUMNS
    return ledger.selectExpr(
        USER_ID,
        DATE,
        *dict.fromkeys(
            source_columns[name] for name in measures if name in source_columns
        ),
    )


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate deduplicated ledger rows by series and date. User counts rely on one row per user and date."""
    aggs = {"active_users": "count(*)"}
    aggs |= {name: exact_sum(column) for name, column in _SUM_SOURCE_COLUMNS.items()}
    aggs |= {
        name: f"count_if({column} > 0)"
        for name, column in _COUNT_SOURCE_COLUMNS.items()
    }
    return df.groupBy(*keys, DATE).agg(
        *to_agg_columns(**{name: aggs[name] for name in measures})
    )


def daily_totals(
    ledger: DataFrame, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Compute exact fund-level sums and user counts for each date that has ledger rows."""
    return aggregate_measures(
        deduplicate_ledger(select_measure_inputs(ledger, measures)), (), measures
    )


def aggregate_by_segment(
    ledger: DataFrame,
    profile: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = DAILY_MEASURES,
) -> DataFrame:
    """Compute `daily_totals` grouped by the profile columns `keys`, treating null as a regular group value.

    Rows stay partitioned by user, so a large city is aggregated in parallel and only partial sums are merged.
    """
    return aggregate_measures(
        deduplicate_and_join_profile(
            select_measure_inputs(ledger, measures), profile.select(USER_ID, *keys)
        ),
        keys,
        measures,
    )


def aggregate_by_segment_month(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute monthly flows and exact user counts by city and sex, by city, and for the whole fund.

    Each user belongs to one segment, so user counts are additive and coarser levels roll up from the finest grain.
    """
    with_profile = deduplicate_and_join_profile(
        ledger.select(USER_ID, DATE, *TARGET_COLUMNS),
        profile.select(USER_ID, "city", "sex"),
    )
    group_columns = ["month_start", "city", "sex"]
    flow_aggs = {target: exact_sum(target) for target in TARGET_COLUMNS}
    activity_flags = {
        f"{target}_users": f"max(IF({target} > 0, 1L, 0L))" for target in TARGET_COLUMNS
    }
    total_aggs = to_agg_columns(
        **flow_aggs, **{name: f"sum({name})" for name in USER_COUNTS}
    )
    per_user = (
        with_profile.selectExpr("*", f"{month_start()} AS month_start")
        .groupBy(USER_ID, *group_columns)
        .agg(*to_agg_columns(**flow_aggs, active_users="1L", **activity_flags))
    )
    level_expr = "CASE WHEN grouping(city) = 1 THEN 'fund' WHEN grouping(sex) = 1 THEN 'city' ELSE 'city_sex' END"
    return (
        per_user.groupBy(*group_columns)
        .agg(*total_aggs)
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(*to_agg_columns(level=level_expr), *total_aggs)
        .select("month_start", "level", "city", "sex", *TARGET_COLUMNS, *USER_COUNTS)
    )


def compute_monthly_control_totals(ledger: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a stored, already deduplicated ledger with its source."""
    aggs = to_agg_columns(
        row_count="count(*)",
        user_count=f"count(DISTINCT {USER_ID})",
        first_date=f"min({DATE})",
        last_date=f"max({DATE})",
        **{name: exact_sum(name) for name in _BALANCE_COLUMNS + TARGET_COLUMNS},
        null_amounts=f"sum({' + '.join(f'int({name} IS NULL)' for name in AMOUNT_COLUMNS)})",
    )
    return (
        ledger.selectExpr("*", f"{month_start()} AS month_start")
        .groupBy("month_start")
        .agg(*aggs)
    )
