"""Ledger rollups and fund flow reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE
from tidebook.operators import insights, rollup, sketches
from tidebook.operators.day_features import (
    add_calendar_features,
    add_holiday_features,
    add_market_features,
)
from tidebook.operators.joins import join_date_range
from tidebook.operators.ledger import filter_to_history
from tidebook.operators.series import build_daily_series, build_fund_series
from tidebook.plans.features import store_daily_table
from tidebook.queries.common import load_flow_series
from tidebook.schemas import CITY_KEYS, TARGET_COLUMNS
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse

_HISTORY_RANGE = (TIMELINE.history_start, TIMELINE.history_end)
_FLOWS_AND_USERS = (*TARGET_COLUMNS, "active_users")


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fund's gap-filled daily table of flows, balances and user counts."""
    return store_daily_table(
        FundTables.in_folder(spark, folder), Warehouse.scratch(spark, "daily")
    )


def city_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the city-level daily table. Users with no city or profile are grouped under a null city."""
    return store_daily_table(
        FundTables.in_folder(spark, folder),
        Warehouse.scratch(spark, "daily"),
        CITY_KEYS,
    )


def segment_daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series of flows and active users per combination of city, sex and zodiac sign."""
    keys = ("city", "sex", "constellation")
    return build_daily_series(
        FundTables.in_folder(spark, folder), keys, TIMELINE, _FLOWS_AND_USERS
    )


def segment_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly flows and exact user counts at the (city, sex), city and fund levels."""
    tables = FundTables.in_folder(spark, folder)
    return rollup.aggregate_by_segment_month(
        filter_to_history(tables.ledger, TIMELINE), tables.profile
    )


def weekly_flow_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily inflows, outflows and active users, with week-over-week flow comparisons."""
    return insights.week_over_week(
        build_fund_series(
            FundTables.in_folder(spark, folder).ledger, TIMELINE, _FLOWS_AND_USERS
        )
    )


def calendar_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of weekdays, paydays, month boundaries and holidays on each city's mean flows."""
    holidays = FundTables.in_folder(spark, folder).holidays
    calendar_df = add_calendar_features(
        add_holiday_features(build_date_spine(spark, *_HISTORY_RANGE), holidays)
    )
    return insights.calendar_effects(
        join_date_range(
            load_flow_series(spark, folder, CITY_KEYS), calendar_df, *_HISTORY_RANGE
        ),
        CITY_KEYS,
    )


def rate_flow_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of each city's flows with fund yields and interbank rates."""
    tables = FundTables.in_folder(spark, folder)
    rates_df = add_market_features(
        build_date_spine(spark, *_HISTORY_RANGE),
        tables.fund_yield,
        tables.interbank_rate,
    )
    return insights.rate_correlations(
        join_date_range(
            load_flow_series(spark, folder, CITY_KEYS), rates_df, *_HISTORY_RANGE
        ),
        CITY_KEYS,
    )


def top_daily_redeemers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest redemptions per day to help explain redemption spikes."""
    return insights.top_redeemers(FundTables.in_folder(spark, folder).ledger, TIMELINE)


def latest_user_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's latest ledger record in the history period, with its city and the days since that record."""
    tables = FundTables.in_folder(spark, folder)
    return insights.latest_positions(tables.ledger, tables.profile, TIMELINE)


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily distinct counts of active, purchasing and redeeming users."""
    return sketches.approx_daily_users(
        FundTables.in_folder(spark, folder).ledger, TIMELINE
    )


def approx_rolling_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per city over the 7 and 30 days preceding each date."""
    tables = FundTables.in_folder(spark, folder)
    return sketches.approx_rolling_users(
        tables.ledger, tables.profile, CITY_KEYS, TIMELINE
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily amounts per city and month to show the typical and tail values that averages hide."""
    tables = FundTables.in_folder(spark, folder)
    return sketches.approx_amount_quantiles(
        filter_to_history(tables.ledger, TIMELINE), tables.profile, CITY_KEYS
    )
