"""Features that depend only on the date: calendar, holidays and market rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidebook.feature_names import (
    CALENDAR_FEATURES,
    MARKET_FEATURES,
    RATE_FEATURES,
    YIELD_FEATURES,
)
from tidebook.functions.dates import calendar_flags, calendar_parts, date_literal
from tidebook.functions.sql import to_select_exprs
from tidebook.operators.joins import asof_join, join_date_range
from tidebook.schemas import DATE
from tidebook.sources.calendars import build_date_spine

_PUBLICATION_DATE_COLUMNS = ("yield_date", "interbank_date")


def add_calendar_features(dates_df: DataFrame) -> DataFrame:
    """Add the ten calendar features (date parts and flags)."""
    feature_exprs = calendar_parts() | calendar_flags()
    return dates_df.selectExpr(
        "*", *to_select_exprs({name: feature_exprs[name] for name in CALENDAR_FEATURES})
    )


def add_holiday_features(dates_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add a holiday flag, and the days until the next and since the last holiday (null if there is none)."""
    joined_df = asof_join(
        dates_df,
        backward=[
            holidays_df.selectExpr("holiday_date", "holiday_date AS last_holiday")
        ],
        forward=[
            holidays_df.selectExpr("holiday_date", "holiday_date AS next_holiday")
        ],
    )
    return joined_df.selectExpr(
        *dates_df.columns,
        f"int(last_holiday <=> {DATE}) AS is_holiday",
        f"datediff(next_holiday, {DATE}) AS days_to_holiday",
        f"datediff({DATE}, last_holiday) AS days_since_holiday",
    )


def add_market_features(
    dates_df: DataFrame, fund_yield_df: DataFrame, interbank_rate_df: DataFrame
) -> DataFrame:
    """Add the two yields and four interbank rates that were last published on or before each day."""
    return _forward_fill_rates(dates_df, fund_yield_df, interbank_rate_df).drop(
        *_PUBLICATION_DATE_COLUMNS
    )


def join_rates_asof(
    df: DataFrame, fund_yield_df: DataFrame, interbank_rate_df: DataFrame
) -> DataFrame:
    """As-of join the effective rates and their publication dates to a table of any size and date range.

    The as-of match is computed once per day in the published date range, and `df` is not shuffled. Dates after that
    range use its last day; dates before it get nulls.
    """
    rate_dates_df = fund_yield_df.select("rate_date").union(
        interbank_rate_df.select("rate_date")
    )
    min_date, max_date = rate_dates_df.selectExpr(
        "min(rate_date)", "max(rate_date)"
    ).first()
    if min_date is None:
        min_date = max_date = date.max
    lookup_df = _forward_fill_rates(
        build_date_spine(df.sparkSession, min_date, max_date),
        fund_yield_df,
        interbank_rate_df,
    )
    keyed_df = df.selectExpr(
        "*",
        f"IF({DATE} > {date_literal(max_date)}, {date_literal(max_date)}, {DATE}) AS lookup_date",
    )
    joined_df = join_date_range(
        keyed_df,
        lookup_df.withColumnRenamed(DATE, "lookup_date"),
        min_date,
        max_date,
        on="lookup_date",
    )
    return joined_df.select(*df.columns, *_PUBLICATION_DATE_COLUMNS, *MARKET_FEATURES)


def _forward_fill_rates(
    dates_df: DataFrame, fund_yield_df: DataFrame, interbank_rate_df: DataFrame
) -> DataFrame:
    yields_df = fund_yield_df.selectExpr(
        "rate_date", "rate_date AS yield_date", *YIELD_FEATURES
    )
    rates_df = interbank_rate_df.selectExpr(
        "rate_date", "rate_date AS interbank_date", *RATE_FEATURES
    )
    return asof_join(dates_df, backward=[yields_df, rates_df])
