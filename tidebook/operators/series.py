"""Gap-free daily time series, in which a lag of n rows equals a lag of n days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.feature_names import LOOKBACK_DAYS
from tidebook.functions.dates import date_literal
from tidebook.functions.sql import to_select_exprs, over
from tidebook.operators.joins import join_date_range
from tidebook.operators.ledger import deduplicate_and_join_profile, filter_to_history
from tidebook.operators.rollup import (
    DAILY_MEASURES,
    FLOWS,
    TOTAL_BALANCE,
    daily_totals,
    aggregate_by_segment,
)
from tidebook.schemas import USER_KEYS, DATE, TARGET_COLUMNS, USER_ID
from tidebook.session import get_default_partitions
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.tables import FundTables


def fill_missing_dates(
    daily: DataFrame,
    keys: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Add a zero-filled row for each date missing from a series, and replace null values with 0.

    Each series spans `start` to `end`, which must cover all its rows and default to its first and last dates.
    Each row is exploded into the dates up to the next row, which avoids a calendar join and a second pass.
    """
    window = over(keys)
    span_start = (
        f"IF(lag({DATE}) {window} IS NULL, {date_literal(start)}, {DATE})"
        if start
        else DATE
    )
    span_end = f"coalesce(date_sub(lead({DATE}) {window}, 1), {date_literal(end) if end else DATE})"
    spans = daily.selectExpr(
        "*",
        f"datediff({span_start}, {DATE}) AS back",
        f"datediff({span_end}, {DATE}) AS ahead",
    )
    fill_exprs = {
        name: f"IF(shift = 0, coalesce({name}, 0), 0)"
        for name in daily.columns
        if name not in (*keys, DATE)
    }
    exploded = spans.selectExpr("*", "explode(sequence(back, ahead)) AS shift")
    return exploded.selectExpr(
        *keys, f"date_add({DATE}, shift) AS {DATE}", *to_select_exprs(fill_exprs)
    )


def build_fund_series(
    ledger: DataFrame, timeline: Timeline, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Build the fund-level series over the full history period, even if the ledger is empty."""
    start = timeline.history_start
    end = timeline.history_end
    totals = daily_totals(filter_to_history(ledger, timeline), measures)
    series = join_date_range(
        build_date_spine(ledger.sparkSession, start, end), totals, start, end
    )
    return series.selectExpr(
        DATE, *to_select_exprs({name: f"coalesce({name}, 0)" for name in measures})
    )


def fill_history_dates(
    totals: DataFrame, keys: Sequence[str], timeline: Timeline, since: date = date.min
) -> DataFrame:
    """Zero-fill each segment's daily totals over the history period, starting no earlier than `since`."""
    # A small input explodes into many rows here, so fix the partition count to stop AQE from coalescing partitions.
    repartitioned = totals.repartition(
        get_default_partitions(totals.sparkSession), *keys
    )
    return fill_missing_dates(
        repartitioned, keys, max(timeline.history_start, since), timeline.history_end
    )


def build_segment_series(
    tables: FundTables,
    keys: Sequence[str],
    timeline: Timeline,
    measures: Sequence[str] = DAILY_MEASURES,
) -> DataFrame:
    """Build a series over the full history period for each profile segment with a ledger row in that period."""
    totals = aggregate_by_segment(
        filter_to_history(tables.ledger, timeline), tables.profile, keys, measures
    )
    return fill_history_dates(totals, keys, timeline)


def build_account_series(
    ledger: DataFrame, timeline: Timeline, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Build one series per account, from its first to its last row in the history period. User counts are 0 or 1."""
    measure_exprs = {name: name for name in FLOWS} | {
        TOTAL_BALANCE: "balance_today",
        "active_users": "1L",
    }
    measure_exprs |= {
        f"{target}_users": f"bigint({target} > 0)" for target in TARGET_COLUMNS
    }
    columns = to_select_exprs({name: measure_exprs[name] for name in measures})
    return fill_missing_dates(
        deduplicate_and_join_profile(
            filter_to_history(ledger, timeline).selectExpr(USER_ID, DATE, *columns)
        ),
        USER_KEYS,
    )


def build_daily_series(
    tables: FundTables,
    keys: Sequence[str],
    timeline: Timeline,
    measures: Sequence[str] = DAILY_MEASURES,
) -> DataFrame:
    """Build daily series at the fund, account or profile segment level, depending on `keys`."""
    if not keys:
        return build_fund_series(tables.ledger, timeline, measures)
    if tuple(keys) == USER_KEYS:
        return build_account_series(tables.ledger, timeline, measures)
    return build_segment_series(tables, keys, timeline, measures)


def select_recent_rows(ledger: DataFrame, timeline: Timeline, since: date) -> DataFrame:
    """Return history rows from `since` onward, replacing older rows with placeholders dated the day before `since`.

    Placeholders only mark that a series had already started. The older amounts are never read, and an account's
    placeholders are identical, so they are deduplicated before any shuffle.
    """
    history = filter_to_history(ledger, timeline)
    placeholder_date_expr = f"{date_literal(since - timedelta(days=1))} AS {DATE}"
    placeholders = history.filter(f"{DATE} < {date_literal(since)}").selectExpr(
        USER_ID, placeholder_date_expr
    )
    return history.filter(f"{DATE} >= {date_literal(since)}").unionByName(
        placeholders, allowMissingColumns=True
    )


def get_lookback_start(day: date) -> date:
    """Return the earliest date that the features for `day` depend on."""
    return day - timedelta(days=LOOKBACK_DAYS)


def build_recent_segment_series(
    tables: FundTables,
    keys: Sequence[str],
    timeline: Timeline,
    since: date,
    measures: Sequence[str] = TARGET_COLUMNS,
) -> DataFrame:
    """Build the rows of `build_segment_series` from `since` onward, with a much smaller shuffle."""
    totals = aggregate_by_segment(
        select_recent_rows(tables.ledger, timeline, since),
        tables.profile,
        keys,
        measures,
    )
    return fill_history_dates(totals, keys, timeline, since - timedelta(days=1)).filter(
        f"{DATE} >= {date_literal(since)}"
    )


def build_active_account_series(ledger: DataFrame, timeline: Timeline) -> DataFrame:
    """Build both target series through the end of history for accounts with a row in the validation period.

    The series go back only as far as the feature lookback window of the validation period.
    """
    recent = select_recent_rows(
        ledger.select(USER_ID, DATE, *TARGET_COLUMNS),
        timeline,
        get_lookback_start(timeline.valid_start),
    )
    with_last_date = deduplicate_and_join_profile(recent).selectExpr(
        "*", f"max({DATE}) OVER (PARTITION BY {USER_ID}) AS last_date"
    )
    active = with_last_date.filter(
        f"last_date >= {date_literal(timeline.valid_start)}"
    ).drop("last_date")
    return fill_missing_dates(active, USER_KEYS, end=timeline.history_end)
