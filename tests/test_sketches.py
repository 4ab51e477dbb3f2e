"""Tests comparing sketch estimates with exact results on the edge-case dataset and on groups above sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_ledger_row,
    day,
    run_duckdb_query,
    make_df,
)
from tidebook.config import TIMELINE
from tidebook.operators import sketches
from tidebook.queries import flows
from tidebook.queries.common_sql import CITY_SERIES, FUND_SERIES, HISTORY_WITH_PROFILE
from tidebook.schemas import CITY_KEYS, PROFILE


def assert_quantiles_match(row, amounts):
    sorted_amounts = sorted(amounts)
    assert row.amount_count == len(sorted_amounts)
    assert row.p50 <= row.p90 <= row.p99
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect_left(sorted_amounts, row[name]) + 1
        max_rank = bisect_right(sorted_amounts, row[name])
        rank_tolerance = 0.005 * len(sorted_amounts) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_amounts)
            <= max_rank + rank_tolerance
        )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return a ledger with 100,000 users on one day, the first 60,000 of whom are also active the next day."""
    return spark.range(160_000, numPartitions=5).selectExpr(
        "id % 100000 AS user_id",
        "date_add(DATE'2014-01-22', int(id DIV 100000)) AS report_date",
        "cast(id * 7919 % 160001 * 0.01 AS decimal(20,2)) AS purchase",
        "cast(IF(id % 2 = 0, 1, NULL) AS decimal(20,2)) AS redeem",
    )


def test_small_daily_counts_are_exact(spark, odd_folder):
    exact_sql = f"SELECT report_date, active_users, purchase_users, redeem_users FROM {FUND_SERIES}"
    assert_same_rows(
        flows.approx_daily_users(spark, odd_folder),
        run_duckdb_query(odd_folder, exact_sql),
    )


def test_small_rolling_counts_are_exact(spark, odd_folder):
    exact_sql = f"""
        SELECT s.city, s.report_date,
               count(DISTINCT user_id) FILTER (WHERE s.report_date - r.report_date <= 7) AS users_7,
               count(DISTINCT user_id) AS users_30
        FROM {CITY_SERIES} s LEFT JOIN {HISTORY_WITH_PROFILE} r
            ON r.city IS NOT DISTINCT FROM s.city AND r.report_date BETWEEN s.report_date - 30 AND s.report_date - 1
        GROUP BY 1, 2
    """
    assert_same_rows(
        flows.approx_rolling_users(spark, odd_folder),
        run_duckdb_query(odd_folder, exact_sql),
    )


def test_large_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, crowd
):
    estimates_df = sketches.approx_daily_users(crowd, TIMELINE)
    peak_day_row = estimates_df.filter("report_date = '2014-01-22'").first()
    assert peak_day_row[1:] == pytest.approx((100_000, 100_000, 50_000), rel=0.05)
    with_duplicates_df = crowd.union(crowd.filter("user_id % 3 = 0")).repartition(3)
    assert_same_rows(
        sketches.approx_daily_users(with_duplicates_df, TIMELINE), estimates_df
    )

    rolling_df = sketches.approx_rolling_users(
        with_duplicates_df, make_df(spark, [], PROFILE), CITY_KEYS, TIMELINE
    )
    counts_by_date = {row.report_date: row[2:] for row in rolling_df.collect()}
    assert counts_by_date[day("2014-01-22")] == (0, 0)
    assert counts_by_date[day("2014-01-30")] == pytest.approx(
        (60_000, 100_000), rel=0.05
    )


def test_quantiles_on_edge_case_dataset(spark, odd_folder):
    amounts_sql = f"""
        SELECT city, date_trunc('month', report_date)::DATE, target, list(amount)
        FROM (SELECT *, unnest(['purchase', 'redeem']) AS target, unnest([purchase, redeem]) AS amount
              FROM {HISTORY_WITH_PROFILE})
        WHERE amount > 0 GROUP BY 1, 2, 3
    """
    amounts_by_group = {
        tuple(key): values
        for *key, values in map(
            dict.values, run_duckdb_query(odd_folder, amounts_sql).to_pylist()
        )
    }
    rows = flows.approx_amount_quantiles(spark, odd_folder).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        assert_quantiles_match(row, amounts_by_group[row[:3]])


def test_quantiles_on_large_group(spark, crowd):
    estimates_df = sketches.approx_amount_quantiles(
        crowd, make_df(spark, [], PROFILE), CITY_KEYS
    )
    amounts = crowd.filter("purchase > 0").toArrow()["purchase"].to_pylist()
    assert_quantiles_match(estimates_df.filter("target = 'purchase'").first(), amounts)


def test_quantiles_on_amounts_exceeding_double_precision(spark):
    amounts = [Decimal(n) for n in range(1, 61)] + [
        10**18 - Decimal(n) / 100 for n in range(1, 41)
    ]
    ledger_df = make_df(
        spark,
        [
            make_ledger_row(user_id, "2014-01-01", purchase=amount, redeem=1)
            for user_id, amount in enumerate(amounts)
        ],
    )
    estimates_df = sketches.approx_amount_quantiles(
        ledger_df, make_df(spark, [], PROFILE), CITY_KEYS
    )
    purchase_row, redeem_row = estimates_df.sort("target").collect()
    assert_quantiles_match(purchase_row, amounts)
    assert_quantiles_match(redeem_row, [1] * 100)
