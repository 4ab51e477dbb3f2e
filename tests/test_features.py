"""Test time series and feature operators on inputs small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests import odd_fund
from tests.support import (
    assert_same_rows,
    make_ledger_row,
    collect_column,
    day,
    make_df,
)
from tidebook.config import TIMELINE, Timeline
from tidebook.feature_names import FEATURES, SAME_DAY_FEATURES, get_target_features
from tidebook.operators import day_features, windows
from tidebook.operators.ledger import deduplicate_and_join_profile, deduplicate_ledger
from tidebook.operators.rollup import (
    daily_totals,
    compute_monthly_control_totals,
    aggregate_by_segment,
)
from tidebook.operators.series import fill_missing_dates, build_fund_series
from tidebook.operators.training import (
    build_training_table_from_inputs,
    lag_same_day_features,
)
from tidebook.schemas import (
    AMOUNT_COLUMNS,
    CITY_KEYS,
    FUND_KEYS,
    USER_KEYS,
    FUND_YIELD,
    INTERBANK_RATE,
    LEDGER,
    PROFILE,
)
from tidebook.sources.calendars import build_date_spine, build_holiday_table
from tidebook.sources.tables import FundTables


def make_purchases_df(spark, amounts):
    rows = [
        make_ledger_row(1, day("2014-01-01", offset), purchase=amount, redeem=0)
        for offset, amount in enumerate(amounts)
    ]
    return make_df(spark, rows).select("report_date", "purchase", "redeem")


def make_tables_with_ledger(spark, input_dir, ledger_rows):
    tables = FundTables.in_folder(spark, input_dir)
    return FundTables(
        lambda table: (
            make_df(spark, ledger_rows) if table is LEDGER else tables.open(table)
        )
    )


def test_trailing_features_exclude_current_day(spark):
    series_df = make_purchases_df(spark, [10, 0, 30, 20])
    assert collect_column(windows.lag_features(series_df), "purchase_lag_1") == [
        None,
        10,
        0,
        30,
    ]
    assert collect_column(windows.rolling_mean(series_df), "purchase_mean_7") == [
        None,
        10,
        5,
        pytest.approx(40 / 3),
    ]
    assert collect_column(
        windows.rolling_mean(series_df, days=(2,)), "purchase_mean_2"
    ) == [None, 10, 5, 15]
    assert collect_column(windows.rolling_std(series_df), "purchase_std_7") == [
        None,
        0,
        5,
        pytest.approx(12.472191),
    ]
    assert collect_column(windows.rolling_extremes(series_df), "purchase_min_7") == [
        None,
        10,
        0,
        0,
    ]
    assert collect_column(windows.change_rates(series_df), "purchase_change_1") == [
        0,
        -1,
        0,
        pytest.approx(-1 / 3),
    ]


def test_weekday_mean_includes_zeros_and_excludes_days_before_series_start(spark):
    series_df = make_purchases_df(spark, [20, *[1] * 6, 0, *[1] * 6, 10, *[1] * 7])
    means = collect_column(windows.same_weekday(series_df), "purchase_weekday_mean")
    assert (means[:7], means[21]) == ([None] * 7, 10)


def test_rolling_mean_keeps_precision_after_large_amount_leaves_window(spark):
    series_df = make_purchases_df(spark, [odd_fund.MAX_AMOUNT, "0.01", "0.02", "0.03"])
    assert (
        collect_column(windows.rolling_mean(series_df, days=(2,)), "purchase_mean_2")[
            -1
        ]
        == 0.015
    )


def test_fills_missing_dates_with_zeros(spark):
    ledger_df = make_df(
        spark,
        [
            make_ledger_row(1, "2014-01-02", purchase=5),
            make_ledger_row(1, "2014-01-04"),
        ],
    )
    ledger_df = ledger_df.select("user_id", "report_date", "purchase")
    assert collect_column(fill_missing_dates(ledger_df, USER_KEYS), "purchase") == [
        5,
        0,
        0,
    ]
    assert collect_column(
        fill_missing_dates(ledger_df, USER_KEYS, day("2014-01-01"), day("2014-01-05")),
        "purchase",
    ) == [0, 5, 0, 0, 0]


def test_fund_series_covers_all_dates_for_empty_ledger(spark):
    assert (
        collect_column(build_fund_series(make_df(spark, []), TIMELINE), "active_users")
        == [0] * 427
    )


@pytest.mark.parametrize("large", ["999999999.99", "-1000000000", odd_fund.MAX_AMOUNT])
def test_totals_are_exact_even_when_cents_overflow_int64(spark, large):
    amounts = [large, large, "0.29", "-0.57", "1.10", None]
    ledger_df = make_df(
        spark,
        [
            make_ledger_row(user_id, "2014-01-01", purchase=amount)
            for user_id, amount in enumerate(amounts)
        ]
        * 2,
    )
    for totals_df in (
        daily_totals(ledger_df),
        aggregate_by_segment(ledger_df, make_df(spark, [], PROFILE), CITY_KEYS),
    ):
        (total,) = totals_df.collect()
        assert (total.purchase, total.redeem, total.active_users) == (
            2 * Decimal(large) + Decimal("0.82"),
            0,
            6,
        )


def test_control_totals_count_null_amounts_and_sum_balances_by_month(spark):
    rows = [
        make_ledger_row(
            1, "2014-01-01", balance_today="1.10", balance_yesterday=5, purchase=0
        ),
        make_ledger_row(1, "2014-01-31", balance_today="-0.05", redeem=2),
        make_ledger_row(2, "2014-01-31"),
        make_ledger_row(2, "2014-02-01"),
    ]
    assert sorted(compute_monthly_control_totals(make_df(spark, rows)).collect()) == [
        (
            day("2014-01-01"),
            3,
            2,
            day("2014-01-01"),
            day("2014-01-31"),
            Decimal("1.05"),
            5,
            0,
            2,
            3 * 16 - 5,
        ),
        (day("2014-02-01"), 1, 1, day("2014-02-01"), day("2014-02-01"), 0, 0, 0, 0, 16),
    ]


def test_calendar_features(spark):
    rows = day_features.add_calendar_features(
        build_date_spine(spark, day("2000-01-01"), day("2014-12-31"))
    ).collect()
    features_by_date = {str(row.report_date): row for row in rows}
    assert features_by_date["2014-08-31"][1:] == (1, 1, 31, 8, 3, 5, 0, 1, 0, 0)
    assert features_by_date["2014-12-29"][1:] == (2, 0, 29, 12, 4, 5, 0, 1, 1, 0)
    assert [
        features_by_date[iso_date].is_month_end
        for iso_date in ("2014-02-25", "2014-02-26", "2000-02-26")
    ] == [0, 1, 0]


def test_holiday_distances_for_built_in_calendar(spark):
    holidays_df = build_holiday_table(spark)
    spine_df = build_date_spine(spark, TIMELINE.history_start, TIMELINE.forecast_end)
    features_by_date = {
        str(row[0]): row[1:]
        for row in day_features.add_holiday_features(spine_df, holidays_df).collect()
    }
    assert (holidays_df.count(), len(features_by_date)) == (30, 457)
    assert features_by_date["2013-07-01"] == (0, 80, None)
    assert features_by_date["2014-06-02"] == (1, 0, 0)
    assert features_by_date["2014-09-01"] == (0, 5, 91)
    assert features_by_date["2014-09-09"] == (0, None, 1)


def test_forward_fill_propagates_published_null_rates(spark):
    yield_rows = [
        {"rate_date": day("2014-01-02"), "yield_7d": 1.5},
        {"rate_date": day("2014-01-04")},
    ]
    spine_df = build_date_spine(spark, day("2014-01-01"), day("2014-01-06"))
    rates_df = day_features.add_market_features(
        spine_df,
        make_df(spark, yield_rows, FUND_YIELD),
        make_df(spark, [], INTERBANK_RATE),
    )
    assert collect_column(rates_df, "yield_7d") == [None, 1.5, 1.5, None, None, None]


@pytest.mark.parametrize(
    ("published", "expected"),
    [
        ({}, [None, None, None]),
        ({"1700-01-01": 1.0, "2014-01-01": 2.0}, [None, 1.0, 2.0]),
    ],
    ids=["no rates", "a span too long to broadcast"],
)
def test_asof_rate_join_handles_extreme_dates(spark, published, expected):
    ledger_df = make_df(
        spark,
        [
            make_ledger_row(1, iso_date)
            for iso_date in ("1600-01-01", "1970-01-01", "9999-12-31")
        ],
    )
    yields_df = make_df(
        spark,
        [
            {"rate_date": day(iso_date), "yield_7d": value}
            for iso_date, value in published.items()
        ],
        FUND_YIELD,
    )
    assert (
        collect_column(
            day_features.join_rates_asof(
                ledger_df, yields_df, make_df(spark, [], INTERBANK_RATE)
            ),
            "yield_7d",
        )
        == expected
    )


def test_rejects_invalid_date_ranges(spark):
    with pytest.raises(ValueError, match="after its end"):
        build_date_spine(spark, day("2014-01-02"), day("2014-01-01"))
    with pytest.raises(ValueError, match="valid_start"):
        Timeline(valid_start=day("2015-01-01"))


def test_each_target_uses_55_of_77_features():
    purchase_features = get_target_features("purchase")
    assert (len(FEATURES), len(purchase_features), len(SAME_DAY_FEATURES)) == (
        77,
        55,
        18,
    )
    assert list(purchase_features) == list(get_target_features("redeem"))
    assert {"purchase_lag_1", "redeem_per_user", "purchase_redeem_ratio"} <= set(
        purchase_features.values()
    )
    assert not {"redeem_lag_1", "redeem_change_7", "purchase", "redeem"} & set(
        purchase_features.values()
    )


def test_city_training_rows_match_fund_training_rows_for_single_city_ledger(
    spark, odd_folder
):
    city_training_df = build_training_table_from_inputs(
        FundTables.in_folder(spark, odd_folder), CITY_KEYS, TIMELINE
    )
    single_city_tables = make_tables_with_ledger(
        spark,
        odd_folder,
        [row for row in odd_fund.ledger() if row["user_id"] in (1, 2)],
    )
    assert_same_rows(
        city_training_df.filter("city = 10").drop("city"),
        build_training_table_from_inputs(single_city_tables, FUND_KEYS, TIMELINE),
        tolerance=0,
    )


def test_lagging_same_day_features_prevents_target_leakage(spark, odd_folder):
    def collect_features_by_date(ledger_rows):
        training_df = lag_same_day_features(
            build_training_table_from_inputs(
                make_tables_with_ledger(spark, odd_folder, ledger_rows),
                FUND_KEYS,
                TIMELINE,
            ),
            FUND_KEYS,
        )
        return {row[0]: row for row in training_df.drop("purchase", "redeem").collect()}

    before = collect_features_by_date(odd_fund.ledger())
    after = collect_features_by_date(
        [
            *odd_fund.ledger(),
            make_ledger_row(777, "2014-06-10", purchase=500, redeem=70, category1=70),
        ]
    )
    assert min(
        report_date
        for report_date in before
        if before[report_date] != after[report_date]
    ) == day("2014-06-11")


def test_deduplicate_ledger_preserves_amounts_of_any_magnitude(spark):
    amounts = [
        None,
        "0.01",
        "9999999999999999.99",
        "10000000000000000.00",
        "-999999999999999999.99",
    ]
    rows = [
        make_ledger_row(user_id, "2014-01-05", purchase=amount, redeem="-1.25")
        for user_id, amount in enumerate(amounts)
    ]
    assert_same_rows(deduplicate_ledger(make_df(spark, rows * 2)), make_df(spark, rows))


def test_deduplicate_ledger_shuffles_typical_amounts_in_compact_encoding(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deduplicated_df = deduplicate_ledger(
        make_df(
            session,
            [make_ledger_row(1, "2014-01-05", **dict.fromkeys(AMOUNT_COLUMNS, 5))] * 2,
        )
    )
    deduplicated_df.collect()
    plan_node = deduplicated_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    shuffle_bytes, shuffle_records = (
        plan_node.metrics().apply(name).value()
        for name in ("dataSize", "shuffleRecordsWritten")
    )
    assert shuffle_bytes / shuffle_records < 16 * len(AMOUNT_COLUMNS)


def test_deduplicate_and_join_profile_preserves_amounts_of_any_magnitude(spark):
    amounts = [
        None,
        "0.01",
        "9999999999999999.99",
        "10000000000000000.00",
        "-999999999999999999.99",
    ]
    rows = [
        make_ledger_row(1, f"2014-01-0{n}", purchase=amount, redeem="-1.25")
        for n, amount in enumerate(amounts, start=1)
    ]
    deduplicated_df = deduplicate_and_join_profile(make_df(spark, rows * 2))
    assert deduplicated_df.dtypes == make_df(spark, rows).dtypes
    assert (
        deduplicated_df.sort("report_date").collect()
        == make_df(spark, rows).sort("report_date").collect()
    )


def test_deduplicate_and_join_profile_shuffles_typical_amounts_in_compact_encoding(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ledger_rows = [
        make_ledger_row(1, f"2014-01-{n}", **dict.fromkeys(AMOUNT_COLUMNS, 5))
        for n in range(10, 30)
    ]
    deduplicated_df = deduplicate_and_join_profile(
        make_df(session, ledger_rows).coalesce(2)
    )
    deduplicated_df.collect()
    plan_node = deduplicated_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("dataSize").value() / len(ledger_rows) < 16 * len(
        AMOUNT_COLUMNS
    )
