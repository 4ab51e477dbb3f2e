"""DuckDB reference SQL for the rollups and flow reports. Approximate queries have no exact expected result and are omitted."""

from tidebook.queries.common_sql import (
    CITY_SERIES,
    FUND_SERIES,
    HISTORY_ROWS,
    HISTORY_WITH_PROFILE,
    USER_COUNTS,
    expand_template,
    safe_divide,
    over_clause,
    segment_series_sql,
    sum_exprs,
)
from tidebook.queries.features_sql import DATE_FEATURES, MARKET, MARKET_FEATURES

DAILY_ROLLUP = f"SELECT * FROM {FUND_SERIES}"
CITY_DAILY_ROLLUP = f"SELECT * FROM {CITY_SERIES}"
SEGMENT_DAILY_FLOWS = f"""
SELECT city, sex, constellation, report_date, purchase, redeem, active_users
FROM {segment_series_sql("city", "sex", "constellation")}
"""

_MONTHLY_ROLLUP_TEMPLATE = f"""
SELECT date_trunc('month', report_date)::DATE AS month_start, @, {sum_exprs()}, {USER_COUNTS}
FROM {HISTORY_WITH_PROFILE} GROUP BY 1, 2, 3, 4
"""
SEGMENT_MONTH_TOTALS = expand_template(
    _MONTHLY_ROLLUP_TEMPLATE,
    ["'city_sex' AS level, city, sex", "'city', city, NULL", "'fund', NULL, NULL"],
    " UNION ALL ",
)

WEEKLY_FLOW_COMPARISON = f"""
SELECT report_date, purchase, redeem, (purchase - redeem)::DECIMAL(30,2) AS net_flow, active_users,
       {expand_template(f"lag(@, 7) {over_clause('fund')} AS @_lag_7")}, {expand_template(f"avg(@) {over_clause('fund', 7)} AS @_mean_7")},
       {expand_template(f"{safe_divide('@ - @_lag_7', '@_lag_7')} AS @_change_7")}
FROM (SELECT 0 AS fund, * FROM {FUND_SERIES})
"""

_CALENDAR_EFFECT_TEMPLATE = f"""
SELECT city, '@' AS feature, @ AS feature_value, count(*)::INT AS day_count, {expand_template("avg(@) AS @_mean")},
       {expand_template(f"{safe_divide('avg(@)', 'any_value(@_overall)')} AS @_lift")}
FROM dated GROUP BY city, @
"""
_CALENDAR_EFFECT_COLUMNS = [
    "day_of_week",
    "is_payday",
    "is_month_start",
    "is_month_end",
    "is_quarter_end",
    "is_holiday",
]
CALENDAR_EFFECTS = f"""
WITH dated AS MATERIALIZED (
    SELECT *, {expand_template("avg(@) OVER (PARTITION BY city) AS @_overall")}
    FROM {CITY_SERIES} JOIN ({DATE_FEATURES}) USING (report_date)
)
{expand_template(_CALENDAR_EFFECT_TEMPLATE, _CALENDAR_EFFECT_COLUMNS, " UNION ALL ")}
"""

RATE_FLOW_CORRELATION = f"""
WITH rates AS (
    SELECT report_date, unnest({list(MARKET)}) AS rate_name, unnest([{expand_template("@", MARKET)}]) AS rate
    FROM ({MARKET_FEATURES})
),
flows AS (
    SELECT city, report_date, unnest(['purchase', 'redeem']) AS target, unnest([purchase, redeem]) AS flow
    FROM {CITY_SERIES}
)
SELECT city, rate_name, target, count(rate)::INT AS day_count,
       CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT flow) FILTER (WHERE rate IS NOT NULL) > 1
            THEN corr(rate, flow) END AS correlation
FROM flows JOIN rates USING (report_date) GROUP BY 1, 2, 3
"""

TOP_DAILY_REDEEMERS = f"""
WITH totalled AS (
    SELECT *, (sum(redeem) OVER (PARTITION BY report_date))::DECIMAL(30,2) AS day_redeem FROM {HISTORY_ROWS}
)
SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY redeem DESC, user_id))::INT AS place,
       user_id, redeem, day_redeem, {safe_divide("redeem", "day_redeem")} AS redeem_share
FROM totalled WHERE redeem > 0 QUALIFY place <= 10
"""

LATEST_USER_POSITION = f"""
SELECT user_id, report_date, city, balance_today, purchase, redeem, (DATE '2014-08-31' - report_date)::INT AS idle_days
FROM {HISTORY_WITH_PROFILE} QUALIFY report_date = max(report_date) OVER (PARTITION BY user_id)
"""
