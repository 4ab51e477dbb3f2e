"""DuckDB reference SQL for the audit queries."""

from tidebook.queries.common_sql import (
    AMOUNTS,
    CALENDAR_DAYS,
    HISTORY_ROWS,
    LEDGER,
    TARGETS,
    expand_template,
    sum_exprs,
)
from tidebook.queries.features_sql import CITY_TRAINING, FEATURES, FUND_TRAINING


def _table_summary_sql(name: str, relation: str, date_col: str) -> str:
    return f"SELECT '{name}', count(*), count(DISTINCT {date_col}), min({date_col}), max({date_col}), NULL FROM {relation}"


WAREHOUSE_REPORT = f"""
SELECT 'user_ledger' AS table_name, count(*) AS row_count, count(DISTINCT (user_id, report_date)) AS key_count,
       min(report_date) AS first_date, max(report_date) AS last_date, count(DISTINCT user_id) AS user_count
FROM user_ledger
UNION ALL
SELECT 'user_profile', count(*), count(DISTINCT user_id), NULL, NULL, count(DISTINCT user_id) FROM user_profile
UNION ALL {_table_summary_sql("fund_yield", "fund_yield", "rate_date")}
UNION ALL {_table_summary_sql("interbank_rate", "interbank_rate", "rate_date")}
UNION ALL {_table_summary_sql("holidays", "holidays", "holiday_date")}
UNION ALL {_table_summary_sql("calendar", CALENDAR_DAYS, "report_date")}
"""

_KEY_VIOLATIONS_TEMPLATE = f"""
SELECT '@' AS table_name, user_id, report_date, count(*) AS row_count,
       count(DISTINCT [{", ".join(AMOUNTS)}]) AS version_count,
       CASE WHEN user_id IS NULL OR report_date IS NULL THEN 'null_key'
            WHEN version_count > 1 THEN 'conflict' ELSE 'repeat' END AS violation
FROM @ GROUP BY user_id, report_date HAVING count(*) > 1 OR user_id IS NULL OR report_date IS NULL
"""
LEDGER_KEY_VIOLATIONS = expand_template(
    _KEY_VIOLATIONS_TEMPLATE, ["user_ledger", "ledger_updates"], " UNION ALL "
)

LEDGER_IDENTITY_AUDIT = f"""
WITH filled AS (SELECT user_id, report_date, {expand_template("coalesce(@, 0)::DECIMAL(30,2) AS @", AMOUNTS)} FROM {LEDGER}),
checks AS (
    SELECT user_id, report_date,
           unnest(['balance_today', 'purchase', 'direct_purchase', 'redeem', 'transfer', 'consume']) AS rule_name,
           unnest([balance_today, purchase, direct_purchase, redeem, transfer, consume]) AS stated,
           unnest([balance_yesterday + purchase - redeem, direct_purchase + share_amt,
                   purchase_from_balance + purchase_from_bank, consume + transfer,
                   transfer_to_balance + transfer_to_card,
                   category1 + category2 + category3 + category4])::DECIMAL(30,2) AS expected
    FROM filled
)
SELECT * FROM checks WHERE stated <> expected
"""

BALANCE_CONTINUITY_BREAKS = f"""
SELECT r.user_id, r.report_date, p.report_date AS previous_date,
       (r.report_date - p.report_date - 1)::INT AS missing_days, p.balance_today AS previous_balance,
       r.balance_yesterday, (r.balance_yesterday - p.balance_today)::DECIMAL(30,2) AS difference
FROM {HISTORY_ROWS} r ASOF JOIN {HISTORY_ROWS} p ON p.user_id = r.user_id AND p.report_date < r.report_date
WHERE r.balance_yesterday <> p.balance_today
"""

PROFILE_COVERAGE = f"""
WITH classed AS (
    SELECT coalesce(l.user_id, p.user_id) AS user_id, report_date, purchase, redeem,
           CASE WHEN l.user_id IS NULL THEN 'no_ledger' WHEN p.user_id IS NULL THEN 'no_profile'
                WHEN city IS NULL THEN 'no_city' ELSE 'matched' END AS status
    FROM {LEDGER} l FULL JOIN user_profile p ON p.user_id = l.user_id
)
SELECT status, count(DISTINCT user_id) AS user_count, count(report_date) AS ledger_rows, {sum_exprs()}
FROM (VALUES ('matched'), ('no_city'), ('no_profile'), ('no_ledger')) s(status) LEFT JOIN classed USING (status)
GROUP BY status
"""

USER_DATE_COVERAGE = f"""
WITH steps AS (
    SELECT r.user_id, r.report_date, coalesce(n.report_date - r.report_date - 1, 0) AS gap
    FROM {HISTORY_ROWS} r ASOF LEFT JOIN {HISTORY_ROWS} n ON n.user_id = r.user_id AND n.report_date > r.report_date
)
SELECT user_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*)::INT AS observed_days,
       (last_date - first_date + 1 - count(*))::INT AS missing_days,
       (count(*) FILTER (WHERE gap > 0))::INT AS gap_count, max(gap)::INT AS longest_gap
FROM steps GROUP BY user_id
"""

_NULL_AUDIT_TEMPLATE = """
SELECT '@' AS column_name, count(*) AS row_count, 81 AS column_count, count(*) - count("@") AS null_count,
       min(report_date) FILTER (WHERE "@" IS NULL) AS first_null_date,
       max(report_date) FILTER (WHERE "@" IS NULL) AS last_null_date
FROM training
"""
TRAINING_TABLE_AUDIT = f"""
WITH training AS MATERIALIZED {CITY_TRAINING}
{expand_template(_NULL_AUDIT_TEMPLATE, ["city", "report_date", *TARGETS, *FEATURES], " UNION ALL ")}
"""

TRAINING_TABLE_PREVIEW = f"""
SELECT report_date, purchase, redeem, {expand_template("coalesce(@_lag_1, 0) AS @_lag_1")}, is_weekend, is_holiday
FROM {FUND_TRAINING} WHERE report_date <= DATE '2013-07-05'
"""

LATE_ARRIVAL_REPORT = """
WITH counted AS (
    SELECT *, max(delivered_on) OVER booking > delivered_on AS resent
    FROM (SELECT DISTINCT * FROM ledger_deliveries WHERE report_date BETWEEN '2013-07-01' AND '2014-08-31')
    WINDOW booking AS (PARTITION BY user_id, report_date)
    QUALIFY delivered_on = min(delivered_on) OVER booking
), closed AS (
    SELECT *, (SELECT min(delivered_on) FROM ledger_deliveries WHERE delivered_on > c.report_date) AS closed_on
    FROM counted c
)
SELECT report_date, closed_on, count(*) AS row_count, count(*) FILTER (delivered_on > closed_on) AS late_rows,
       count(*) FILTER (resent) AS resent_rows,
       coalesce(sum(purchase), 0)::DECIMAL(30,2) AS purchase, coalesce(sum(redeem), 0)::DECIMAL(30,2) AS redeem,
       coalesce(sum(purchase) FILTER (delivered_on > closed_on), 0)::DECIMAL(30,2) AS late_purchase,
       coalesce(sum(redeem) FILTER (delivered_on > closed_on), 0)::DECIMAL(30,2) AS late_redeem,
       max(delivered_on - report_date)::INTEGER AS max_delay
FROM closed GROUP BY ALL
"""
