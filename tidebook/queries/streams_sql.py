"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from tidebook.queries.common_sql import (
    AMOUNTS,
    CITY_SERIES,
    FUND_SERIES,
    HISTORY_ROWS,
    HISTORY_WITH_PROFILE,
    TARGETS,
    days,
    expand_template,
    error,
    over_clause,
)
from tidebook.queries.loading_sql import PARSED_LEDGER
from tidebook.queries.maintenance_sql import LATEST_UPDATES

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) - count(reason) AS staged_rows, count(reason) AS malformed_lines,
       min(report_date) FILTER (WHERE reason IS NULL) AS first_date,
       max(report_date) FILTER (WHERE reason IS NULL) AS last_date,
       {expand_template("coalesce(sum(@) FILTER (WHERE reason IS NULL), 0)::DECIMAL(30,2) AS @")}
FROM {PARSED_LEDGER} GROUP BY file_name
"""

STREAM_DAILY_ROLLUP = f"""
SELECT report_date, purchase, redeem, total_balance, active_users, purchase_users, redeem_users
FROM {FUND_SERIES} WHERE active_users > 0
"""

STREAM_CITY_ROLLING_MEANS = f"""
SELECT city, d.report_date, count(*) AS row_count, {expand_template("coalesce(sum(@), 0)::DECIMAL(30,2) AS @_sum_7")},
       {expand_template("@_sum_7::DOUBLE / 7 AS @_mean_7")}
FROM {days("2013-07-08", "2014-09-01")} d
JOIN {HISTORY_WITH_PROFILE} r ON r.report_date >= d.report_date - 7 AND r.report_date < d.report_date
GROUP BY 1, 2
"""

_ALERTS_TEMPLATE = f"""
SELECT city, report_date, '@' AS target, @ AS actual, @_earlier AS predicted, {error("@", "@_earlier")} AS error
FROM paired
WHERE report_date >= DATE '2013-08-01'
  AND (@ > 0 AND 10 * abs(@ - @_earlier) >= 3 * @ OR @ = 0 AND 10 * abs(@_earlier) >= 3)
"""
STREAM_FORECAST_MONITOR = f"""
WITH paired AS (SELECT *, {expand_template(f"lag(@, 7) {over_clause('city')} AS @_earlier")} FROM {CITY_SERIES})
{expand_template(_ALERTS_TEMPLATE, TARGETS, " UNION ALL ")}
"""

STREAM_FORECAST_STATE = f"""
WITH spans AS (
    SELECT user_id, min(report_date) AS first_date, max(report_date) AS last_date FROM {HISTORY_ROWS} GROUP BY user_id
),
slots AS (SELECT *, last_date - unnest(range(30))::INT AS report_date FROM spans)
SELECT user_id, first_date, last_date,
       {expand_template("list(if(report_date < first_date, NULL, coalesce(@, 0)) ORDER BY report_date) AS @_history")}
FROM slots LEFT JOIN {HISTORY_ROWS} USING (user_id, report_date) GROUP BY 1, 2, 3
"""

STREAM_LEDGER_UPSERT = f"""
SELECT user_id, report_date, update_id, received_at,
       if(EXISTS (FROM user_ledger l WHERE l.user_id = u.user_id AND l.report_date = u.report_date),
          'replace', 'insert') AS action,
       {expand_template("@", AMOUNTS)}
FROM {LATEST_UPDATES} u
"""
