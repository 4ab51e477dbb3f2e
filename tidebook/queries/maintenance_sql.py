"""DuckDB reference SQL for the maintenance queries. Refresh results are derived by comparing two full rebuilds."""

from tidebook.queries.common_sql import (
    AMOUNTS,
    HISTORY_ROWS,
    IN_HISTORY,
    LEDGER,
    TARGETS,
    account_series_sql,
    expand_template,
    over_clause,
    sum_exprs,
)

LATEST_UPDATES = """(
    FROM ledger_updates WHERE user_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, report_date ORDER BY received_at DESC, update_id DESC) = 1
)"""

PUBLISH_LEDGER_BY_MONTH = f"""
SELECT date_trunc('month', report_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, min(report_date) AS first_date, max(report_date) AS last_date, {sum_exprs()}
FROM {LEDGER} GROUP BY 1
"""

LEDGER_UPSERT = f"""
SELECT user_id, report_date, {expand_template("@", AMOUNTS)}, update_id FROM {LATEST_UPDATES}
UNION ALL BY NAME
SELECT * FROM {LEDGER} ANTI JOIN {LATEST_UPDATES} USING (user_id, report_date)
"""
_MERGED_HISTORY = f"(FROM ({LEDGER_UPSERT}) WHERE {IN_HISTORY})"

CITY_ROLLUP_REFRESH = f"""
WITH earlier AS (
    SELECT city, report_date, {sum_exprs()}, count(DISTINCT user_id) AS users
    FROM {HISTORY_ROWS} LEFT JOIN user_profile USING (user_id) GROUP BY 1, 2
),
later AS (
    SELECT city, report_date, {sum_exprs()}, count(DISTINCT user_id) AS users
    FROM {_MERGED_HISTORY} LEFT JOIN user_profile USING (user_id) GROUP BY 1, 2 HAVING count(update_id) > 0
)
SELECT l.city, l.report_date, {expand_template("coalesce(e.@, 0) AS @_before, l.@ AS @_after", [*TARGETS, "users"])}
FROM later l LEFT JOIN earlier e ON e.city IS NOT DISTINCT FROM l.city AND e.report_date = l.report_date
"""

_TRACKED_AMOUNTS = [*TARGETS, *(f"{t}_lag_{n}" for t in TARGETS for n in (1, 7))]
_ROLLING_WINDOWS = [(t, n) for t in TARGETS for n in (7, 30)]


def _tracked_features_sql(source: str) -> str:
    columns = [
        f"lag({t}, {n}) {over_clause('user_id')} AS {t}_lag_{n}"
        for t in TARGETS
        for n in (1, 7)
    ]
    columns += [
        expand_template(
            f"@({t}) {over_clause('user_id', n)} AS {t}_@_{n}", ["sum", "count"]
        )
        for t, n in _ROLLING_WINDOWS
    ]
    return f"(SELECT user_id, report_date, purchase, redeem, {', '.join(columns)} FROM {account_series_sql(source)})"


_ROLLING_MEANS = ", ".join(
    f"l.{t}_sum_{n}::DOUBLE / l.{t}_count_{n} AS {t}_mean_{n}"
    for t, n in _ROLLING_WINDOWS
)
_MEAN_CHANGED = " OR ".join(
    f"l.{t}_sum_{n} * e.{t}_count_{n} IS DISTINCT FROM e.{t}_sum_{n} * l.{t}_count_{n}"
    for t, n in _ROLLING_WINDOWS
)
USER_FEATURE_REFRESH = f"""
SELECT l.user_id, l.report_date, if(e.user_id IS NULL, 'insert', 'update') AS action, {expand_template("l.@", _TRACKED_AMOUNTS)}, {_ROLLING_MEANS}
FROM {_tracked_features_sql(_MERGED_HISTORY)} l
LEFT JOIN {_tracked_features_sql(HISTORY_ROWS)} e ON e.user_id = l.user_id AND e.report_date = l.report_date
WHERE {expand_template("l.@ IS DISTINCT FROM e.@", _TRACKED_AMOUNTS, " OR ")} OR {_MEAN_CHANGED}
"""
