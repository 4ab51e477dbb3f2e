"""Shared fragments for the DuckDB reference queries, which read the input tables as views of the same name.

The queries use straightforward SQL (calendar joins, sliding window frames and correlated subqueries) and share no code
with the Spark jobs, so a bug in either implementation shows up as a result mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable

TARGETS = ("purchase", "redeem")
CATEGORIES = ("category1", "category2", "category3", "category4")
FLOWS = (
    *TARGETS,
    "direct_purchase",
    "purchase_from_balance",
    "purchase_from_bank",
    "consume",
    "transfer",
    "transfer_to_balance",
    "transfer_to_card",
    "share_amt",
    *CATEGORIES,
)
AMOUNTS = (
    "balance_today",
    "balance_yesterday",
    "purchase",
    *FLOWS[2:5],
    "redeem",
    *FLOWS[5:],
)
IN_HISTORY = "report_date BETWEEN DATE '2013-07-01' AND DATE '2014-08-31'"
IN_AUGUST = "report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'"


def expand_template(
    template: str, values: Iterable[object] = TARGETS, separator: str = ", "
) -> str:
    """Substitute each value for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", str(value)) for value in values)


def sum_exprs(columns: Iterable[str] = TARGETS) -> str:
    return expand_template("coalesce(sum(@), 0)::DECIMAL(30,2) AS @", columns)


def safe_divide(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE ELSE 0 END"


def error(actual: str, predicted: str) -> str:
    return f"abs({actual} - ({predicted}))::DOUBLE / CASE WHEN {actual} = 0 THEN 1 ELSE {actual}::DOUBLE END"


def score(actual: str, predicted: str) -> str:
    return f"greatest(0, 10 * (1 - {error(actual, predicted)} / 0.3))"


def days(start: str, end: str) -> str:
    """Build SQL for a date spine between two ISO dates, inclusive."""
    return f"(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS report_date)"


HISTORY_DAYS = days("2013-07-01", "2014-08-31")
CALENDAR_DAYS = days("2013-07-01", "2014-09-30")
HORIZON_DAYS = days("2014-09-01", "2014-09-30")

LEDGER = "(SELECT DISTINCT * FROM user_ledger)"
HISTORY_ROWS = f"(SELECT * FROM {LEDGER} WHERE {IN_HISTORY})"
HISTORY_WITH_PROFILE = (
    f"(SELECT * FROM {HISTORY_ROWS} LEFT JOIN user_profile USING (user_id))"
)
USER_COUNTS = f"""count(DISTINCT user_id) AS active_users,
    {expand_template("count(DISTINCT user_id) FILTER (WHERE @ > 0) AS @_users")}"""
MEASURES = f"{sum_exprs(FLOWS)}, {USER_COUNTS}, coalesce(sum(balance_today), 0)::DECIMAL(30,2) AS total_balance"

FUND_SERIES = f"""(
    SELECT report_date, {MEASURES} FROM {HISTORY_DAYS} LEFT JOIN {HISTORY_ROWS} USING (report_date) GROUP BY report_date
)"""


def segment_series_sql(*keys: str) -> str:
    """Build SQL for gap-filled daily measures over the history period, per observed combination of the profile keys."""
    return f"""(
        WITH spine AS (
            SELECT *, unnest(generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY))::DATE AS day
            FROM (SELECT DISTINCT {expand_template("@", keys)} FROM {HISTORY_WITH_PROFILE})
        )
        SELECT {expand_template("s.@", keys)}, s.day AS report_date, {MEASURES}
        FROM spine s LEFT JOIN {HISTORY_WITH_PROFILE} r
            ON r.report_date = s.day AND {expand_template("r.@ IS NOT DISTINCT FROM s.@", keys, " AND ")}
        GROUP BY {expand_template("s.@", keys)}, s.day
    )"""


def account_series_sql(
    source: str = HISTORY_ROWS, last_day: str = "max(report_date)", having: str = "true"
) -> str:
    """Build SQL for each account's gap-filled daily flows and 0/1 user counts, from its first record to `last_day`."""
    return f"""(
        WITH spans AS (SELECT user_id, min(report_date) AS lo, {last_day} AS hi FROM {source} GROUP BY 1 HAVING {having}),
        spine AS (SELECT user_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS report_date FROM spans)
        SELECT s.user_id, s.report_date, {expand_template("coalesce(r.@, 0)::DECIMAL(20,2) AS @", FLOWS)},
               (r.user_id IS NOT NULL)::INT AS active_users, {expand_template("coalesce(r.@ > 0, false)::INT AS @_users")}
        FROM spine s LEFT JOIN {source} r ON r.user_id = s.user_id AND r.report_date = s.report_date
    )"""


CITY_SERIES = segment_series_sql("city")
USER_SERIES = account_series_sql()


def over_clause(partition_key: str, frame_days: int | None = None) -> str:
    """Build a date-ordered OVER clause per series, optionally limited to the preceding `frame_days` rows."""
    frame = f"ROWS BETWEEN {frame_days} PRECEDING AND 1 PRECEDING" if frame_days else ""
    return f"OVER (PARTITION BY {partition_key} ORDER BY report_date {frame})"
