"""DuckDB reference SQL for the baseline queries."""

from tidebook.queries.common_sql import (
    CITY_SERIES,
    HORIZON_DAYS,
    IN_AUGUST,
    TARGETS,
    account_series_sql,
    expand_template,
    error,
    safe_divide,
    over_clause,
    score,
)
from tidebook.queries.features_sql import alias_exprs

_ACTIVE_USER_SERIES = account_series_sql(
    last_day="DATE '2014-08-31'", having="max(report_date) >= DATE '2014-08-01'"
)
_TOTAL_SCORE = "0.45 * purchase_score + 0.55 * redeem_score AS total_score"
_WEIGHT_GRID = [[w1, w2] for w1 in range(1, 9) for w2 in range(1, 9 - w1)] + [
    [5, 4],
    [6, 3],
]


def _baseline_predictions_sql(series: str, key: str) -> str:
    """Build SQL for daily actuals and the baselines a (7-day lag), b (trailing 7-day mean) and c (same-weekday mean)."""
    lag_7 = f"lag(@, 7) {over_clause(key)}"
    mean_7 = f"avg(@) {over_clause(key, 7)}"
    weekday_mean = f"avg(@) {over_clause(f'{key}, dayofweek(report_date)', 4)}"
    columns = expand_template(
        f"@, coalesce({lag_7}, 0)::DOUBLE AS @_a, coalesce({mean_7}, 0) AS @_b, coalesce({weekday_mean}, 0) AS @_c"
    )
    return f"(SELECT {key}, report_date, {columns} FROM {series})"


def _ranked_grid_sql(series: str, key: str) -> str:
    daily_score = score(
        "@", "(pair[1] * @_a + pair[2] * @_b + (10 - pair[1] - pair[2]) * @_c) / 10"
    )
    return f"""
        WITH scores AS (
            SELECT {key}, pair[1] AS w1, pair[2] AS w2, 10 - w1 - w2 AS w3,
                   {expand_template(f"sum({daily_score}) AS @_score")}, {_TOTAL_SCORE}
            FROM (SELECT *, unnest({_WEIGHT_GRID}) AS pair FROM {_baseline_predictions_sql(series, key)} WHERE {IN_AUGUST})
            GROUP BY {key}, pair
        )
        SELECT *, (rank() OVER (PARTITION BY {key} ORDER BY round(total_score, 6) DESC, w1, w2))::INT AS score_rank
        FROM scores
    """


def _history_arrays_sql(
    series: str, key: str, cutoff_condition: str = "report_date = DATE '2014-08-31'"
) -> str:
    """Build SQL that collects each target's last 30 values per series and cutoff date into a list, newest first."""
    trailing_window = (
        f"OVER (PARTITION BY {key} ORDER BY report_date ROWS 29 PRECEDING)"
    )
    return f"""(
        SELECT {key}, report_date, {expand_template(f"list_reverse(list(@::DOUBLE) {trailing_window}) AS @")}
        FROM {series} QUALIFY {cutoff_condition}
    )"""


_POSITIVE_WEEKDAY_MEAN = (
    "coalesce(list_avg([y FOR y IN [@[7], @[14], @[21], @[28]] IF y > 0]), 0)"
)


def _recursive_forecast_sql(initial_state: str) -> str:
    """Build SQL that forecasts 30 days from each row of `initial_state` (history arrays and weights w1, w2 and w3)."""
    prediction = f"greatest(0, (w1 * coalesce(@[7], 0) + w2 * list_avg(@[1:7]) + w3 * {_POSITIVE_WEEKDAY_MEAN}) / 10)"
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT *, 0 AS step FROM {initial_state}
            UNION ALL
            SELECT * REPLACE (report_date + 1 AS report_date, step + 1 AS step, {expand_template(f"[{prediction}] || @ AS @")})
            FROM steps WHERE step < 30
        )
        SELECT * REPLACE ({expand_template("@[1] AS @")}) FROM steps WHERE step > 0
    )"""


def _fixed_weights_sql(histories: str) -> str:
    return f"(SELECT *, 3 AS w1, 3 AS w2, 4 AS w3 FROM {histories})"


_DAILY_SCORES_TEMPLATE = f"""
SELECT city, report_date, '@' AS target, @ AS actual, @_c AS predicted,
       {error("@", "@_c")} AS error, {score("@", "@_c")} AS score
FROM members WHERE report_date >= DATE '2013-08-01'
"""
BASELINE_DAILY_SCORES = f"""
WITH members AS {_baseline_predictions_sql(CITY_SERIES, "city")} {expand_template(_DAILY_SCORES_TEMPLATE, TARGETS, " UNION ALL ")}
"""

BASELINE_MEMBER_SCORES = f"""
WITH predictions AS (
    SELECT city, purchase, redeem, unnest(['lag_7', 'mean_7', 'weekday_mean']) AS member,
           {expand_template("unnest([@_a, @_b, @_c]) AS @_predicted")}
    FROM {_baseline_predictions_sql(CITY_SERIES, "city")} WHERE {IN_AUGUST}
)
SELECT city, member, {expand_template(f"sum({score('@', '@_predicted')}) AS @_score")}, {_TOTAL_SCORE} FROM predictions GROUP BY 1, 2
"""

BLEND_GRID_SCORES = _ranked_grid_sql(CITY_SERIES, "city")
USER_BEST_BLEND = f"""
SELECT * EXCLUDE (score_rank) FROM ({_ranked_grid_sql(_ACTIVE_USER_SERIES, "user_id")}) WHERE score_rank = 1
"""

_R_SQUARED_TEMPLATE = """
SELECT user_id, '@' AS target, count(*)::INT AS day_count, avg(pow(@ - @_b, 2)) AS mse,
       CASE WHEN count(DISTINCT @) > 1 THEN 1 - mse / var_pop(@) END AS r_squared
FROM evaluated GROUP BY user_id
"""
USER_BASELINE_R_SQUARED = f"""
WITH evaluated AS (FROM {_baseline_predictions_sql(account_series_sql(), "user_id")} QUALIFY row_number() {over_clause("user_id")} > 7)
{expand_template(_R_SQUARED_TEMPLATE, TARGETS, " UNION ALL ")}
"""


def _lag_expr(days: int, history_column: str = "@") -> str:
    return f"coalesce({history_column}[{days}], 0)"


_NEXT_DAY_FAMILIES = [
    {f"@_lag_{n}": _lag_expr(n) for n in (1, 2, 3, 7, 14, 21, 28, 30)},
    {f"@_mean_{n}": f"list_avg(@[1:{n}])" for n in (7, 14, 30)}
    | {f"@_std_{n}": f"list_stddev_pop(@[1:{n}])" for n in (7, 30)}
    | {"@_max_7": "list_max(@[1:7])", "@_min_7": "list_min(@[1:7])"},
    {f"@_weekday_{k}": _lag_expr(7 * k) for k in (1, 2, 3, 4)}
    | {"@_weekday_mean": _POSITIVE_WEEKDAY_MEAN},
    {
        f"@_change_{suffix}": f"({_lag_expr(1)} - {_lag_expr(n)}) / greatest({_lag_expr(n)}, 1)"
        for suffix, n in ((1, 2), (7, 7))
    },
]
USER_NEXT_DAY_FEATURES = f"""
SELECT user_id, {", ".join(expand_template(alias_exprs(family)) for family in _NEXT_DAY_FAMILIES)},
       {_lag_expr(1, "purchase")} / greatest({_lag_expr(1, "redeem")}, 1) AS purchase_redeem_ratio
FROM {_history_arrays_sql(_ACTIVE_USER_SERIES, "user_id")}
"""

USER_RECURSIVE_FORECAST = f"""
SELECT user_id, report_date, purchase, redeem
FROM {_recursive_forecast_sql(_fixed_weights_sql(_history_arrays_sql(_ACTIVE_USER_SERIES, "user_id")))}
"""

RESUME_CITY_FORECAST = f"""
SELECT city, report_date, step, purchase, redeem FROM {_recursive_forecast_sql(_fixed_weights_sql(_history_arrays_sql(CITY_SERIES, "city")))}
"""

_TUNED_INITIAL_STATE = f"""(
    SELECT h.*, w1, w2, w3 FROM {_history_arrays_sql(CITY_SERIES, "city")} h
    JOIN ({BLEND_GRID_SCORES}) g ON g.city IS NOT DISTINCT FROM h.city AND score_rank = 1
)"""
CITY_TUNED_FORECAST = f"SELECT city, report_date, w1, w2, w3, purchase, redeem FROM {_recursive_forecast_sql(_TUNED_INITIAL_STATE)}"

_IS_BACKTEST_CUTOFF = "report_date = last_day(report_date) AND report_date BETWEEN DATE '2013-08-31' AND DATE '2014-07-31'"
_FORECASTS_WITH_ACTUALS = f"""
{_recursive_forecast_sql(_fixed_weights_sql(_history_arrays_sql(CITY_SERIES, "city", _IS_BACKTEST_CUTOFF)))} f
JOIN {CITY_SERIES} a ON a.city IS NOT DISTINCT FROM f.city AND a.report_date = f.report_date
"""
MONTHLY_BACKTEST = f"""
SELECT f.city, f.report_date - step + 1 AS origin, {expand_template(f"sum({score('a.@', 'f.@')}) AS @_score")}, {_TOTAL_SCORE}
FROM {_FORECASTS_WITH_ACTUALS} GROUP BY 1, 2
"""

FORECAST_ERROR_BY_STEP = f"""
WITH misses AS (
    SELECT step, unnest(['purchase', 'redeem']) AS target, unnest([{expand_template("abs(a.@)")}]) AS size,
           unnest([{expand_template("f.@ - a.@")}]) AS miss
    FROM {_FORECASTS_WITH_ACTUALS}
)
SELECT target, step, count(*) AS forecast_count, avg(abs(miss)) AS mae,
       {safe_divide("sum(abs(miss))", "sum(size)")} AS relative_error, {safe_divide("sum(miss)", "sum(size)")} AS relative_bias
FROM misses GROUP BY 1, 2
"""

# The sum of four same-weekday values in cents is 400 times their mean, so a remainder of 200 is a rounding tie.
_ROUND_HALF_EVEN = "(@ // 400 + (@ % 400 > 200 OR @ % 800 = 600)::INT)::BIGINT AS @"
EXPORT_FORECAST_CSV = f"""
WITH cents AS (
    SELECT city, dayofweek(report_date) AS weekday, {expand_template("greatest((sum(@) * 100)::HUGEINT, 0) AS @")}
    FROM {CITY_SERIES} WHERE report_date >= DATE '2014-08-04' GROUP BY 1, 2
)
SELECT city, strftime(report_date, '%Y%m%d') AS report_date, {expand_template(_ROUND_HALF_EVEN)}
FROM cents JOIN {HORIZON_DAYS} d ON dayofweek(d.report_date) = weekday
"""

_MEAN_COMPARISON_TEMPLATE = f"""
SELECT a.city, '@' AS target, a.@ AS actual_mean, f.@ AS forecast_mean, {safe_divide("f.@ - a.@", "a.@")} AS relative_change
FROM actual a JOIN forecast f ON f.city IS NOT DISTINCT FROM a.city
"""
FORECAST_VS_LAST_MONTH = f"""
WITH actual AS (SELECT city, {expand_template("avg(@) AS @")} FROM {CITY_SERIES} WHERE {IN_AUGUST} GROUP BY city),
forecast AS (SELECT city, {expand_template("avg(@) AS @")} FROM ({EXPORT_FORECAST_CSV}) GROUP BY city)
{expand_template(_MEAN_COMPARISON_TEMPLATE, TARGETS, " UNION ALL ")}
"""
