"""DuckDB reference SQL for the feature queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from tidebook.queries.common_sql import (
    CALENDAR_DAYS,
    CATEGORIES,
    CITY_SERIES,
    FUND_SERIES,
    LEDGER,
    MEASURES,
    HISTORY_WITH_PROFILE,
    TARGETS,
    USER_SERIES,
    expand_template,
    safe_divide,
    over_clause,
)

ColumnExpressions = Mapping[str, str]

CALENDAR = {
    "day_of_week": "(dayofweek(report_date) + 1)::INT",
    "is_weekend": "(dayofweek(report_date) IN (0, 6))::INT",
    "day_of_month": "day(report_date)::INT",
    "month": "month(report_date)::INT",
    "quarter": "quarter(report_date)::INT",
    "week_of_month": "((day(report_date) - 1) // 7 + 1)::INT",
    "is_month_start": "(day(report_date) IN (1, 2, 3))::INT",
    "is_month_end": "(last_day(report_date) - report_date < 3)::INT",
    "is_quarter_end": "(last_day(report_date) - report_date < 3 AND month(report_date) % 3 = 0)::INT",
    "is_payday": "(day(report_date) IN (10, 15, 25))::INT",
}
_NEXT_HOLIDAY = (
    "(SELECT min(holiday_date) FROM holidays WHERE holiday_date >= report_date)"
)
_LAST_HOLIDAY = (
    "(SELECT max(holiday_date) FROM holidays WHERE holiday_date <= report_date)"
)
HOLIDAY = {
    "is_holiday": "(report_date IN (SELECT holiday_date FROM holidays))::INT",
    "days_to_holiday": f"({_NEXT_HOLIDAY} - report_date)::INT",
    "days_since_holiday": f"(report_date - {_LAST_HOLIDAY})::INT",
}
MARKET = ("yield_per_10k", "yield_7d", "rate_on", "rate_1w", "rate_1m", "rate_3m")
STRUCTURE = {
    "direct_share": safe_divide("direct_purchase", "purchase"),
    "bank_share": safe_divide("purchase_from_bank", "purchase"),
    "consume_share": safe_divide("consume", "redeem"),
    "to_card_share": safe_divide("transfer_to_card", "redeem"),
    "to_balance_share": safe_divide("transfer_to_balance", "redeem"),
    **{
        f"{target}_per_user": safe_divide(target, f"{target}_users")
        for target in TARGETS
    },
    **{
        f"{target}_user_share": safe_divide(f"{target}_users", "active_users")
        for target in TARGETS
    },
    **{name: name for name in CATEGORIES},
}
_RATES_ASOF_JOIN = """
    ASOF LEFT JOIN fund_yield y ON y.rate_date <= report_date
    ASOF LEFT JOIN interbank_rate i ON i.rate_date <= report_date
"""


def alias_exprs(exprs: ColumnExpressions) -> str:
    return ", ".join(f'{expr} AS "{name}"' for name, expr in exprs.items())


def _lags(key: str) -> dict[str, str]:
    return {
        f"{target}_lag_{n}": f"lag({target}, {n}) {over_clause(key)}"
        for target in TARGETS
        for n in (1, 2, 3, 7, 14, 21, 28, 30)
    }


def _rolling_exprs(key: str) -> dict[str, str]:
    rolling_specs = {
        "mean": ("avg", 7, 14, 30),
        "std": ("stddev_pop", 7, 30),
        "max": ("max", 7),
        "min": ("min", 7),
    }
    return {
        f"{target}_{name}_{n}": f"{agg_func}({target}) {over_clause(key, n)}"
        for target in TARGETS
        for name, (agg_func, *window_sizes) in rolling_specs.items()
        for n in window_sizes
    }


def _weekdays(key: str) -> dict[str, str]:
    exprs = {}
    for target in TARGETS:
        exprs |= {
            f"{target}_weekday_{k}": f"lag({target}, {7 * k}) {over_clause(key)}"
            for k in (1, 2, 3, 4)
        }
        exprs[f"{target}_weekday_mean"] = (
            f"avg({target}) {over_clause(f'{key}, dayofweek(report_date)', 4)}"
        )
    return exprs


def _trend_exprs(key: str) -> dict[str, str]:
    lag_exprs = {
        (target, n): f"lag({target}, {n}) {over_clause(key)}"
        for target in TARGETS
        for n in (1, 7)
    }
    change_exprs = {
        f"{target}_change_{n}": safe_divide(f"{target} - {lag}", lag)
        for (target, n), lag in lag_exprs.items()
    }
    return change_exprs | {"purchase_redeem_ratio": safe_divide("purchase", "redeem")}


def _features(key: str) -> dict[str, str]:
    date_exprs = {name: name for name in (*CALENDAR, *HOLIDAY)}
    market_exprs = {name: name for name in MARKET}
    return (
        date_exprs
        | _lags(key)
        | _rolling_exprs(key)
        | _weekdays(key)
        | market_exprs
        | STRUCTURE
        | _trend_exprs(key)
    )


def _packed_features_sql(to_expr: Callable[[str], str] = str) -> str:
    """Build the SELECT list for the 77 features, packing lags, same-weekday values and categories into arrays."""
    grouped_exprs: dict[str, list[str]] = {}
    for name in FEATURES:
        prefix = name.rstrip("0123456789").rstrip("_")
        is_array_element = prefix == "category" or prefix.endswith(("_lag", "_weekday"))
        grouped_exprs.setdefault(
            (
                {"category": "categories"}.get(prefix, f"{prefix}s")
                if is_array_element
                else name
            ),
            [],
        ).append(to_expr(name))
    return alias_exprs(
        {
            name: exprs[0] if len(exprs) == 1 else f"[{', '.join(exprs)}]"
            for name, exprs in grouped_exprs.items()
        }
    )


FEATURES = tuple(_features("city"))

DATE_FEATURES = (
    f"SELECT report_date, {alias_exprs(CALENDAR | HOLIDAY)} FROM {CALENDAR_DAYS}"
)
MARKET_FEATURES = f"SELECT report_date, {expand_template('@', MARKET)} FROM {CALENDAR_DAYS} {_RATES_ASOF_JOIN}"
LEDGER_ASOF_RATES = f"""
SELECT user_id, report_date, purchase, redeem, y.rate_date AS yield_date, i.rate_date AS interbank_date,
       {expand_template("@", MARKET)}
FROM {LEDGER} {_RATES_ASOF_JOIN}
"""
SEGMENT_STRUCTURE_FEATURES = f"""
SELECT sex, constellation, report_date, {alias_exprs(STRUCTURE)}
FROM (SELECT sex, constellation, report_date, {MEASURES} FROM {HISTORY_WITH_PROFILE} GROUP BY 1, 2, 3)
"""
USER_LAG_FEATURES = f"""
SELECT user_id, report_date, active_users AS has_row, purchase, redeem, {alias_exprs(_lags("user_id"))} FROM {USER_SERIES}
"""
USER_ROLLING_FEATURES = f"SELECT user_id, report_date, {alias_exprs(_rolling_exprs('user_id'))} FROM {USER_SERIES}"
USER_SAME_WEEKDAY_FEATURES = f"SELECT user_id, report_date, {alias_exprs(_weekdays('user_id'))} FROM {USER_SERIES}"
USER_TREND_FEATURES = f"SELECT user_id, report_date, {alias_exprs(_trend_exprs('user_id'))} FROM {USER_SERIES}"


def _training_table_sql(series: str, key: str) -> str:
    return f"""(
        SELECT {key}, report_date, purchase, redeem, {alias_exprs(_features(key))}
        FROM {series} JOIN ({DATE_FEATURES}) USING (report_date) JOIN ({MARKET_FEATURES}) USING (report_date)
    )"""


CITY_TRAINING = _training_table_sql(CITY_SERIES, "city")
FUND_TRAINING = _training_table_sql(f"(SELECT 0 AS fund, * FROM {FUND_SERIES})", "fund")
_LAGGED_SAME_DAY_FEATURES = expand_template(
    f"lag(@) {over_clause('city')} AS @", [*STRUCTURE, *_trend_exprs("city")]
)

BUILD_TRAINING_TABLE = f"SELECT report_date, purchase, redeem, {_packed_features_sql()} FROM {FUND_TRAINING}"
CITY_TRAINING_TABLE = f"SELECT city, report_date, purchase, redeem, {_packed_features_sql()} FROM {CITY_TRAINING}"
USER_TRAINING_TABLE = f"""
SELECT user_id, report_date, purchase, redeem, {_packed_features_sql()} FROM {_training_table_sql(USER_SERIES, "user_id")}
"""
CAUSAL_TRAINING_TABLE = f"""
SELECT city, report_date, purchase, redeem, {_packed_features_sql()} FROM (SELECT * REPLACE ({_LAGGED_SAME_DAY_FEATURES}) FROM {CITY_TRAINING})
"""

_IMPUTED_TRAINING = f"""(
    SELECT city, report_date, if(report_date < DATE '2014-08-01', 'train', 'valid') AS split,
           {expand_template('coalesce("@"::DOUBLE, 0) AS "@"', TARGETS + FEATURES)}
    FROM {CITY_TRAINING} WHERE report_date >= DATE '2013-08-01'
)"""


def _design_matrix_sql(target: str, other_target: str) -> str:
    shared_features = [*STRUCTURE, "purchase_redeem_ratio"]
    selected_features = [
        name
        for name in FEATURES
        if name in shared_features or not name.startswith(other_target)
    ]
    feature_exprs = {
        (
            name if name in shared_features else name.removeprefix(f"{target}_")
        ): f'"{name}"'
        for name in selected_features
    }
    return f"SELECT city, report_date, '{target}' AS target, split, {target} AS label, {alias_exprs(feature_exprs)} FROM filled"


def _z_score_expr(name: str) -> str:
    mean, stddev, min_value, max_value = (
        f"{agg_func}({name}) FILTER (WHERE split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop", "min", "max")
    )
    return f"if({min_value} < {max_value}, ({name} - {mean}) / {stddev}, 0)"


CITY_DESIGN_MATRIX = f"""
WITH filled AS {_IMPUTED_TRAINING} {_design_matrix_sql("purchase", "redeem")} UNION ALL {_design_matrix_sql("redeem", "purchase")}
"""
CITY_STANDARDIZED_FEATURES = f"SELECT city, report_date, split, {_packed_features_sql(_z_score_expr)} FROM {_IMPUTED_TRAINING}"
