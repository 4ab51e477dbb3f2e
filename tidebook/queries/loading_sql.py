"""DuckDB reference SQL for the loading queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tidebook.queries.common_sql import AMOUNTS, CALENDAR_DAYS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_MONEY_TYPE = "DECIMAL(20,2)"


def _is_castable_expr(field: str, sql_type: str) -> str:
    if sql_type == "TEXT":
        return f"length({field}) <= 20"
    patterns = {
        "DATE": "[0-9]{8}",
        _MONEY_TYPE: r"-?[0-9]{1,18}(\.[0-9]{1,2})?",
        "DOUBLE": r"-?[0-9]{1,18}(\.[0-9]+)?",
    }
    cast_check = f"{_cast_expr(field, sql_type)} IS NOT NULL" + (
        f" AND {field} >= '0001'" if sql_type == "DATE" else ""
    )
    return f"regexp_full_match({field}, '{patterns.get(sql_type, '-?[0-9]+')}') AND {cast_check}"


def _cast_expr(field: str, sql_type: str) -> str:
    return (
        f"try_strptime({field}, '%Y%m%d')::DATE"
        if sql_type == "DATE"
        else f"try_cast({field} AS {sql_type})"
    )


def _parse_csv_sql(source: str, columns: Mapping[str, str], key_size: int) -> str:
    """Build SQL that parses data lines into typed columns, with a rejection reason for malformed lines."""
    checks, cast_exprs = [], []
    for position, (name, sql_type) in enumerate(columns.items(), start=1):
        field = f"f[{position}]"
        reason = {"DATE": "date", _MONEY_TYPE: "amount"}.get(sql_type, name)
        is_invalid = f"CASE WHEN {field} IS NULL THEN {position <= key_size} ELSE NOT ({_is_castable_expr(field, sql_type)}) END"
        checks.append(f"WHEN {is_invalid} THEN '{reason}'")
        cast_exprs.append(f"{_cast_expr(field, sql_type)} AS {name}")
    return rf"""(
        WITH pieces AS (
            SELECT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{{len(columns) - 1}}}') AS has_shape,
                   regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1) AS raw
            FROM {source} WHERE line_no <> 1
        ), unquoted AS (
            SELECT *, [nullif(nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), '\N') FOR x IN raw] AS f
            FROM pieces
        )
        SELECT file_name, line_no, line_text, {", ".join(cast_exprs)},
               CASE WHEN NOT has_shape THEN 'shape' {" ".join(checks)} END AS reason
        FROM unquoted
    )"""


def _valid_rows_sql(parsed_sql: str, key_columns: Sequence[str]) -> str:
    return f"""
        SELECT * FROM (
            SELECT DISTINCT * EXCLUDE (file_name, line_no, line_text, reason) FROM {parsed_sql} WHERE reason IS NULL
        ) QUALIFY count(*) OVER (PARTITION BY {", ".join(key_columns)}) = 1
    """


_TENOR_COLUMNS = [
    f"rate_{tenor}" for tenor in ("on", "1w", "2w", "1m", "3m", "6m", "9m", "1y")
]
PARSED_LEDGER = _parse_csv_sql(
    "ledger_csv",
    {"user_id": "BIGINT", "report_date": "DATE"} | dict.fromkeys(AMOUNTS, _MONEY_TYPE),
    2,
)
_PARSED_PROFILES = _parse_csv_sql(
    "profile_csv",
    {"user_id": "BIGINT", "sex": "TINYINT", "city": "INT", "constellation": "TEXT"},
    1,
)
_PARSED_YIELDS = _parse_csv_sql(
    "yield_csv",
    {"rate_date": "DATE", "yield_per_10k": "DOUBLE", "yield_7d": "DOUBLE"},
    1,
)
_PARSED_RATES = _parse_csv_sql(
    "interbank_csv", {"rate_date": "DATE"} | dict.fromkeys(_TENOR_COLUMNS, "DOUBLE"), 1
)

LOAD_LEDGER_CSV = _valid_rows_sql(PARSED_LEDGER, ["user_id", "report_date"])
LOAD_PROFILE_CSV = _valid_rows_sql(_PARSED_PROFILES, ["user_id"])
LOAD_YIELD_CSV = _valid_rows_sql(_PARSED_YIELDS, ["rate_date"])
LOAD_INTERBANK_CSV = _valid_rows_sql(_PARSED_RATES, ["rate_date"])

LEDGER_CSV_QUARANTINE = f"""
SELECT file_name, line_no, coalesce(reason, 'key_conflict') AS reason, line_text
FROM {PARSED_LEDGER} p
WHERE reason IS NOT NULL
   OR NOT EXISTS (FROM ({LOAD_LEDGER_CSV}) l WHERE l.user_id = p.user_id AND l.report_date = p.report_date)
"""

STRICT_FILE_LOAD = f"""
WITH parsed AS {PARSED_LEDGER},
repeats AS (
    SELECT file_name FROM parsed WHERE reason IS NULL GROUP BY file_name, user_id, report_date HAVING count(*) > 1
),
counts AS (
    SELECT file_name,
           (SELECT count(*) FROM parsed p WHERE p.file_name = f.file_name) AS data_lines,
           (SELECT count(reason) FROM parsed p WHERE p.file_name = f.file_name) AS malformed_lines,
           (SELECT count(*) FROM repeats r WHERE r.file_name = f.file_name) AS repeated_keys
    FROM (SELECT DISTINCT file_name FROM ledger_csv) f
)
SELECT *, malformed_lines + repeated_keys = 0 AS accepted, if(accepted, data_lines, 0) AS loaded_rows FROM counts
"""


def _load_report_sql(
    name: str,
    loaded_sql: str,
    source: str | None,
    date_expr: str = "NULL::DATE",
    users: str = "NULL::BIGINT",
) -> str:
    """Build a table's load report SQL. A line counts as rejected if it is malformed or its key was not loaded."""
    join_key = {"balance": "user_id, report_date", "profile": "user_id"}.get(
        name, date_expr
    )
    accepted_count = f"(SELECT count(*) FROM {source} SEMI JOIN ({loaded_sql}) USING ({join_key}) WHERE reason IS NULL)"
    rejected_count = (
        f"(SELECT count(*) FROM {source}) - {accepted_count}" if source else "0"
    )
    return f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, ({rejected_count})::BIGINT AS rejected_lines,
               min({date_expr}) AS first_date, max({date_expr}) AS last_date, {users} AS user_count
        FROM ({loaded_sql})
    """


INGEST_WAREHOUSE = " UNION ALL ".join(
    [
        _load_report_sql(
            "balance",
            LOAD_LEDGER_CSV,
            PARSED_LEDGER,
            "report_date",
            "count(DISTINCT user_id)",
        ),
        _load_report_sql(
            "profile",
            LOAD_PROFILE_CSV,
            _PARSED_PROFILES,
            users="count(DISTINCT user_id)",
        ),
        _load_report_sql("fund_yield", LOAD_YIELD_CSV, _PARSED_YIELDS, "rate_date"),
        _load_report_sql(
            "interbank_rate", LOAD_INTERBANK_CSV, _PARSED_RATES, "rate_date"
        ),
        _load_report_sql("calendar", f"FROM {CALENDAR_DAYS}", None, "report_date"),
        _load_report_sql("holidays", "FROM holidays", None, "holiday_date"),
    ]
)
