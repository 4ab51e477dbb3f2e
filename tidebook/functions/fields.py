"""Strict parsing and schema validation of raw CSV lines.

Fields are comma-delimited and may be double-quoted. Inside quotes, commas are literal and a quote is escaped by
doubling it. An empty field or `\\N` is null. Whitespace is not trimmed. Spark's built-in CSV reader is too permissive
for financial data: it rounds a third decimal place, accepts exponents and ignores stray quotes and blank lines.
"""

from __future__ import annotations

from collections.abc import Collection

from tidebook.functions.dates import parse_compact_date
from tidebook.schemas import AMOUNT_TYPE, TableSchema

# All quantifiers are possessive, so that lines of any length match in linear time and constant stack space.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_ANY_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'

_INTEGER = r"-?[0-9]++"
_PATTERN_BY_TYPE = {
    "tinyint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": r"(?!0000)[0-9]{8}",
    AMOUNT_TYPE: r"-?[0-9]{1,18}+(?:\.[0-9]{1,2}+)?",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?",
}
# For these types, a regex match guarantees a successful cast. Others can still overflow or be an invalid date.
_ALWAYS_IN_RANGE = (AMOUNT_TYPE, "double")
# An invalid field of any other type is reported under its column name.
_ERROR_BY_TYPE = {"date": "date", AMOUNT_TYPE: "amount", "double": "rate"}


def blank_to_null(field: str) -> str:
    return rf"IF({field} IN ('', r'\N'), NULL, {field})"


def parse_fields(line: str, table: TableSchema) -> dict[str, str]:
    """Map each column to an expression that parses it from the line. Values are undefined for malformed lines."""
    if "string" in table.columns.values():
        fields = {
            name: blank_to_null(_extract_field(line, table, name))
            for name in table.columns
        }
    else:
        # Numbers and dates contain no commas, quotes or backslashes, so a single split works for all columns.
        split_expr = rf"""split(replace(replace({line}, '"', ''), r'\N', ''), ',')"""
        raw_fields = {
            name: f"get({split_expr}, {position})"
            for position, name in enumerate(table.columns)
        }
        fields = {
            name: f"IF({field} = '', NULL, {field})"
            for name, field in raw_fields.items()
        }
    # Extract key columns separately, so jobs that read only the keys avoid splitting the whole line.
    fields |= {name: _extract_field(line, table, name) for name in table.key}
    return {
        name: _cast_field(fields[name], sql_type)
        for name, sql_type in table.columns.items()
    }


def first_validation_error(line: str, table: TableSchema) -> str:
    """Return null for a well-formed line, else 'shape' (stray quotes or wrong field count) or the first field error.

    A well-formed line costs one regex match and a few range checks. Only malformed lines run the per-error checks.
    """
    columns_by_error: dict[str, list[str]] = {"shape": []}
    for name, sql_type in table.columns.items():
        columns_by_error.setdefault(_ERROR_BY_TYPE.get(sql_type, name), []).append(name)
    *checks, (fallback_error, _) = columns_by_error.items()
    cases = " ".join(
        f"WHEN NOT {_matches_schema(line, table, columns)} THEN '{error}'"
        for error, columns in checks
    )
    return f"CASE WHEN {is_well_formed(line, table)} THEN NULL {cases} ELSE '{fallback_error}' END"


def is_well_formed(line: str, table: TableSchema) -> str:
    """Check that the line has the table's field layout, non-null keys and correctly typed values."""
    return _matches_schema(line, table, table.columns)


def _matches_schema(
    line: str, table: TableSchema, checked_columns: Collection[str]
) -> str:
    """Check that the line has the table's field layout and that `checked_columns` hold correctly typed values."""
    patterns, range_checks = [], []
    for name, sql_type in table.columns.items():
        nullable = name not in table.key + table.required
        if name in checked_columns and sql_type in _PATTERN_BY_TYPE:
            value_pattern = (
                rf"(?:{_PATTERN_BY_TYPE[sql_type]}|\\N|)"
                if nullable
                else _PATTERN_BY_TYPE[sql_type]
            )
            patterns.append(f'(?:{value_pattern}|"{value_pattern}")')
        else:
            patterns.append(_ANY_FIELD)
        if name in checked_columns and sql_type not in _ALWAYS_IN_RANGE:
            range_checks.append(
                _in_range(
                    _extract_field(line, table, name),
                    sql_type,
                    nullable,
                    table.text_limit,
                )
            )
    return (
        "("
        + " AND ".join([rf"{line} RLIKE r'\A{','.join(patterns)}\z'", *range_checks])
        + ")"
    )


def _in_range(field: str, sql_type: str, nullable: bool, max_length: int | None) -> str:
    """Check the constraints that the regex does not cover: string length, integer range and date validity."""
    if sql_type == "string":
        length = f"length({_cast_field(blank_to_null(field), sql_type)})"
        return f"coalesce({length} {f'<= {max_length}' if max_length else '> 0'}, {nullable})"
    is_castable = f"{_cast_field(field, sql_type)} IS NOT NULL"
    return (
        f"({blank_to_null(field)} IS NULL OR {is_castable})"
        if nullable
        else is_castable
    )


def _extract_field(line: str, table: TableSchema, name: str) -> str:
    """Extract a field without its enclosing quotes. Assumes that it and all preceding fields are well-formed."""
    position = list(table.columns).index(name)
    if "string" not in list(table.columns.values())[: position + 1]:
        return f"""replace(substring_index(substring_index({line}, ',', {position + 1}), ',', -1), '"', '')"""
    return rf"""regexp_extract({line}, r'\A(?:{_ANY_FIELD},){{{position}}}"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})', 1)"""


def _cast_field(field: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"""replace({field}, '""', '"')"""
    return (
        parse_compact_date(field)
        if sql_type == "date"
        else f"try_cast({field} AS {sql_type})"
    )
