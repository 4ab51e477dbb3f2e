"""SQL expressions for date literals, the compact yyyyMMdd format and calendar features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from tidebook.schemas import DATE

PAYDAYS = (10, 15, 25)
MONTH_EDGE_DAYS = 3


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def date_between(start: date, end: date, column: str = DATE) -> str:
    """Return a predicate for dates from `start` to `end`, inclusive."""
    return f"({column} >= {date_literal(start)} AND {column} <= {date_literal(end)})"


def month_start(column: str = DATE) -> str:
    return f"trunc({column}, 'month')"


def parse_compact_date(text: str) -> str:
    """Parse a yyyyMMdd string, returning null for an invalid date.

    Uses a cast rather than a format pattern so the result does not depend on `timeParserPolicy`.
    """
    return f"try_cast(overlay(overlay({text}, '-', 7, 0), '-', 5, 0) AS date)"


def format_compact_date(column: str = DATE) -> str:
    return f"replace(string({column}), '-', '')"


def calendar_parts(column: str = DATE) -> dict[str, str]:
    """Return expressions for day of week (1 is Sunday), day of month, month, quarter and week of month."""
    return {
        "day_of_week": f"dayofweek({column})",
        "day_of_month": f"day({column})",
        "month": f"month({column})",
        "quarter": f"quarter({column})",
        "week_of_month": f"int((day({column}) + 6) DIV 7)",
    }


def calendar_flags(
    column: str = DATE,
    paydays: Sequence[int] = PAYDAYS,
    edge_days: int = MONTH_EDGE_DAYS,
) -> dict[str, str]:
    """Return 0/1 flags for weekends, paydays and the `edge_days` days at month start, month end and quarter end."""
    shifted_date = f"date_add({column}, {edge_days})"
    return {
        "is_weekend": f"int(weekday({column}) >= 5)",
        "is_month_start": f"int(day({column}) <= {edge_days})",
        "is_month_end": f"int(month({shifted_date}) != month({column}))",
        "is_quarter_end": f"int(quarter({shifted_date}) != quarter({column}))",
        "is_payday": f"int(day({column}) IN ({', '.join(map(str, paydays))}))",
    }
