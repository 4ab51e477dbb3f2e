"""SQL expressions for monetary amounts: exact sums, safe division and rounding."""

from __future__ import annotations

from collections.abc import Sequence

from tidebook.schemas import AMOUNT_TYPE, TOTAL_TYPE


def exact_sum(amount: str) -> str:
    """Sum an amount, ignoring nulls and returning 0 if there are no values."""
    return f"cast(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def abs_at_least(amount: str, threshold: int) -> str:
    """Check `abs(amount) >= threshold` in a form that supports Parquet predicate pushdown."""
    return f"({amount} >= cast({threshold} AS {AMOUNT_TYPE}) OR {amount} <= cast({-threshold} AS {AMOUNT_TYPE}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 unless the denominator is positive."""
    return f"IF({denominator} > 0, double({numerator}) / double({denominator}), 0D)"


def relative_change(current: str, previous: str) -> str:
    """Return the change as a fraction of `previous`, or 0 unless `previous` is positive."""
    return safe_divide(f"{current} - {previous}", previous)


def mean_ignoring_nulls(amounts: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null amounts, or null if all are null."""
    total = " + ".join(f"coalesce({amount}, 0)" for amount in amounts)
    count = " + ".join(f"int({amount} IS NOT NULL)" for amount in amounts)
    return f"try_divide(double({total}), {count})"


def is_valid_forecast_amount(forecast: str) -> str:
    """Check that a forecast can be output as a bigint. A diverging forecast may overflow or be NaN."""
    return f"({_round_non_negative(forecast)} < {2**63}D)"


def to_forecast_amount(forecast: str) -> str:
    """Convert a forecast to a bigint, clipped at 0 and rounded half to even. Overflow raises instead of capping."""
    overflow_error = (
        f"raise_error(concat('a forecast of ', {forecast}, ' is no whole amount'))"
    )
    return f"IF({is_valid_forecast_amount(forecast)}, bigint({_round_non_negative(forecast)}), {overflow_error})"


def _round_non_negative(forecast: str) -> str:
    return f"bround(greatest({forecast}, 0))"
