"""Helpers for building common SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.schemas import DATE, TARGET_COLUMNS


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert an alias -> expression mapping to `selectExpr` arguments."""
    return [f"{expression} AS {alias}" for alias, expression in expressions.items()]


def to_agg_columns(**expressions: str) -> list[Column]:
    """Convert `alias=expression` pairs to columns for `agg`."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]


def struct_of(columns: Iterable[str]) -> str:
    return f"struct({', '.join(columns)})"


def array_of(columns: Iterable[str]) -> str:
    return f"array({', '.join(columns)})"


def over(keys: Sequence[str], frame: str = "", order: str = DATE) -> str:
    """Build a window clause partitioned by `keys` and ordered by `order` (date by default)."""
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition}ORDER BY {order} {frame})"


def stack_rows(label_column: str, rows: Mapping[str, Mapping[str, str]]) -> str:
    """Build a `stack` expression that unpivots a row into one per entry of `rows`, with its key in `label_column`."""
    columns = list(next(iter(rows.values())))
    exprs = [
        expr
        for label, row in rows.items()
        for expr in (f"'{label}'", *(row[name] for name in columns))
    ]
    return f"stack({len(rows)}, {', '.join(exprs)}) AS ({label_column}, {', '.join(columns)})"


def stack_targets(**templates: str) -> str:
    """Build a `stack` expression with one row per target, substituting its name for `{target}` in each template."""
    rows = {
        target: {
            name: template.format(target=target) for name, template in templates.items()
        }
        for target in TARGET_COLUMNS
    }
    return stack_rows("target", rows)
