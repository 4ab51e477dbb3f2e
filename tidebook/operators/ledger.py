"""Deduplication of stored ledger rows.

Ledger rows with the same user and date are exact duplicates. Both deduplication strategies aggregate before the
shuffle, so each input partition emits a row only once, even if it was delivered a billion times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.functions.dates import date_between
from tidebook.functions.sql import to_agg_columns, to_select_exprs, struct_of
from tidebook.schemas import AMOUNT_TYPE, DATE, USER_ID

_COMPACT_DECIMAL_TYPE = "decimal(18,2)"


def filter_to_history(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the rows dated within the history period. The predicate is pushed down to the scan."""
    return df.filter(date_between(timeline.history_start, timeline.history_end))


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Drop duplicate rows, partitioning the result evenly regardless of user or date skew.

    Decimals are packed into one struct, which Spark copies as bytes instead of decoding each value at every step.
    Spark sorts these rows, and needs 24 bytes for an amount but only 8 for an 18-digit decimal, so a row is shuffled
    in that compact form unless one of its amounts would overflow it.
    """
    if not any(sql_type.startswith("decimal") for _, sql_type in ledger.dtypes):
        return ledger.distinct()
    column_types = {
        name: sql_type
        for name, sql_type in ledger.dtypes
        if name not in (USER_ID, DATE)
    }
    packed = ledger.selectExpr(
        USER_ID, DATE, f"{_pack_amounts_expr(column_types)} AS packed"
    )
    unpack_exprs = {
        name: f"coalesce(packed.short.{name}, packed.wide.{name})"
        for name in column_types
    }
    return packed.dropDuplicates([USER_ID, DATE]).selectExpr(
        USER_ID, DATE, *to_select_exprs(unpack_exprs)
    )


def deduplicate_and_join_profile(
    ledger: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Drop duplicate rows, partition by user, and left join `profile` if given.

    A single shuffle covers the deduplication, the profile join and any later per-user window or aggregation. Each
    account's rows are collected into sets with at most one entry per calendar day: one set for the compact form
    described in `deduplicate_ledger`, and one for days with an amount that would overflow it.
    """
    column_types = {
        name: sql_type for name, sql_type in ledger.dtypes if name != USER_ID
    }
    set_aggs = {field: f"collect_set(packed.{field})" for field in ("short", "wide")}
    accounts = (
        ledger.selectExpr(USER_ID, f"{_pack_amounts_expr(column_types)} AS packed")
        .groupBy(USER_ID)
        .agg(*to_agg_columns(**set_aggs))
    )
    if profile is not None:
        accounts = accounts.join(profile, USER_ID, "left")
    return accounts.selectExpr(
        *(name for name in accounts.columns if name not in set_aggs),
        "inline(concat(short, wide))",
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the date and `columns` of the latest row in each series, preserving any nulls in that row."""
    latest = df.groupBy(*keys).agg(
        *to_agg_columns(latest=f"max_by({struct_of([DATE, *columns])}, {DATE})")
    )
    return latest.select(*keys, "latest.*")


def _pack_amounts_expr(column_types: Mapping[str, str]) -> str:
    """Build SQL that packs the columns into struct field `short` if all amounts fit in 18 digits, else `wide`."""
    compact_casts = {
        name: f"try_cast({name} AS {_COMPACT_DECIMAL_TYPE})"
        for name in column_types
        if column_types[name] == AMOUNT_TYPE
    }
    fits_compact = " AND ".join(
        [
            "true",
            *(
                f"isnull({name}) = isnull({cast})"
                for name, cast in compact_casts.items()
            ),
        ]
    )
    compact_struct = struct_of(
        to_select_exprs({name: compact_casts.get(name, name) for name in column_types})
    )
    wide_struct = struct_of(column_types)
    return f"IF({fits_compact}, named_struct('short', {compact_struct}, 'wide', NULL), named_struct('short', NULL, 'wide', {wide_struct}))"
