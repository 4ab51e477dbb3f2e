"""Joins on series keys and dates.

Rates, holidays and other tables with at most one row per day grow with the date range, not with the ledger. They can
therefore be sorted in a single window partition and, once their date range is checked, broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import date_between
from tidebook.functions.sql import to_agg_columns, over, struct_of
from tidebook.schemas import DATE

# About 270 years, or 20 MB at twenty numeric values per day.
MAX_BROADCAST_DAYS = 100_000
# Number of 64-bit words in the key bitmap. It takes about 40 MB as a hash table, regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, as needed for series with null keys, such as users without a city."""
    join_key = f"{struct_of(on)} AS join_key"
    return (
        left_df.selectExpr("*", join_key)
        .join(right_df.selectExpr("*", join_key).drop(*on), "join_key", how)
        .drop("join_key")
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select a small subset of a large, wide table by key. `keys_df` must be materialized and deduplicated.

    The keys are hashed into a fixed-size bitmap, which is broadcast as a prefilter. Only rows that pass it are
    shuffled for the exact join. The false positive rate is about 1% per 670,000 keys.
    """
    candidates_df, _ = split_by_key_bitmap(rows, keys_df)
    # Use an inner join, because the optimizer would push a semi join below the bitmap filter.
    return candidates_df.join(keys_df, keys_df.columns).select(*rows.columns)


def split_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `keys_df`, without shuffling `rows`.

    Rows with the same key always end up in the same output.
    """
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    position_exprs = [
        f"pmod({hash_expr} >> 6, {SIEVE_WORDS}) AS sieve_word",
        f"shiftleft(1L, int({hash_expr} & 63)) AS sieve_bit",
    ]
    bitmap_df = (
        keys_df.selectExpr(*position_exprs)
        .groupBy("sieve_word")
        .agg(*to_agg_columns(sieve_bits="bit_or(sieve_bit)"))
    )
    joined_df = rows.selectExpr("*", *position_exprs).join(
        F.broadcast(bitmap_df), "sieve_word", "left"
    )
    is_candidate = "sieve_bits & sieve_bit != 0"
    return joined_df.filter(is_candidate).select(*rows.columns), joined_df.filter(
        f"({is_candidate}) IS NOT TRUE"
    ).select(*rows.columns)


def join_date_range(
    rows: DataFrame, days: DataFrame, start: date, end: date, on: str = DATE
) -> DataFrame:
    """Left-join `days`, filtered to dates from `start` to `end`. `days` must be unique on the date column `on`.

    Broadcasting the lookup avoids skew from high-volume dates. If the range is too long to broadcast, the planner
    chooses the join strategy and adaptive query execution splits the skewed partitions.
    """
    lookup_df = days.filter(date_between(start, end, on))
    can_broadcast = (end - start).days < MAX_BROADCAST_DAYS
    return rows.join(F.broadcast(lookup_df) if can_broadcast else lookup_df, on, "left")


def asof_join(
    days: DataFrame,
    backward: Sequence[DataFrame] = (),
    forward: Sequence[DataFrame] = (),
) -> DataFrame:
    """As-of join the value columns of several lookup tables to `days` in a single pass.

    Each table's first column must be a unique date key. A `backward` table matches its latest row on or before the
    day, and a `forward` table its earliest row on or after it, with no distance limit. All values come from the
    matched row, so nulls are not filled from other rows.
    """
    frame = "ROWS UNBOUNDED PRECEDING"
    timeline_df = days.selectExpr("*", "true AS is_day")
    match_exprs = {}
    for direction, lookup_dfs in (("ASC", backward), ("DESC", forward)):
        for lookup_df in lookup_dfs:
            alias = f"match_{len(match_exprs)}"
            date_column, *value_columns = lookup_df.columns
            events_df = lookup_df.selectExpr(
                f"{date_column} AS {DATE}",
                "false AS is_day",
                f"{struct_of(value_columns)} AS {alias}",
            )
            timeline_df = timeline_df.unionByName(events_df, allowMissingColumns=True)
            match_exprs[alias] = (
                f"last({alias}, true) {over((), frame, f'{DATE} {direction}, is_day')} AS {alias}"
            )
    filled_df = timeline_df.selectExpr(
        *days.columns, "is_day", *match_exprs.values()
    ).filter("is_day")
    return filled_df.selectExpr(*days.columns, *(f"{alias}.*" for alias in match_exprs))
