"""Data quality checks on stored tables. Parquet enforces no keys or constraints, so these jobs report violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidebook.config import Timeline
from tidebook.feature_names import LAG_FEATURES
from tidebook.functions.money import exact_sum
from tidebook.functions.sql import (
    to_agg_columns,
    to_select_exprs,
    array_of,
    over,
    stack_rows,
)
from tidebook.operators.joins import asof_join, join_date_range, union_all
from tidebook.operators.ledger import deduplicate_and_join_profile, filter_to_history
from tidebook.schemas import (
    AMOUNT_COLUMNS,
    USER_KEYS,
    DATE,
    TARGET_COLUMNS,
    TOTAL_TYPE,
    USER_ID,
    TableSchema,
)
from tidebook.session import create_local_dataframe
from tidebook.sources.calendars import build_date_spine

# Ledger column -> the expression it must equal.
IDENTITIES = {
    "balance_today": "balance_yesterday + purchase - redeem",
    "purchase": "direct_purchase + share_amt",
    "direct_purchase": "purchase_from_balance + purchase_from_bank",
    "redeem": "consume + transfer",
    "transfer": "transfer_to_balance + transfer_to_card",
    "consume": "category1 + category2 + category3 + category4",
}
COVERAGE_STATUSES = ("matched", "no_city", "no_profile", "no_ledger")
PREVIEW_ROWS = 5
PREVIEW_COLUMNS = (
    *TARGET_COLUMNS,
    "purchase_lag_1",
    "redeem_lag_1",
    "is_weekend",
    "is_holiday",
)


class KeyViolationError(ValueError):
    """Raised when a table has a duplicate or null key."""


def summarize_table(
    name: str, df: DataFrame, table: TableSchema, key_is_unique: bool = False
) -> DataFrame:
    """Return a one-row summary with the table's row, distinct key and user counts and its date range.

    Set `key_is_unique` to skip the shuffle by key when uniqueness has already been enforced.
    """
    per_key = (
        df.selectExpr(*table.key, "1L AS count")
        if key_is_unique
        else df.groupBy(*table.key).count()
    )
    date_expr = table.date_column or "date(NULL)"
    user_count_expr = (
        f"count(DISTINCT {USER_ID})" if USER_ID in table.key else "bigint(NULL)"
    )
    return per_key.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(count), 0) AS row_count",
        "count(*) AS key_count",
        f"min({date_expr}) AS first_date",
        f"max({date_expr}) AS last_date",
        f"{user_count_expr} AS user_count",
    )


def find_invalid_keys(
    df: DataFrame, key: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that contain a null or are duplicated within a group. Nulls in `group_columns` are allowed."""
    counts = df.groupBy(*group_columns, *key).agg(*to_agg_columns(row_count="count(*)"))
    return counts.filter(_invalid_key_expr(key))


def require_unique_key(
    tables: Mapping[str, DataFrame],
    key: Sequence[str],
    group_columns: Sequence[str] = (),
) -> None:
    """Raise `KeyViolationError` if any table has a duplicate or null key. All tables are checked in one job."""
    all_keys = union_all(
        df.selectExpr(f"'{name}' AS table_name", *group_columns, *key)
        for name, df in tables.items()
    )
    first_violation = (
        find_invalid_keys(all_keys, key, ["table_name", *group_columns])
        .orderBy(*key)
        .first()
    )
    if first_violation is not None:
        raise KeyViolationError(f"repeated or null key: {first_violation.asDict()}")


def find_key_violations(df: DataFrame, table: TableSchema) -> DataFrame:
    """Return each invalid key with its distinct row count and violation type: 'null_key', 'conflict' or 'repeat'.

    The table is scanned once, and each row's values are shuffled as two 64-bit hashes, which only need to
    distinguish rows with the same key.
    """
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = [
        *table.value_columns,
        *(f"{name} IS NULL" for name in table.value_columns),
    ]
    hash_exprs = {
        "forwards": f"xxhash64({', '.join(hash_inputs)})",
        "backwards": f"xxhash64({', '.join(hash_inputs[::-1])})",
    }
    versions = (
        df.selectExpr(*table.key, *to_select_exprs(hash_exprs))
        .groupBy(*table.key, *hash_exprs)
        .count()
    )
    per_key = versions.groupBy(*table.key).agg(
        *to_agg_columns(row_count="sum(count)", version_count="count(*)")
    )
    violation_expr = f"CASE WHEN {_any_null_expr(table.key)} THEN 'null_key' WHEN version_count > 1 THEN 'conflict' ELSE 'repeat' END"
    return per_key.filter(_invalid_key_expr(table.key)).selectExpr(
        "*", f"{violation_expr} AS violation"
    )


def audit_nulls(table: DataFrame) -> DataFrame:
    """Return one row per column with its null count, its first and last null dates, and the table's shape.

    Rows are first aggregated by null pattern, so only the few distinct patterns need to be exploded by column.
    """
    null_patterns = (
        table.selectExpr(
            DATE, f"{array_of(f'{name} IS NULL' for name in table.columns)} AS nulls"
        )
        .groupBy("nulls")
        .agg(
            *to_agg_columns(
                row_count="count(*)",
                first_date=f"min({DATE})",
                last_date=f"max({DATE})",
            )
        )
    )
    column_names_expr = array_of(f"'{name}'" for name in table.columns)
    null_flags = null_patterns.selectExpr(
        "*",
        f"explode(map_from_arrays({column_names_expr}, nulls)) AS (column_name, is_null)",
    )
    aggs = to_agg_columns(
        row_count="coalesce(sum(row_count), 0)",
        column_count=str(len(table.columns)),
        null_count="sum(IF(is_null, row_count, 0))",
        first_null_date="min(first_date) FILTER (WHERE is_null)",
        last_null_date="max(last_date) FILTER (WHERE is_null)",
    )
    return (
        _add_placeholder_groups(null_flags, "column_name", table.columns)
        .groupBy("column_name")
        .agg(*aggs)
    )


def preview(
    training: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = PREVIEW_COLUMNS,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the earliest rows of a table, with null lag features shown as 0."""
    preview_exprs = {
        name: f"coalesce({name}, 0)" if name in LAG_FEATURES else name
        for name in columns
    }
    return (
        training.selectExpr(*keys, DATE, *to_select_exprs(preview_exprs))
        .orderBy(DATE, *keys)
        .limit(num_rows)
    )


def find_identity_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per ledger row and violated `IDENTITIES` rule. Nulls count as 0; only violations are shuffled."""
    filled = ledger.selectExpr(
        USER_ID,
        DATE,
        *to_select_exprs({name: f"coalesce({name}, 0)" for name in AMOUNT_COLUMNS}),
    )
    rules = {
        name: {"stated": name, "expected": f"cast({expr} AS {TOTAL_TYPE})"}
        for name, expr in IDENTITIES.items()
    }
    violations = (
        filled.selectExpr(USER_ID, DATE, stack_rows("rule_name", rules))
        .filter("stated != expected")
        .distinct()
    )
    return violations.selectExpr(
        USER_ID,
        DATE,
        "rule_name",
        f"cast(stated AS {TOTAL_TYPE}) AS stated",
        "expected",
    )


def find_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Return the rows whose opening balance differs from the account's previous closing balance."""
    window = over(USER_KEYS)
    with_previous = deduplicate_and_join_profile(
        ledger.select(USER_ID, DATE, "balance_today", "balance_yesterday")
    ).selectExpr(
        USER_ID,
        DATE,
        f"lag({DATE}) {window} AS previous_date",
        f"datediff({DATE}, lag({DATE}) {window}) - 1 AS missing_days",
        f"lag(balance_today) {window} AS previous_balance",
        "balance_yesterday",
    )
    mismatches = with_previous.filter("balance_yesterday != previous_balance")
    return mismatches.selectExpr(
        "*", f"cast(balance_yesterday - previous_balance AS {TOTAL_TYPE}) AS difference"
    )


def compute_date_coverage(ledger: DataFrame) -> DataFrame:
    """Compute each account's date range and gap statistics."""
    gap_expr = (
        f"coalesce(datediff({DATE}, lag({DATE}) {over(USER_KEYS)}) - 1, 0) AS gap"
    )
    aggs = to_agg_columns(
        first_date=f"min({DATE})",
        last_date=f"max({DATE})",
        observed_days="int(count(*))",
        missing_days="int(sum(gap))",
        gap_count="int(count_if(gap > 0))",
        longest_gap="max(gap)",
    )
    return (
        deduplicate_and_join_profile(ledger.select(USER_ID, DATE))
        .selectExpr("*", gap_expr)
        .groupBy(USER_ID)
        .agg(*aggs)
    )


def compute_profile_coverage(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Aggregate user counts, row counts and amounts by whether the user has ledger rows, a profile and a city."""
    flow_aggs = {target: exact_sum(target) for target in TARGET_COLUMNS}
    deduplicated = deduplicate_and_join_profile(
        ledger.select(USER_ID, DATE, *TARGET_COLUMNS)
    )
    accounts = deduplicated.groupBy(USER_ID).agg(
        *to_agg_columns(days="count(*)", **flow_aggs)
    )
    users = accounts.join(
        profile.selectExpr(USER_ID, "city IS NOT NULL AS has_city"), USER_ID, "full"
    ).selectExpr(
        "*",
        "CASE WHEN days IS NULL THEN 'no_ledger' WHEN has_city IS NULL THEN 'no_profile' "
        "WHEN has_city THEN 'matched' ELSE 'no_city' END AS status",
    )
    status_aggs = to_agg_columns(
        user_count=f"count({USER_ID})",
        ledger_rows="coalesce(sum(days), 0)",
        **flow_aggs,
    )
    return (
        _add_placeholder_groups(users, "status", COVERAGE_STATUSES)
        .groupBy("status")
        .agg(*status_aggs)
    )


def summarize_late_arrivals(deliveries: DataFrame, timeline: Timeline) -> DataFrame:
    """Summarize the rows and amounts that first arrived after each history date's cutoff (the next delivery date).

    Only the first delivery of each user and date counts. Rows are shuffled once by that key, then only as aggregates.
    """
    start = timeline.history_start
    end = timeline.history_end
    cutoffs = deliveries.selectExpr(
        "date_sub(delivered_on, 1) AS eve", "delivered_on AS closed_on"
    ).distinct()
    daily_cutoffs = asof_join(
        build_date_spine(deliveries.sparkSession, start, end), forward=[cutoffs]
    )
    arrival_aggs = to_agg_columns(
        arrived_on="min(delivered_on)",
        resent="max(delivered_on) > min(delivered_on)",
        **{target: f"min_by({target}, delivered_on)" for target in TARGET_COLUMNS},
    )
    first_arrivals = (
        filter_to_history(deliveries, timeline)
        .groupBy(USER_ID, DATE)
        .agg(*arrival_aggs)
    )
    is_late = "arrived_on > closed_on"
    daily_aggs = to_agg_columns(
        row_count="count(*)",
        late_rows=f"count_if({is_late})",
        resent_rows="count_if(resent)",
        **{target: exact_sum(target) for target in TARGET_COLUMNS},
        **{
            f"late_{target}": exact_sum(f"IF({is_late}, {target}, NULL)")
            for target in TARGET_COLUMNS
        },
        max_delay=f"max(datediff(arrived_on, {DATE}))",
    )
    return (
        join_date_range(first_arrivals, daily_cutoffs, start, end)
        .groupBy(DATE, "closed_on")
        .agg(*daily_aggs)
    )


def _any_null_expr(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _invalid_key_expr(key: Sequence[str]) -> str:
    return f"row_count > 1 OR {_any_null_expr(key)}"


def _add_placeholder_groups(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Append a null-filled placeholder row per value, so that empty groups still appear in a report."""
    placeholders = create_local_dataframe(
        df.sparkSession, [{column: value} for value in values], f"{column} string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
