"""Streaming jobs that stage raw lines, merge ledger updates and track each account's recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.config import TIMELINE, Timeline
from tidebook.feature_names import LOOKBACK_DAYS
from tidebook.forecasting.state import HISTORY_COLUMNS, build_history_state
from tidebook.functions.money import exact_sum
from tidebook.functions.sql import to_agg_columns, to_select_exprs, struct_of
from tidebook.operators.ledger import filter_to_history
from tidebook.operators.parsing import (
    MALFORMED,
    WELL_FORMED,
    malformed_lines,
    parse_lines,
    select_valid_rows,
)
from tidebook.plans.maintenance import LedgerStore
from tidebook.schemas import (
    AMOUNT_TYPE,
    USER_KEYS,
    DATE,
    LEDGER,
    TARGET_COLUMNS,
    USER_ID,
    TableSchema,
)
from tidebook.sources.scratch import staged
from tidebook.sources.versioned import VersionedTable
from tidebook.sources.warehouse import Warehouse
from tidebook.streaming.runner import StreamJob

STAGING_TABLE = "ledger_staging"
QUARANTINE_TABLE = "ledger_quarantine"
_STATE_COLUMNS = {
    "first_date": "date",
    "last_date": "date",
    **dict.fromkeys(HISTORY_COLUMNS, f"array<{AMOUNT_TYPE}>"),
}
ACCOUNT_STATE = TableSchema(
    "account_state", {USER_ID: "bigint", **_STATE_COLUMNS}, key=USER_KEYS
)


def stage_lines(lines_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append valid ledger lines to the staging table as typed rows, and malformed lines to the quarantine table.

    Each micro-batch writes its own partition in both tables, which is overwritten on replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(parse_lines(batch_df, LEDGER), "parsed_lines") as parsed_df:
            outputs = {
                STAGING_TABLE: select_valid_rows(parsed_df, LEDGER),
                QUARANTINE_TABLE: malformed_lines(parsed_df),
            }
            warehouse.write_all(
                {f"{name}/batch={batch_id}": df for name, df in outputs.items()}
            )

    return StreamJob(STAGING_TABLE, warehouse, lines_df, write_batch)


def build_staging_report(warehouse: Warehouse) -> DataFrame:
    """Summarize the rows staged and quarantined by `stage_lines` so far, per source file."""
    spark = warehouse.spark
    staged_df = spark.read.schema(f"file_name string, {LEDGER.ddl}").parquet(
        warehouse.path(STAGING_TABLE)
    )
    rejected_df = spark.read.schema("file_name string, reason string").parquet(
        warehouse.path(QUARANTINE_TABLE)
    )
    metrics = to_agg_columns(
        staged_rows=f"count_if({WELL_FORMED})",
        malformed_lines=f"count_if({MALFORMED})",
        first_date=f"min({DATE})",
        last_date=f"max({DATE})",
        **{target: exact_sum(target) for target in TARGET_COLUMNS},
    )
    return (
        staged_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*metrics)
    )


def merge_updates(
    updates_df: DataFrame, ledger_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Merge a stream of updates into the warehouse's `LedgerStore`, initialized from `ledger_df` on the first run."""
    store = LedgerStore(warehouse)
    if not store.ledger.exists():
        store.build(ledger_df)
    return StreamJob(
        "ledger_updates",
        warehouse,
        updates_df,
        lambda batch_df, _: store.apply(batch_df),
    )


def get_account_state_table(warehouse: Warehouse) -> VersionedTable:
    """Return the state table: one row per account with its first date, last date and trailing 30 daily values."""
    return VersionedTable(warehouse, ACCOUNT_STATE, USER_KEYS, _merge_states)


def track_account_state(
    ledger_df: DataFrame, warehouse: Warehouse, timeline: Timeline = TIMELINE
) -> StreamJob:
    """Incrementally update the table returned by `get_account_state_table`.

    Each micro-batch upserts partial state built from its own rows, only for the accounts it contains. Partial states
    are merged per account on read or compaction, so no ledger rows are retained and replays are idempotent.
    """
    table = get_account_state_table(warehouse)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            build_history_state(batch_df, USER_KEYS).select(*ACCOUNT_STATE.columns)
        )

    flows_df = filter_to_history(ledger_df, timeline).select(
        USER_ID, DATE, *TARGET_COLUMNS
    )
    return StreamJob(ACCOUNT_STATE.name, warehouse, flows_df, upsert_batch)


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per account.

    Rows for the same account and date are duplicates, so each day takes its value from any state where it is non-zero.
    """
    agg_columns = to_agg_columns(
        first_date="min(first_date)",
        last_date="max(last_date)",
        states=f"collect_list({struct_of(['last_date', *HISTORY_COLUMNS])})",
    )
    history_exprs = {}
    for column in HISTORY_COLUMNS:
        candidates = f"transform(states, state -> get(state.{column}, slot + datediff(last_date, state.last_date)))"
        before_first_date = (
            f"{LOOKBACK_DAYS - 1} - slot > datediff(last_date, first_date)"
        )
        value_expr = f"IF({before_first_date}, NULL, coalesce(get(filter({candidates}, amount -> amount != 0), 0), 0))"
        history_exprs[column] = (
            f"transform(sequence(0, {LOOKBACK_DAYS - 1}), slot -> {value_expr})"
        )
    return (
        states.groupBy(USER_ID)
        .agg(*agg_columns)
        .selectExpr(USER_ID, "first_date", "last_date", *to_select_exprs(history_exprs))
    )
