"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans.ingest import RAW_INPUTS
from tidebook.plans.maintenance import LedgerStore
from tidebook.schemas import (
    AMOUNT_COLUMNS,
    CITY_KEYS,
    LEDGER,
    LEDGER_UPDATES,
    RAW_LINES,
    TableSchema,
)
from tidebook.sources.tables import FundTables, get_parquet_path
from tidebook.sources.warehouse import Warehouse
from tidebook.streaming import ledger, totals
from tidebook.streaming.runner import read_stream


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage incoming ledger lines, quarantine malformed ones, and return a per-file report."""
    warehouse = Warehouse.scratch(spark, "stream")
    ledger.stage_lines(
        read_stream(spark, get_parquet_path(folder, RAW_INPUTS["balance"]), RAW_LINES),
        warehouse,
    ).catch_up()
    return ledger.build_staging_report(warehouse)


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the fund's daily totals and user counts."""
    return totals.live_daily_totals(
        _read_table_stream(spark, folder, LEDGER), Warehouse.scratch(spark, "stream")
    ).catch_up()


def stream_city_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each city's trailing seven-day totals and means."""
    ledger_stream = _read_table_stream(spark, folder, LEDGER)
    profile = FundTables.in_folder(spark, folder).profile
    return totals.live_rolling_means(
        ledger_stream, profile, CITY_KEYS, Warehouse.scratch(spark, "stream")
    ).catch_up()


def stream_forecast_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain alerts for each city and day where the seasonal naive (lag-7) forecast error is 30% or more."""
    ledger_stream = _read_table_stream(spark, folder, LEDGER)
    profile = FundTables.in_folder(spark, folder).profile
    return totals.live_forecast_alerts(
        ledger_stream, profile, CITY_KEYS, Warehouse.scratch(spark, "stream")
    ).catch_up()


def stream_forecast_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each account's last 30 daily values as forecast state."""
    warehouse = Warehouse.scratch(spark, "stream")
    ledger.track_account_state(
        _read_table_stream(spark, folder, LEDGER), warehouse
    ).catch_up()
    return ledger.get_account_state_table(warehouse).read()


def stream_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming updates into the stored ledger and return the replaced or inserted rows."""
    warehouse = Warehouse.scratch(spark, "stream")
    updates_stream = _read_table_stream(spark, folder, LEDGER_UPDATES)
    ledger.merge_updates(
        updates_stream, FundTables.in_folder(spark, folder).ledger, warehouse
    ).catch_up()
    upserted_df = LedgerStore(warehouse).ledger.read().filter("update_id IS NOT NULL")
    action_expr = "IF(was_booked, 'replace', 'insert') AS action"
    return upserted_df.selectExpr(
        *LEDGER.key, "update_id", "received_at", action_expr, *AMOUNT_COLUMNS
    )


def _read_table_stream(
    spark: SparkSession, folder: str, table: TableSchema
) -> DataFrame:
    return read_stream(spark, get_parquet_path(folder, table.name), table)
